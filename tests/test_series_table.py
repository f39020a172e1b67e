from hazecast.operators.features import training_frame
from hazecast.operators.splits import purged_split
from hazecast.sources.inputs import read_table
from tests import builders as build


def has_exchange(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_reads_latest_snapshot_without_catalog_entry(spark, warehouse):
    for aqi in (10, 20):
        warehouse.series.write(
            build.make_df(
                spark, "hourly_features", build.make_aqi_rows("A", {0: aqi, 0.5: 99})
            )
        )
    for table in spark.catalog.listTables(pattern="hazecast_series_*"):
        spark.sql(f"ALTER TABLE {table.name} RENAME TO forgotten_{table.name}")
    assert [row.aqi for row in warehouse.series.read().collect()] == [20]
    assert not has_exchange(training_frame(warehouse.series.read()))
