"""Schema enforcement and migration for rows from external writers and older feature table versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.ordering import (
    change_rate,
    with_change_from_preceding_row,
    with_shifted,
)
from hazecast.schema import (
    FEATURE_TABLE_COLUMNS,
    PRIMARY_KEY,
    READING_COLUMNS,
    REPAIRED_FEATURES_SCHEMA,
    INTEGER_COLUMNS,
)

_LONG_LIMIT = f"{float(2**63)!r}D"


def _with_offending_column(writes: DataFrame) -> DataFrame:
    # NaN sorts above every number in Spark, so the range check catches it along with the infinities.
    invalid_conditions = {name: f"{name} IS NULL" for name in PRIMARY_KEY}
    invalid_conditions.update(
        {
            name: f"({name} >= -{_LONG_LIMIT} AND {name} < {_LONG_LIMIT}) IS NOT TRUE"
            for name in INTEGER_COLUMNS
        }
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in invalid_conditions.items()
    )
    return writes.withColumn("offending_column", F.expr(f"CASE {cases} END"))


def find_rejected_writes(writes: DataFrame) -> DataFrame:
    """Return writes with a null key or an invalid integer value, each with its first ``offending_column``."""
    return _with_offending_column(writes).filter("offending_column IS NOT NULL")


def enforce_schema(writes: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid writes cast to the feature table schema. If ``strict``, an invalid write fails the job.

    Integer columns are truncated. In the other numeric columns, NaN and infinities become null.
    """
    is_valid = F.isnull("offending_column")
    if strict:
        message = F.format_string(
            "Write %s has no usable %s", "write_id", "offending_column"
        )
        is_valid = F.assert_true(is_valid, message).isNull()
    casts = {
        name: f"IF(abs({name}) < double('inf'), {name}, NULL)"
        for name in READING_COLUMNS
    }
    casts.update({name: f"try_cast({name} AS bigint)" for name in INTEGER_COLUMNS})
    columns = [f"{casts.get(name, name)} AS {name}" for name in FEATURE_TABLE_COLUMNS]
    return (
        _with_offending_column(writes).filter(is_valid).selectExpr("write_id", *columns)
    )


def upgrade_rows(legacy_df: DataFrame) -> DataFrame:
    """Migrate version 1 rows to version 2 by adding the calendar columns and change rate."""
    return (
        with_change_from_preceding_row(legacy_df)
        .withColumns(clock.calendar_parts())
        .select(*FEATURE_TABLE_COLUMNS)
    )


def repair_rows(features: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per city and hour, flooring its timestamp so that training includes it.

    Calendar columns and change rates are recomputed. ``source_at`` is the original timestamp, and ``n_merged``
    is the number of input rows in that hour.
    """
    aligned_df = features.withColumns(
        {"source_at": F.col("timestamp"), "timestamp": clock.floor_to_hour("timestamp")}
    )
    latest_row = F.max_by(F.struct(*aligned_df.drop(*PRIMARY_KEY).columns), "source_at")
    deduplicated_df = aligned_df.groupBy(*PRIMARY_KEY).agg(
        latest_row.alias("row"), F.count("*").alias("n_merged")
    )
    lagged_df = with_shifted(
        deduplicated_df.select(*PRIMARY_KEY, "row.*", "n_merged"),
        "aqi",
        {"previous_aqi": -1},
    )
    derived_columns = {
        **clock.calendar_parts(),
        "aqi_change_rate": change_rate(F.col("previous_aqi")),
    }
    return lagged_df.withColumns(derived_columns).select(
        *REPAIRED_FEATURES_SCHEMA.names
    )
