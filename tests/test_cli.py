import logging

import pytest

from hazecast.cli import main
from tests.builders import make_cyclic_series, write_dataset
from tests.compare import assert_same_table, sql_result


def test_adopt_then_forecast_then_stream(warehouse, tiny_dir):
    main(["adopt", "--warehouse", warehouse.root, "--data", tiny_dir])
    main(["forecast", "--warehouse", warehouse.root])
    assert_same_table(
        warehouse.table("forecasts").read(), sql_result("forecast_latest", tiny_dir)
    )
    assert_same_table(
        warehouse.table("alerts").read(), sql_result("forecast_alerts", tiny_dir)
    )

    initial_count = warehouse.features().read().count()
    main(["stream", "--warehouse", warehouse.root, "--data", tiny_dir])
    assert warehouse.features().read().count() > initial_count


def test_write_jobs_upsert_into_same_feature_table(warehouse, tiny_dir):
    expected_keys = set()
    query_by_job = {
        "upgrade": "feature_table_upgrade",
        "backfill": "backfill_features",
        "hourly": "hourly_ingest",
        "apply-writes": "enforce_schema",
    }
    for job, query in query_by_job.items():
        main([job, "--warehouse", warehouse.root, "--data", tiny_dir])
        expected_keys |= {
            (row["city_name"], row["timestamp"])
            for row in sql_result(query, tiny_dir).to_pylist()
        }
        assert warehouse.features().read().count() == len(expected_keys)


def test_training_frame_takes_horizon_and_label_and_reports_dropped_hours(
    warehouse, tiny_dir, caplog
):
    main(["adopt", "--warehouse", warehouse.root, "--data", tiny_dir])
    with caplog.at_level(logging.INFO, "hazecast"):
        main(
            [
                "training-frame",
                "--warehouse",
                warehouse.root,
                "--horizon",
                "24",
                "--label",
                "aqi_delta",
            ]
        )
    training_df = warehouse.table("training_frame_24h").read()
    expected_count = (
        sql_result("supervised_rows", tiny_dir)["horizon_hours"].to_pylist().count(24)
    )
    assert training_df.count() == expected_count
    assert [
        field.name for field in training_df.schema if field.metadata.get("label")
    ] == ["aqi_delta"]
    assert (
        f"{sql_result('hourly_grid', tiny_dir).num_rows - expected_count} grid hours were dropped"
        in caplog.text
    )


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            "monitor",
            [
                "ingest_freshness",
                "feature_skew",
                "alignment_audit",
                "stuck_stretches",
                "stale_retrains",
            ],
        ),
        (
            "evaluate",
            [
                "regression_metrics",
                "best_model_per_horizon",
                "error_drift",
                "blend_fixed",
                "alert_verification",
            ],
        ),
    ],
)
def test_report_jobs(warehouse, tiny_dir, job, reports):
    for name in ("adopt", job):
        main([name, "--warehouse", warehouse.root, "--data", tiny_dir])
    for report in reports:
        assert_same_table(
            warehouse.table(f"reports/{report}").read(), sql_result(report, tiny_dir)
        )


def test_jobs_can_read_repaired_table(warehouse, tmp_path):
    off_hour_rows = make_cyclic_series(
        "A", [hour + 0.3 for hour in range(400)], 100, seed=0
    )
    data_dir = write_dataset(tmp_path / "data", hourly_features=off_hour_rows)
    main(["adopt", "--warehouse", warehouse.root, "--data", data_dir])
    for job in (
        ["repair"],
        ["dashboard", "--repaired"],
        ["experiment", "leakage", "--repaired"],
        ["serve", "blend"],
    ):
        main([*job, "--warehouse", warehouse.root])
    counts = [
        warehouse.table(name).read().count()
        for name in ("dashboard", "reports/leakage", "blend_forecasts")
    ]
    assert counts == [4, 3, 0]


def test_job_that_reads_input_requires_data_argument(capsys):
    with pytest.raises(SystemExit):
        main(["backfill", "--warehouse", "anywhere"])
    assert "--data" in capsys.readouterr().err
