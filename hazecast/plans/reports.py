"""Jobs that write report tables. Each job returns its output as read back from storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.audit import audit_served_models
from hazecast.models.trials import supervised_set
from hazecast.operators import (
    alerts,
    correlation,
    distribution,
    evaluation,
    live,
    quality,
)
from hazecast.parallel import parallel_map
from hazecast.plans.ingest import previous_hours
from hazecast.schema import HORIZONS
from hazecast.sources.registry import stale_retrains
from hazecast.sources.scratch import staged
from hazecast.sources.tables import OverwriteTable


def _write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], report_dir: str
) -> dict[str, DataFrame]:
    written_dfs = parallel_map(
        spark,
        lambda name: OverwriteTable(spark, f"{report_dir}/{name}").write(reports[name]),
        list(reports),
    )
    return dict(zip(reports, written_dfs))


def run_profile(features_df: DataFrame, report_dir: str) -> dict[str, DataFrame]:
    """Profile the feature table: check for nulls, duplicates and gaps, and write the aggregates used for charts."""
    reports = {
        "summary": quality.series_summary(features_df),
        "correlation_matrix": correlation.correlation_matrix(features_df),
        "correlation_ranking": correlation.correlation_ranking(features_df),
        "null_counts": quality.null_counts(features_df),
        "describe_series": distribution.describe_series(features_df),
        "aqi_histogram": distribution.aqi_histogram(features_df),
        "hourly_boxplot": distribution.hourly_boxplot(features_df),
        "dominant_counts": distribution.dominant_pollutant_counts(features_df),
    }
    return _write_reports(features_df.sparkSession, reports, report_dir)


def run_monitoring(
    features_df: DataFrame,
    polls_df: DataFrame,
    pollution_archive_df: DataFrame,
    registry_df: DataFrame,
    report_dir: str,
) -> dict[str, DataFrame]:
    """Report silent failures such as missing rows, unlabelled rows and stuck values."""
    with staged(live.check_polls(polls_df), "polls") as checked_df:
        valid_df = live.valid_polls(checked_df)
        live_features_df = live.hourly_rows(
            valid_df, previous_hours(pollution_archive_df, valid_df)
        )
        reports = {
            "ingest_freshness": quality.ingest_freshness(checked_df, features_df),
            "feature_skew": quality.feature_skew(features_df, live_features_df),
            "alignment_audit": quality.alignment_audit(features_df),
            "stuck_stretches": quality.stuck_stretches(features_df),
            "stale_retrains": stale_retrains(registry_df),
        }
        return _write_reports(features_df.sparkSession, reports, report_dir)


def run_evaluation(
    forecast_log_df: DataFrame, features_df: DataFrame, report_dir: str
) -> dict[str, DataFrame]:
    """Evaluate logged forecasts whose target time has passed, both alone and blended with the persistence baseline."""
    with staged(
        evaluation.scored_forecasts(forecast_log_df, features_df), "scored"
    ) as scored_df:
        reports = {
            "regression_metrics": evaluation.regression_metrics(scored_df),
            "best_model_per_horizon": evaluation.best_model_per_horizon(scored_df),
            "error_drift": evaluation.error_drift(scored_df),
            "blend_fixed": evaluation.blend_fixed(scored_df),
            "blend_validation": evaluation.blend_validation(scored_df),
            "alert_verification": alerts.verify_alerts(scored_df),
        }
        return _write_reports(features_df.sparkSession, reports, report_dir)


def run_audit(
    features_df: DataFrame,
    registry_df: DataFrame,
    output_table: OverwriteTable,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Backtest every registered forest over its serving period and write the resulting metrics."""
    with supervised_set(features_df, horizons) as dataset:
        return output_table.write(audit_served_models(dataset, registry_df))
