"""Incrementally refresh a stored training set after late-arriving or updated feature rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators import influence
from hazecast.operators.features import FEATURES, LEVEL, training_frame
from hazecast.operators.grid import on_hour_rows
from hazecast.plans.ingest import run_pending_writes
from hazecast.schema import PRIMARY_KEY, SERIES_KEY
from hazecast.sources.feature_store import FeatureTable
from hazecast.sources.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_small,
    staged,
)
from hazecast.sources.tables import Quarantine
from hazecast.sources.training_set import TRAINING_SET_SCHEMA, TrainingSet

# Rows whose numeric values all differ by at most this tolerance are rewritten but not reported as changed.
CHANGE_TOLERANCE = 1e-6

log = logging.getLogger(__name__)


def diff_supervised_sets(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two supervised sets, with their ``after_df`` values and ``change_type``."""
    value_struct = F.struct(
        *[name for name in TRAINING_SET_SCHEMA.names if name not in PRIMARY_KEY]
    )
    joined_df = before_df.select(*PRIMARY_KEY, value_struct.alias("old")).join(
        after_df.select(*PRIMARY_KEY, value_struct.alias("new")),
        list(PRIMARY_KEY),
        "full",
    )
    max_abs_diff = f"greatest({', '.join(f'abs(old.{name} - new.{name})' for name in (*FEATURES, LEVEL))})"
    change_type = f"""CASE WHEN old IS NULL THEN 'added'
                           WHEN new IS NULL THEN 'removed'
                           WHEN old.is_imputed != new.is_imputed OR {max_abs_diff} > {CHANGE_TOLERANCE}D THEN 'changed'
                           ELSE 'unchanged' END"""
    return joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        *PRIMARY_KEY, "new.*", f"{change_type} AS change_type"
    )


def _to_day_start_timestamps(days_df: DataFrame) -> DataFrame:
    return days_df.select(
        clock.hour_bucket_to_timestamp(F.col("day_no") * 24).alias("timestamp")
    )


def _build_day_lookup(days_df: DataFrame) -> DataFrame:
    return materialize_lookup_table(influence.to_day_bitmaps(days_df), "day-sets")


def run_refresh(
    pending_df: DataFrame,
    feature_table: FeatureTable,
    training_set: TrainingSet,
    quarantine: Quarantine,
) -> DataFrame:
    """Apply pending writes to the feature table and recompute the days of ``training_set`` that they can affect.

    If the training set does not exist, it is first built from the current feature table. The affected days depend
    only on the writes and the updated table, so a run interrupted at any point can be completed by rerunning it.

    Returns:
        The primary key and ``change_type`` of every row that this run added, changed or removed.
    """
    if not training_set.exists():
        training_set.create(training_frame(feature_table.read(), training_set.horizon))
    written_df = run_pending_writes(pending_df, feature_table, quarantine)

    cities_df = materialize_lookup_table(
        on_hour_rows(written_df).select(*SERIES_KEY).distinct(), "written-cities"
    )
    with staged(
        influence.build_day_index(
            feature_table.read().join(cities_df, list(SERIES_KEY), "left_semi")
        ),
        "day-census",
    ) as day_index:
        affected_days = materialize_lookup_table(
            influence.find_affected_days(written_df, day_index, training_set.horizon),
            "affected-days",
        )
        input_days = materialize_small(
            influence.find_input_days(affected_days, day_index, training_set.horizon),
            "input-days",
        )
    existing_df = training_set.read(_to_day_start_timestamps(affected_days))
    features_df = feature_table.read_periods_of(_to_day_start_timestamps(input_days))
    affected_days = _build_day_lookup(affected_days)
    input_days = _build_day_lookup(input_days)
    before_df = influence.filter_by_day_bitmaps(existing_df, affected_days)
    after_df = influence.recompute_rows(
        features_df, input_days, affected_days, training_set.horizon
    )

    with staged(diff_supervised_sets(before_df, after_df), "differences") as changes_df:
        change_counts = dict(changes_df.groupBy("change_type").count().collect())
        if change_counts:
            training_set.apply(changes_df)
        log.info(
            "The %dh training set was refreshed: %s",
            training_set.horizon,
            change_counts,
        )
        return materialize(
            changes_df.filter("change_type != 'unchanged'").select(
                *PRIMARY_KEY, "change_type"
            ),
            "changes",
        )


def with_change_types(refreshed_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the refreshed training set plus its removed keys, with a ``change_type`` on every row.

    Only rows from days that contain a change are shuffled for the join.
    """
    changed_days = _build_day_lookup(influence.with_day_no(changes_df))
    affected_df = influence.filter_by_day_bitmaps(refreshed_df, changed_days).join(
        changes_df, list(PRIMARY_KEY), "full"
    )
    unaffected_df = influence.filter_by_day_bitmaps(
        refreshed_df, changed_days, inside=False
    )
    return affected_df.unionByName(unaffected_df, allowMissingColumns=True).fillna(
        {"change_type": "unchanged"}
    )
