"""Batched point lookups against the feature table, for many cities at once."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.dedupe import keep_last
from hazecast.schema import SERIES_KEY

# (series, day) pairs are hashed into this many buckets, which caps the bucket list at a few tens of megabytes.
SERIES_DAY_BUCKETS = 2**21

_MAX_PUSHDOWN_RANGES = 16


def prune_to_probe_days(
    features: DataFrame, probes: DataFrame, time_column: str
) -> DataFrame:
    """Filter ``features`` to the UTC days that appear in the probes' ``time_column``.

    Probes mostly target recent hours, so this avoids shuffling years of history in a later join. The
    collected list has one entry per calendar day, however many probes there are. The days are also expressed
    as a few time ranges, so that predicate pushdown can skip the Parquet files and row groups of other days.
    """
    return _filter_to_days(
        features,
        [
            day
            for (day,) in probes.select(clock.to_time_bucket(time_column, 24))
            .distinct()
            .dropna()
            .collect()
        ],
    )


def _filter_to_days(features: DataFrame, days: Sequence[int]) -> DataFrame:
    days = sorted(days)
    if not days:
        return features.limit(0)
    split_indices = nlargest(
        _MAX_PUSHDOWN_RANGES - 1,
        range(1, len(days)),
        key=lambda i: days[i] - days[i - 1],
    )
    day_start_sql = f"timestamp_seconds({{}}L * {clock.SECONDS_PER_DAY})".format
    range_predicates = [
        f"timestamp >= {day_start_sql(days[start])} AND timestamp < {day_start_sql(days[end - 1] + 1)}"
        for start, end in pairwise([0, *sorted(split_indices), len(days)])
    ]
    day_predicate = f"floor(unix_seconds(timestamp) / {clock.SECONDS_PER_DAY}) IN ({', '.join(f'{day}L' for day in days)})"
    return features.filter(" OR ".join(range_predicates)).filter(day_predicate)


def prune_to_probe_series_days(
    features: DataFrame,
    probes: DataFrame,
    time_column: str,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Like ``prune_to_probe_days``, but filter by (series, day) pair rather than by day alone.

    Hash collisions can produce false positives, so this is a pre-filter for a join and does not replace it.
    """
    feature_bucket, probe_bucket = (
        F.pmod(F.xxhash64(*keys, clock.utc_date(name)), SERIES_DAY_BUCKETS)
        for name in ("timestamp", time_column)
    )
    probe_keys = probes.dropna(subset=time_column).select(
        clock.to_time_bucket(time_column, 24).alias("day"), probe_bucket.alias("_cell")
    )
    distinct_keys = (
        probe_keys.selectExpr("stack(2, day, NULL, NULL, _cell) AS (day, _cell)")
        .distinct()
        .toArrow()
    )
    buckets_df = F.broadcast(
        features.sparkSession.createDataFrame(
            distinct_keys.select(["_cell"]).drop_null()
        )
    )
    return _filter_to_days(features, distinct_keys["day"].drop_null().to_pylist()).join(
        buckets_df, feature_bucket == F.col("_cell"), "left_semi"
    )


def point_lookup(
    probes: DataFrame, features: DataFrame, time_column: str, output_column: str = "aqi"
) -> DataFrame:
    """Left-join probes to ``features`` on city and ``time_column``, adding a ``found`` flag and the AQI as ``output_column``.

    Only exact matches count: falling back to the nearest or latest row would misreport it as the missing hour's value.
    """
    lookup_df = features.selectExpr(
        "city_name",
        f"timestamp AS {time_column}",
        "true AS found",
        f"aqi AS {output_column}",
    )
    joined_df = probes.join(lookup_df, ["city_name", time_column], "left").withColumn(
        "found", F.isnotnull("found")
    )
    return joined_df.select(*probes.columns, "found", output_column)


def get_latest_rows(features: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the latest stored row for each series."""
    return keep_last(features, keys, ["timestamp"])
