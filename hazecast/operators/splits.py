"""Chronological train/test splits that prevent label leakage.

Rows just before the test period have labels that fall inside it. These rows are marked ``purged``
and excluded from both training and testing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.grid import series_window_sql
from hazecast.schema import DEFAULT_HORIZON, SERIES_KEY

TEST_PERCENT = 20

# Features with a standard deviation below this are treated as constant and are not scaled.
MIN_STDDEV = 1e-9


def split_column(horizon: int) -> str:
    return f"split_{horizon}"


def with_split(df: DataFrame, test_slot: int | str, horizon: int | str) -> DataFrame:
    """Add ``split`` and ``test_start``. ``test_slot`` and ``horizon`` may be numbers or column names."""
    split_expr = f"""CASE WHEN slot >= {test_slot} THEN 'test'
                     WHEN slot + {horizon} < {test_slot} THEN 'train'
                     ELSE 'purged' END"""
    return df.withColumns(
        {
            "split": F.expr(split_expr),
            "test_start": clock.hour_bucket_to_timestamp(F.expr(str(test_slot))),
        }
    )


def series_split_sql(
    label: str,
    horizon: int,
    test_percent: int = TEST_PERCENT,
    keys: Sequence[str] = SERIES_KEY,
) -> str:
    """Return SQL that assigns labelled rows to splits, holding out the latest ``test_percent`` of each series."""
    full_window = series_window_sql(
        keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    running_window = series_window_sql(keys, "ROWS UNBOUNDED PRECEDING")
    lookahead_window = series_window_sql(
        keys, f"RANGE BETWEEN UNBOUNDED PRECEDING AND {horizon} FOLLOWING"
    )
    n_before_test = f"count({label}) {full_window} * {100 - test_percent} DIV 100"
    return f"""CASE WHEN count({label}) {running_window} > {n_before_test} THEN 'test'
                    WHEN count({label}) {lookahead_window} > {n_before_test} THEN 'purged'
                    ELSE 'train' END"""


def purged_split(
    df: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    test_percent: int = TEST_PERCENT,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``split`` and ``test_start`` to a training DataFrame, splitting each series independently.

    Intended for models that are fitted per series. Reuses the input's partitioning.
    """
    split_df = df.selectExpr(
        "*", f"{series_split_sql('slot', horizon, test_percent, keys)} AS split"
    )
    test_slot = F.min(F.expr("IF(split = 'test', slot, NULL)")).over(
        Window.partitionBy(*keys)
    )
    return split_df.withColumn("test_start", clock.hour_bucket_to_timestamp(test_slot))


@dataclass(frozen=True)
class SplitCutoff:
    """A train/test cutoff time shared by all series, with the row count of each split."""

    horizon: int
    test_slot: int
    last_slot: int
    n_train: int
    n_purged: int
    n_test: int

    @property
    def train(self) -> str:
        return f"slot < {self.test_slot - self.horizon}"

    @property
    def test(self) -> str:
        return f"slot >= {self.test_slot}"


def count_labels_by_hour(df: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Count labelled rows (``n``) per ``horizon`` and ``slot``, with the cumulative count (``upto``) and ``total``.

    ``labels`` maps each horizon to its label column. The result has one row per horizon and hour
    regardless of the number of series, so ranking across all series needs no global sort.
    """
    count_exprs = ", ".join(
        f"struct({horizon} AS horizon, count({label}) AS n)"
        for horizon, label in labels.items()
    )
    hourly_counts = (
        df.groupBy("slot")
        .agg(F.expr(f"array({count_exprs}) AS counts"))
        .selectExpr("slot", "inline(counts)")
    )
    horizon_window = Window.partitionBy("horizon")
    return hourly_counts.filter("n > 0").withColumns(
        {
            "upto": F.sum("n").over(horizon_window.orderBy("slot")),
            "total": F.sum("n").over(horizon_window),
        }
    )


def compute_pooled_cutoffs(
    df: DataFrame, labels: Mapping[int, str], test_percent: int = TEST_PERCENT
) -> list[SplitCutoff]:
    """Compute the shared cutoff for each horizon that has labelled rows.

    A pooled model needs a single cutoff for all series. With per-series cutoffs, one city's training rows
    would leak the weather of another city's test period.
    """
    slot_if_test = F.expr(
        f"IF(upto > total * {100 - test_percent} DIV 100, slot, NULL)"
    )
    hourly_counts = count_labels_by_hour(df, labels).withColumn(
        "test_slot", F.min(slot_if_test).over(Window.partitionBy("horizon"))
    )
    split_sizes = [
        F.expr(f"sum(IF(split = '{split}', n, 0)) AS n_{split}")
        for split in ("train", "purged", "test")
    ]
    cutoffs = (
        with_split(hourly_counts, "test_slot", "horizon")
        .groupBy("horizon", "test_slot")
        .agg(F.max("slot").alias("last_slot"), *split_sizes)
    )
    return [SplitCutoff(**row.asDict()) for row in sorted(cutoffs.collect())]


def standardize(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize ``columns`` in train and test rows using training statistics. Return no rows if train is empty."""
    mean_exprs = ", ".join(f"avg({name})" for name in columns)
    stddev_exprs = ", ".join(f"stddev_pop({name})" for name in columns)
    train_df = split_df.filter("split = 'train'")
    n_train, means, stddevs = train_df.selectExpr(
        "count(*)", f"array({mean_exprs})", f"array({stddev_exprs})"
    ).first()
    if not n_train:
        return split_df.limit(0)
    scaled_columns = {
        name: F.expr(
            f"({name} - double('{mean!r}')) / double('{1.0 if stddev < MIN_STDDEV else stddev!r}')"
        )
        for name, mean, stddev in zip(columns, means, stddevs)
    }
    return split_df.filter("split != 'purged'").withColumns(scaled_columns)
