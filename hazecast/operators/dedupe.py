"""Deduplicate rows by key using an explicit ordering.

Spark rows are unordered, so ``dropDuplicates`` keeps an arbitrary one. These functions use aggregates,
so each task shuffles at most one row per key regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _keep(F.min_by, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each key. Nulls rank below all other values."""
    return _keep(F.max_by, df, keys, order_by)


def _keep(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
    )
