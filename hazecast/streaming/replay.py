"""Helpers for testing a streaming job by replaying a recorded table into a landing folder in batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the ID in ``arrival_col``, leaving the rows unchanged."""
    min_id, max_id = (
        float(value or 0)
        for value in df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    batch_index = F.least(
        F.floor((F.col(arrival_col) - min_id) * num_batches / (max_id - min_id + 1)),
        F.lit(num_batches - 1),
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def append_to_landing(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
