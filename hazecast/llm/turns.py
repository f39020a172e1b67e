"""Shared helpers for conversation operators. A conversation is all rows with one ``conv_id`` and may be any length."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.frames import limit_arrow_batch_size, text_or_empty

_DIGESTS_PER_BATCH = 10_000


def normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Select ``conv_id`` and ``turn`` as longs, and ``role`` and ``text`` with nulls replaced by empty strings."""
    key_columns = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    return limit_arrow_batch_size(
        turns_df.select(
            *key_columns,
            *[text_or_empty(name).alias(name) for name in ("role", "text")],
        )
    )


def enumerate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair a task's non-empty batches with ids that increase monotonically across a range-partitioned table."""
    return enumerate(
        (batch for batch in batches if batch.num_rows),
        TaskContext.get().partitionId() << 32,
    )


def hash_concatenated_pieces(
    pieces_df: DataFrame, key_columns: Sequence[str], separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's ``piece`` values joined by ``separator``.

    Pieces are hashed incrementally, so the full text is never held in memory. A key's pieces must be contiguous and
    in order within one partition. Empty pieces are skipped.
    """
    schema = StructType([*pieces_df.select(*key_columns).schema]).add(
        "sha256", "string"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key_values, group in groupby(rows, lambda row: row[:-1]):
            pieces = (piece for *_, piece in group if piece)
            digest = hashlib.sha256(next(pieces, b""))
            for piece in pieces:
                digest.update(separator.encode() + piece)
            yield *key_values, digest.hexdigest()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return pieces_df.select(*key_columns, F.col("piece").cast("binary")).mapInArrow(
        hash_batches, schema
    )
