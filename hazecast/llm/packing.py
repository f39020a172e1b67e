"""Pack tokenized documents into fixed-length training sequences with little padding.

Apply ``split_into_chunks``, ``assign_chunks_to_sequences`` and ``build_sequences`` in that order. Only the histogram
of chunk lengths is collected to the driver, and only the resulting packing plan is broadcast to the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.bpe import TOKEN_ID_DTYPE, token_id_to_bytes
from hazecast.llm.frames import (
    doc_id,
    with_group_rank,
    hash_to_unit_interval,
    flatten_row_struct,
)
from hazecast.llm.pack_plan import PlacementRun, build_packing_plan
from hazecast.sources.scratch import materialize

_ID_BYTES = TOKEN_ID_DTYPE.itemsize


def split_into_chunks(encoded_df: DataFrame, window: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them into chunks of ``window`` tokens plus a remainder.

    A document that fits in the window is never split. Null or empty ``ids`` yield one chunk containing only ``end_id``.

    Returns:
        ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    """
    ids = F.concat(F.coalesce("ids", F.lit(b"")), token_id_to_bytes(end_id))
    terminated_df = encoded_df.select(doc_id().alias("doc_id"), ids.alias("ids"))
    doc_tokens = F.expr(f"length(ids) DIV {_ID_BYTES}")
    return terminated_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    ).select(
        "doc_id",
        "start",
        F.least(doc_tokens - F.col("start"), F.lit(window)).alias("length"),
        doc_tokens.alias("doc_tokens"),
        F.substring(
            "ids", (F.col("start") * _ID_BYTES + 1).cast("int"), window * _ID_BYTES
        ).alias("ids"),
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    window: int,
    depth: int = 3,
    n_sizes: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Sequences with similar contents get adjacent ids, so shuffle them before training, as ``assign_shards`` does.

    Args:
        chunks_df: Rows with a ``length`` from 1 to ``window``. Other columns are preserved, except that existing
            ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are assigned individually.
        depth, n_sizes: See ``build_packing_plan``.
        seed: Determines which chunks of the same length are packed together.
    """
    wrapped_df = chunks_df.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long").alias("length"),
        hash_to_unit_interval(F.lit(seed), F.to_json(F.struct("*"))).alias("draw"),
    )
    wrapped_df = materialize(wrapped_df, "pieces")
    length_or_zero = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in wrapped_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )

    # The plan is small enough to broadcast: each run either exhausts a length or fills a block of sequences, and the
    # window size bounds the number of both.
    plan = np.array(build_packing_plan(histogram, depth, n_sizes), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(
            pa.table(dict(zip(PlacementRun._fields, plan.T)))
        )
    )
    assigned_df = (
        with_group_rank(wrapped_df, ["length"], "draw", [])
        .join(runs_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("draw", "length", "rank")
    )
    return flatten_row_struct(
        assigned_df.withColumn("offset", cumulative_length - F.col("length")),
        "sequence_id",
        "offset",
    )


def build_sequences(assigned_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` padded to ``window`` and ``pieces`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, window * _ID_BYTES, token_id_to_bytes(pad_id)).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
