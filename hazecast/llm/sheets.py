"""Store a corpus as sheets: blocks of documents sorted by id, written once as 32-bit word hashes.

Every word has a global position (``place``) that packs its sheet number and its offset in the sheet into one integer,
so the earliest word is the one with the lowest position. Sheets are bucketed by ``shelf``, the id of the range
partition they come from. Lookups are shuffled to those buckets, so the sheets do not need to be shuffled again.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.arrays import (
    WordSpans,
    build_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
    concat_aranges,
)
from hazecast.llm.frames import (
    DOC_KEY_COLUMNS,
    limit_arrow_batch_size,
    select_keyed_texts,
)
from hazecast.llm.probes import build_coverage_mask
from hazecast.models.batches import freeze_gc
from hazecast.sources.scratch import (
    bucketed,
    coalesce_small_result,
    materialize_lookup_table,
)

OFFSET_BITS = 32
# Skew threshold: a sheet with more requested words than this is replicated, and its requests are salted across replicas.
WORDS_PER_COPY = 8_000_000

_PARTITION_ID_BITS = 12
_RANGE_COLUMNS = ("lot", "anchor", "start", "end")
_BLOCK_SCHEMA = "sheet long, n_places long, bounds binary, words binary, doc_id array<long>, text_key array<long>"
_EXCERPT_SCHEMA = "lot long, anchor long, doc_id long, text_key long, first long, place long, words binary, is_cut binary"


def _lists_to_matrix(lists: pa.Array | None, width: int) -> np.ndarray:
    return (
        np.zeros(0, np.int64) if lists is None else lists.flatten().to_numpy()
    ).reshape(-1, width)


def _unwrap_scalar(scalar: pa.Scalar) -> pa.Array | pa.Buffer | int | None:
    """Unwrap an Arrow scalar, returning lists as Arrow arrays and binary values as buffers to avoid a copy."""
    if isinstance(scalar, pa.ListScalar):
        return scalar.values
    return scalar.as_buffer() if isinstance(scalar, pa.BinaryScalar) else scalar.as_py()


class Sheet(NamedTuple):
    """A block of documents: its number and a (2, n) array of document start and end offsets."""

    number: int
    bounds: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Sheet":
        return cls(row["sheet"], np.frombuffer(row["bounds"], np.int64).reshape(2, -1))

    @property
    def origin(self) -> int:
        return self.number << OFFSET_BITS

    @property
    def length(self) -> int:
        return self.bounds[1, -1]

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds[0], offsets, "right") - 1

    def around(self, offsets: np.ndarray) -> np.ndarray:
        """Return a (2, n) array with the start and end of the document containing each offset."""
        return self.bounds[:, self.owners(offsets)]

    def cuts(self, row: dict) -> np.ndarray:
        """Return the row's ``cuts`` as a (3, n) array of start offsets, end offsets and exact-duplicate flags."""
        cuts = _lists_to_matrix(row["cuts"], 3) - [self.origin, self.origin, 0]
        return cuts[np.argsort(cuts[:, 0])].T

    def is_cut(self, row: dict) -> np.ndarray:
        return build_coverage_mask(*self.cuts(row)[:2], self.length)

    def row(self, **arrays: np.ndarray) -> dict[str, list]:
        """Return the columns of a single-row table for this sheet, with ``arrays`` serialized as bytes."""
        return {"sheet": [self.number]} | {
            name: [array.tobytes()]
            for name, array in dict(arrays, bounds=self.bounds).items()
        }


def map_blocks(
    rows: DataFrame, func: Callable[[Sheet, dict], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and return the columns it produces. Rows must have ``sheet`` and ``bounds``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        for names, scalars in (
            (batch.column_names, values)
            for batch in batches
            for values in zip(*batch.columns)
        ):
            row = dict(zip(names, map(_unwrap_scalar, scalars)))
            yield pa.RecordBatch.from_pydict(func(Sheet.of(row), row), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _deduplicate_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = [()]
    for batch in batches:
        keys = [keys[-1], *zip(*(batch[name].to_pylist() for name in DOC_KEY_COLUMNS))]
        if any(is_new := [key != prev_key for prev_key, key in zip(keys, keys[1:])]):
            yield batch.filter(is_new)


def _choose_partition_ids(spark: SparkSession) -> list[int]:
    """Return one id per shuffle partition, in ascending order, chosen to minimize bucket collisions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates_df = spark.range(
        min(8 * n_partitions, 2 ** (63 - OFFSET_BITS - _PARTITION_ID_BITS)),
        numPartitions=1,
    )
    rank_in_bucket = F.expr(
        f"row_number() OVER (PARTITION BY pmod(hash(id), {n_partitions}) ORDER BY id)"
    )
    return sorted(
        row.id
        for row in candidates_df.withColumn("turn", rank_in_bucket)
        .orderBy("turn", "id")
        .take(n_partitions)
    )


@contextmanager
def stored_sheets(docs: DataFrame, spacing: int) -> Iterator[DataFrame]:
    """Yield the sheets of ``docs``, readable until the context exits. Each text is padded by ``spacing`` positions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    partition_ids = _choose_partition_ids(docs.sparkSession)

    def build_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = partition_ids[TaskContext.get().partitionId()]
        for batch_index, batch in enumerate(_deduplicate_documents(batches)):
            if batch_index >> _PARTITION_ID_BITS:
                raise ValueError(
                    "A partition has too much text; raise spark.sql.shuffle.partitions"
                )
            word_spans = (
                WordSpans(chunk["text"])
                for chunk in split_batches_by_bytes([batch], "text")
            )
            counts, hashes = map(
                np.concatenate,
                zip(
                    *(
                        (spans.counts, spans.hashes().astype(np.uint32))
                        for spans in word_spans
                    )
                ),
            )
            starts = lengths_to_offsets(counts + spacing)
            words = np.zeros(starts[-1], np.uint32)
            words[np.repeat(starts[:-1], counts) + concat_aranges(counts)] = hashes
            sheet = Sheet(
                partition_id << _PARTITION_ID_BITS | batch_index,
                starts[:-1] + [0 * counts, counts],
            )
            metadata = {name: [batch[name].to_pylist()] for name in DOC_KEY_COLUMNS} | {
                "n_places": [len(words)]
            }
            yield pa.RecordBatch.from_pydict(
                sheet.row(words=words) | metadata, arrow_schema
            )

    sorted_df = (
        limit_arrow_batch_size(select_keyed_texts(docs))
        .repartitionByRange(len(partition_ids), *DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    sheets_df = sorted_df.mapInArrow(build_sheets, _BLOCK_SCHEMA).withColumn(
        "shelf", F.shiftright("sheet", _PARTITION_ID_BITS)
    )
    with bucketed(sheets_df, "shelf", len(partition_ids), "sheets") as bucketed_df:
        yield bucketed_df


def join_block_columns(sheets_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join each row of ``requests_df`` to its sheet's columns. Expects at most one row per ``sheet``."""
    lookup_df = (
        requests_df.drop("bounds")
        .withColumnRenamed("sheet", "wanted")
        .hint("shuffle_hash")
    )
    # ``shelf`` must be the only equi-join key, or Spark will not use the bucketing.
    join_condition = F.expr(
        f"shelf = shiftright(wanted, {_PARTITION_ID_BITS}) AND sheet - wanted = 0"
    )
    return sheets_df.join(lookup_df, join_condition).drop("wanted")


def _slice_excerpts(sheet: Sheet, row: dict) -> dict:
    group_ids, anchors, *range_bounds = _lists_to_matrix(
        row["ranges"], len(_RANGE_COLUMNS)
    ).T
    doc_indices = sheet.owners(anchors - sheet.origin)
    doc_bounds = sheet.around(anchors - sheet.origin)
    starts, ends = np.clip(np.array(range_bounds) - sheet.origin, *doc_bounds)
    offsets = np.repeat(starts, ends - starts) + concat_aranges(ends - starts)
    excerpt_bounds = lengths_to_offsets(ends - starts)
    return {name: row[name].take(doc_indices) for name in DOC_KEY_COLUMNS} | {
        "lot": group_ids,
        "anchor": anchors,
        "first": starts - doc_bounds[0],
        "place": sheet.origin + starts,
        "words": build_binary_array(
            np.frombuffer(row["words"], np.uint32)[offsets], excerpt_bounds
        ),
        "is_cut": build_binary_array(sheet.is_cut(row)[offsets], excerpt_bounds),
    }


def extract_excerpts(
    sheets_df: DataFrame, ranges_df: DataFrame, cuts_df: DataFrame
) -> DataFrame:
    """Extract the ``words`` between positions ``start`` and ``end``, clipped to the document containing ``anchor``.

    Each excerpt has its range's ``lot`` and ``anchor``, the ``DOC_KEY_COLUMNS``, and its start as both a word offset
    in the document (``first``) and a global position (``place``). ``is_cut`` flags the words covered by any ``cut``
    of its ``sheet``.
    """
    ranges_df = ranges_df.withColumns(
        {
            "sheet": F.shiftright("anchor", OFFSET_BITS),
            "range": F.array(*_RANGE_COLUMNS),
        }
    )
    replica_counts_df = ranges_df.groupBy("sheet").agg(
        F.expr(f"ceil(sum(end - start) / {WORDS_PER_COPY}) AS copies")
    )
    aggregations = F.collect_list("range").alias("ranges"), F.collect_set("cut").alias(
        "cuts"
    )
    if (
        skewed_df := coalesce_small_result(replica_counts_df.where("copies > 1"))
    ).isEmpty():
        requests_df = (
            ranges_df.unionByName(cuts_df, allowMissingColumns=True)
            .groupBy("sheet")
            .agg(*aggregations)
        )
        return map_blocks(
            join_block_columns(
                sheets_df, coalesce_small_result(requests_df.where("size(ranges) > 0"))
            ),
            _slice_excerpts,
            _EXCERPT_SCHEMA,
        )

    skewed_df = materialize_lookup_table(skewed_df, "busy-sheets")
    salted_df = ranges_df.join(skewed_df, "sheet", "left").withColumn(
        "copy", F.zeroifnull(F.pmod(F.xxhash64("range"), "copies"))
    )
    replica_ids = F.expr("explode(sequence(0L, coalesce(copies, 1) - 1))")
    salted_df = salted_df.unionByName(
        cuts_df.join(skewed_df, "sheet", "left").withColumn("copy", replica_ids),
        allowMissingColumns=True,
    )
    requests_df = (
        salted_df.groupBy("sheet", "copy").agg(*aggregations).where("size(ranges) > 0")
    )
    replicas_df = (
        join_block_columns(sheets_df, skewed_df)
        .withColumn("copy", replica_ids)
        .where("copy > 0")
        .drop("copies")
    )
    replicas_df = replicas_df.join(requests_df.hint("shuffle_hash"), ["sheet", "copy"])
    return map_blocks(
        join_block_columns(sheets_df, requests_df.where("copy = 0")).unionByName(
            replicas_df
        ),
        _slice_excerpts,
        _EXCERPT_SCHEMA,
    )
