"""Build a prefix trie over conversation turns and compute the tokens that prefix sharing would save.

1. Texts are reduced to digests and word counts on the map side, so no text is shuffled.
2. Each conversation's path of digests is range-partitioned and sorted into shards. A frequent first turn or a frequent
   conversation simply spans several shards, which avoids skew.
3. Each shard dictionary-encodes its digests, builds a ternary search tree, and aggregates it bottom-up.
4. Only the nodes on a shard's first and last path can also occur in other shards. These boundary nodes are merged.

Each row holds at most one band (a fixed-size range) of turns. Longer conversations are split into segments, each under
a root that identifies all preceding turns. The deeper bands are aggregated first, and their totals are added to the
node where the preceding segment ends.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm.arrays import (
    WordSpans,
    get_binary_buffers,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from hazecast.llm.search_tree import NO_NODE, SearchTree
from hazecast.llm.turns import enumerate_batches, normalize_turns
from hazecast.sources.scratch import materialize_lookup_table, materialize, staged

TURNS_PER_BAND = 1_024
TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *TOTAL_COLUMNS)

_DIGEST_BYTES = 16
_NUMERIC_FIELDS = [
    (name, pa.int64()) for name in ("shard", "node", "parent", "words", *NODE_COLUMNS)
]
_LOCAL_NODE_SCHEMA = pa.schema(
    [
        *_NUMERIC_FIELDS,
        ("is_leaf", pa.bool_()),
        ("key", pa.binary()),
        ("ends", pa.list_(pa.int64())),
    ]
)


class PrefixTrie(NamedTuple):
    """The result of ``build_prefix_trie``. A node is keyed by its ``depth`` and the minimum ``conv_id`` of its members.

    Attributes:
        nodes: One row per node, with its key; ``parent_conv_id``; ``n_convs``, the number of members (conversations
            that start with the node's prefix); ``n_children``; and the subtree totals ``n_leaves`` and
            ``saved_tokens``, which include the node itself. A node saves ``n_convs - 1`` times the word count of its
            last turn.
        endings: The ids of the conversations that end at each node, as sorted ``ends`` arrays. Large sets are split
            across several rows with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def _hash_turns(turns_df: DataFrame) -> DataFrame:
    """Reduce each turn to a ``step`` struct of its turn number, a digest of its role and text, and its word count."""

    @F.arrow_udf("int")
    def count_words(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([WordSpans(batch["text"]).counts for batch in batches]),
            pa.int32(),
        )

    message = F.concat_ws(":", F.octet_length("role"), "role", "text")
    digest = F.unhex(F.substring(F.sha2(message, 256), 1, 2 * _DIGEST_BYTES))
    step = F.struct("turn", digest.alias("digest"), count_words("text").alias("words"))
    return (
        normalize_turns(turns_df)
        .dropna(subset="conv_id")
        .select("conv_id", step.alias("step"))
    )


def _build_path_segments(steps_df: DataFrame) -> DataFrame:
    """Collect the digest ``path`` and the ``words`` counts per conversation and band, which starts at depth ``base``."""
    segments_df = steps_df.groupBy("conv_id", "base").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path_expr = (
        "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path"
    )
    return segments_df.selectExpr("conv_id", "base", path_expr, "steps.words AS words")


def _split_into_bands(steps_df: DataFrame, band_size: int) -> DataFrame:
    """Split long conversations into segments, each with a ``root`` hash of the preceding segments.

    A conversation that ends on a full band gets an extra empty segment, so a root has the same members as the node
    that ends the preceding segment.
    """
    sorted_df = steps_df.repartitionByRange("conv_id", "step").sortWithinPartitions(
        "conv_id", "step"
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"run": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        ),
        "runs",
    )
    runs_df = indexed_df.groupBy("conv_id", "run").agg(
        F.min("at").alias("first"), F.count("*").alias("n")
    )
    offsets_df = runs_df.selectExpr(
        "conv_id",
        "run",
        "sum(n) OVER (PARTITION BY conv_id ORDER BY run) - n - first AS shift",
    )
    positions_df = indexed_df.join(offsets_df, ["conv_id", "run"]).selectExpr(
        "conv_id", "step", "at + shift AS position"
    )
    positions_df = positions_df.unionByName(
        runs_df.groupBy("conv_id").agg(F.sum("n").alias("position")), True
    )
    segments_df = materialize(
        _build_path_segments(
            positions_df.withColumn(
                "base", F.expr(f"position - position % {band_size}")
            )
        ),
        "bands",
    )

    preceding_window = "OVER (PARTITION BY conv_id ORDER BY base ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hashes_df = segments_df.selectExpr(
        "conv_id", "base", *[f"xxhash64({n}, base, path) AS half_{n}" for n in (0, 1)]
    )
    xor_exprs = ", ".join(
        f"zeroifnull(bit_xor(half_{n}) {preceding_window})" for n in (0, 1)
    )
    roots_df = hashes_df.selectExpr(
        "conv_id", "base", f"unhex(format_string('%016x%016x', {xor_exprs})) AS root"
    )
    return segments_df.join(roots_df, ["conv_id", "base"])


def _compute_boundary_keys(
    tree: SearchTree, parents: list[int], dictionary: np.ndarray
) -> list[bytes | None]:
    """Return a shard-independent key for each node on the first or last path, and ``None`` for all other nodes."""
    keys: list[bytes | None] = [None] * len(parents)
    for node in (tree.ends[0], tree.ends[-1]):
        path, hasher = [], hashlib.sha256()
        while node != NO_NODE:
            path.append(node)
            node = parents[node]
        for node in reversed(path):
            hasher.update(dictionary[tree.symbol[node]].tobytes())
            keys[node] = hasher.digest()
    return keys


def _build_shard_nodes(
    shard_id: int, segments: pa.RecordBatch, band_size: int
) -> pa.RecordBatch:
    """Build the trie nodes of one shard, with partial aggregates over that shard's segments."""
    data, offsets = get_binary_buffers(segments["path"])
    dictionary, first_indices, turn_ids = np.unique(
        data.view(f"V{_DIGEST_BYTES}"), return_index=True, return_inverse=True
    )
    offsets, turn_ids = offsets // _DIGEST_BYTES, turn_ids.tolist()
    tree = SearchTree(
        [turn_ids[start:stop] for start, stop in pairwise(offsets.tolist())]
    )
    n_nodes = len(tree.symbol)
    end_nodes = np.array(tree.ends)
    conv_ids = segments["conv_id"].to_numpy()
    word_counts = (
        segments["words"].flatten().to_numpy()[first_indices][tree.symbol].tolist()
    )
    n_turns = np.diff(offsets) - 1

    def reduce_by_end_node(
        ufunc: np.ufunc, initial: int, values: np.ndarray | int
    ) -> np.ndarray:
        result = np.full(n_nodes, initial)
        ufunc.at(result, end_nodes, values)
        return result

    has_next_segment = n_turns == band_size
    is_leaf = (np.array(tree.equal) == NO_NODE) & (
        reduce_by_end_node(np.add, 0, has_next_segment) == 0
    )
    n_children, n_leaves, saved_tokens = (
        reduce_by_end_node(np.add, 0, segments[name].to_numpy())
        for name in TOTAL_COLUMNS
    )
    min_conv_ids = reduce_by_end_node(np.minimum, conv_ids.max(), conv_ids)
    depths = reduce_by_end_node(np.maximum, 0, n_turns + segments["base"])
    columns = (
        min_conv_ids,
        depths,
        reduce_by_end_node(np.add, 0, 1),
        n_children,
        n_leaves + is_leaf,
        saved_tokens,
        np.full(n_nodes, NO_NODE),
    )
    min_conv_ids, depths, n_convs, n_children, n_leaves, saved_tokens, parents = (
        column.tolist() for column in columns
    )
    for node, parent in reversed(list(tree.walk())):
        saved_tokens[node] += (n_convs[node] - 1) * word_counts[node]
        if parent != NO_NODE:
            parents[node], depths[parent] = parent, depths[node] - 1
            min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]

    parent_conv_ids = pa.array(
        np.take(min_conv_ids, parents), mask=np.equal(parents, NO_NODE)
    )
    terminal_nodes = end_nodes[~has_next_segment]
    ending_conv_ids = conv_ids[~has_next_segment][
        np.argsort(terminal_nodes, kind="stable")
    ]
    ending_conv_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(terminal_nodes, minlength=n_nodes)),
        ending_conv_ids,
    )
    local_columns = [
        np.full(n_nodes, shard_id),
        np.arange(n_nodes),
        parents,
        word_counts,
    ]
    node_columns = [
        min_conv_ids,
        depths,
        parent_conv_ids,
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
    ]
    return pa.record_batch(
        [
            *local_columns,
            *node_columns,
            is_leaf,
            _compute_boundary_keys(tree, parents, dictionary),
            ending_conv_ids,
        ],
        _LOCAL_NODE_SCHEMA,
    )


def _merge_boundary_nodes(boundary_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that may span several shards into one row per node.

    The nodes that continue in a later shard form a chain from the shard's root. The per-shard totals undercount each
    such node's saved tokens by one member's words, so these are added back. Its child on the chain, and a leaf that
    ends the chain, are subtracted because the later shard counts them too.
    """
    last_shard = F.max("shard").over(Window.partitionBy("key"))
    subtree_window = "OVER (PARTITION BY shard, goes_on ORDER BY depth DESC ROWS UNBOUNDED PRECEDING)"
    corrections = (
        f"-int(count(*) {subtree_window} > 1)",
        f"-count_if(is_leaf) {subtree_window}",
        f"sum(words) {subtree_window}",
    )
    corrected_df = boundary_df.withColumn(
        "goes_on", F.col("shard") < last_shard
    ).withColumns(
        {
            name: F.expr(f"{name} + IF(goes_on, {correction}, 0)")
            for name, correction in zip(TOTAL_COLUMNS, corrections)
        }
    )
    return corrected_df.groupBy(*NODE_COLUMNS[:3]).agg(
        *[F.sum(name).alias(name) for name in NODE_COLUMNS[3:]]
    )


def _build_trie_from_segments(segments_df: DataFrame, band_size: int) -> PrefixTrie:
    """Build the trie of the given segments, including their root nodes, which have a null parent."""
    rooted_df = segments_df.withColumns(
        {"path": F.concat("root", "path"), "words": F.array_prepend("words", 0)}
    ).drop("root")
    sorted_df = rooted_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )

    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_nodes(shard_id, batch, band_size)
            for shard_id, batch in enumerate_batches(batches)
        )

    local_df = materialize(
        sorted_df.mapInArrow(build_node_batches, from_arrow_schema(_LOCAL_NODE_SCHEMA)),
        "shard-nodes",
    )
    global_conv_id = F.min("conv_id").over(Window.partitionBy("key")).alias("overall")
    boundary_ids_df = materialize_lookup_table(
        local_df.dropna(subset="key").select("shard", "node", global_conv_id),
        "boundary-names",
    )
    for node_col, id_col in (("node", "conv_id"), ("parent", "parent_conv_id")):
        local_df = local_df.join(
            boundary_ids_df.toDF("shard", node_col, "overall"),
            ["shard", node_col],
            "left",
        )
        local_df = local_df.withColumn(id_col, F.coalesce("overall", id_col)).drop(
            "overall"
        )
    nodes_df = (
        local_df.where("key IS NULL")
        .select(*NODE_COLUMNS)
        .union(_merge_boundary_nodes(local_df.dropna(subset="key")))
    )
    return PrefixTrie(
        nodes_df, local_df.where("size(ends) > 0").select("conv_id", "depth", "ends")
    )


def _with_zero_totals(segments_df: DataFrame) -> DataFrame:
    return segments_df.withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(0).cast("long")))


def _with_subtree_totals(segments_df: DataFrame, band_size: int) -> DataFrame:
    """Add the totals of the deeper bands to each segment.

    A band's totals are attributed only to its member with the minimum ``conv_id``, so no node double-counts them.
    """
    roots_df = _build_trie_from_segments(
        _with_zero_totals(segments_df.where("base > 0")), band_size
    ).nodes.where("parent_conv_id IS NULL")
    next_band_df = roots_df.selectExpr(
        "conv_id", f"depth - {band_size} AS base", *TOTAL_COLUMNS
    )
    next_band_df = (
        segments_df.select("conv_id", "base")
        .join(next_band_df, ["conv_id", "base"], "left")
        .fillna(0)
    )
    running_totals = [
        f"sum({name}) OVER (PARTITION BY conv_id ORDER BY base DESC) AS {name}"
        for name in TOTAL_COLUMNS[1:]
    ]
    return segments_df.join(
        next_band_df.selectExpr("conv_id", "base", "n_children", *running_totals),
        ["conv_id", "base"],
    )


def build_prefix_trie(
    turns_df: DataFrame,
    conv_ids_df: DataFrame | None = None,
    band_size: int = TURNS_PER_BAND,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of conversation turns.

    The root, at depth 0, has all conversations as members. Two turns are equal if their role and full text match. Turns
    are ordered by turn number, nulls first, with ties broken by digest. A duplicate row counts as an additional turn.
    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. If there are no
    conversations, the trie has no nodes.

    Args:
        turns_df: Turns with the columns ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
        conv_ids_df: Optional ``conv_id`` values to count as conversations even if they have no turns.
        band_size: The maximum number of turns collected into one row. It does not affect the result.
    """
    with staged(_hash_turns(turns_df), "steps") as steps_df:
        long_ids_df = materialize_lookup_table(
            steps_df.groupBy("conv_id")
            .count()
            .where(f"count >= {band_size}")
            .drop("count"),
            "long",
        )
        extra_ids_df = (
            (steps_df.limit(0) if conv_ids_df is None else conv_ids_df)
            .select(F.col("conv_id").cast("long"))
            .dropna()
        )
        short_steps_df = steps_df.unionByName(
            extra_ids_df, allowMissingColumns=True
        ).join(long_ids_df, "conv_id", "left_anti")
        segments_df = _with_zero_totals(
            _build_path_segments(
                short_steps_df.withColumn("base", F.lit(0).cast("long"))
            )
        )
        segments_df = segments_df.withColumn("root", F.lit(bytes(_DIGEST_BYTES)))
        if not long_ids_df.isEmpty():
            long_segments_df = _split_into_bands(
                steps_df.join(long_ids_df, "conv_id", "left_semi"), band_size
            )
            segments_df = segments_df.unionByName(
                _with_subtree_totals(long_segments_df, band_size)
            )
        trie = _build_trie_from_segments(segments_df, band_size)
    return trie._replace(
        nodes=trie.nodes.where("depth = 0 OR parent_conv_id IS NOT NULL")
    )
