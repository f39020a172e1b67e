"""Distributed training of many random forests at once, to any depth (Panda, Herbach, Basu and Bayardo, 2009).

The upper levels of each tree (the top tree) are grown from histograms. One pass over the binned rows covers one level
of every tree in every trial; a shuffle merges each node's partial histograms, and only the best split is collected.
Only the smaller child of a split is aggregated, since its sibling's histogram follows by subtraction from the parent's.
At deeper levels a node's rows are smaller than its histograms would be, so each small node's rows are shuffled to a
single task, which grows that subtree locally. Both strategies find the same splits.

On larger datasets, more trees share their first splits. Nodes with the same split path are aggregated together.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.models import growth
from hazecast.models.batches import raise_malloc_threshold
from hazecast.models.binning import BinnedLayout, TrialPartition, binned_rows, shares
from hazecast.models.growth import Draws, NodeSummary
from hazecast.models.histograms import (
    ROWS,
    SPLIT_DTYPE,
    PairedBins,
    quantize_for_exact_sum,
)
from hazecast.models.serving import BROADCAST_NODES
from hazecast.models.trials import Trial
from hazecast.schema import TREE_NODE_SCHEMA
from hazecast.sources.scratch import materialize, temporary_folder, write_through
from hazecast.sources.tables import create_empty_df

SEED = 42

# ``part`` identifies a group of consecutive subtrees that fits in one task, and is null for internal top-tree nodes.
# ``in_crown`` marks top-tree nodes, including subtree roots. ``hazecast.models.deep_forest`` uses both columns to run
# inference on forests of any size.
FOREST_NODE_SCHEMA = (
    StructType([*TREE_NODE_SCHEMA]).add("trial", "integer").add("depth", "integer")
)
FOREST_NODE_SCHEMA = (
    FOREST_NODE_SCHEMA.add("n_distinct", "long")
    .add("part", "long")
    .add("in_crown", "boolean")
)

_MIN_BRANCH_ROWS, _MAX_BRANCH_ROWS = 4_096, 1_000_000
# Trees up to this depth need so few histograms that shuffling their rows to subtree tasks is never worth the cost.
_MIN_TOP_TREE_DEPTH = 6
# Subtrees are shuffled in bundles of about this many sampled rows, so a row used by several of them is sent only once.
_BUNDLE_ROWS = 50_000
_PART_ROWS = 500_000
# Approximate number of bootstrap weights (one byte each) that a task keeps in memory at a time.
_WEIGHTS_HELD = 100_000_000
_BUNDLE_SCHEMA = "bundle long, bins binary, labels binary, draws binary"
_PARTIAL_SCHEMA = "parent long, node long, sums binary, lowest double, highest double"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree has its own bootstrap sample and may split on any feature.

    Attributes:
        depth: Maximum tree depth, or ``None`` for no limit.
        min_leaf_rows: Minimum number of distinct sampled rows on each side of a split.
        branch_rows: Maximum row count of a node whose subtree is grown in a single task. Defaults to 1/32 of the
            training rows, clipped to between 4,096 and one million; with the default, trees of depth six or less on
            more than 4,096 rows are grown entirely from distributed histograms. Does not affect the fitted trees.
    """

    trees: int = 200
    depth: int | None = 5
    min_leaf_rows: int = 2
    bins: int = 32
    seed: int = SEED
    branch_rows: int | None = None

    def __post_init__(self):
        if (
            min(self.trees, self.min_leaf_rows, 1 if self.depth is None else self.depth)
            < 1
        ):
            raise ValueError(
                f"A forest needs a tree, and room for a split with a row on each side: {self}"
            )

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["sums"][:, ROWS] >= 2 * self.min_leaf_rows) & (
            nodes["depth"] < (self.depth or np.inf)
        )


class TopTreesTooLargeError(Exception):
    """Raised when the top trees being grown together exceed the broadcast node limit."""


class _SubtreePlan(NamedTuple):
    """Per top-tree node: its node number, its subtree's first descendant number, its part, and its bundle (or -1)."""

    numbers: np.ndarray
    numbers_below: np.ndarray
    parts: np.ndarray
    bundles: np.ndarray


def _iter_quantized_partitions(
    batches: Iterator[pa.RecordBatch], layout: BinnedLayout
) -> Iterator[TrialPartition]:
    for partition in shares(block for batch in batches for block in batch.to_pylist()):
        max_abs_label = max(
            abs(layout.lowest[partition.trial]), abs(layout.highest[partition.trial])
        )
        yield partition._replace(
            labels=quantize_for_exact_sum(
                partition.labels,
                layout.shard_rows[partition.trial].sum() * max_abs_label,
            )
        )


def _route_samples(
    batches: Iterator[pa.RecordBatch],
    top_nodes: np.ndarray,
    is_target: np.ndarray,
    layout: BinnedLayout,
    seed: int,
) -> Iterator[tuple[TrialPartition, Iterator[Draws]]]:
    """Yield each trial partition in a task with, per tree, the sampled rows that reach an ``is_target`` node."""
    depths = np.full(len(top_nodes), -1)
    np.maximum.at(depths, top_nodes["root"][is_target], top_nodes["depth"][is_target])

    def iter_tree_draws(share: TrialPartition) -> Iterator[Draws]:
        for root in np.flatnonzero((depths >= 0) & (top_nodes["trial"] == share.trial)):
            draws = growth.draw(
                share,
                layout.shard_rows[share.trial],
                seed,
                top_nodes["tree"][root],
                root,
            )
            for _ in range(depths[root]):
                draws = growth.route_to_children(top_nodes, share.bins, draws)
            if len(selected := np.flatnonzero(is_target[draws.nodes])):
                yield draws.take(selected)

    for partition in _iter_quantized_partitions(batches, layout):
        yield partition, iter_tree_draws(partition)


def _find_level_splits(
    blocks: DataFrame,
    parent_level_df: DataFrame | None,
    top_nodes: np.ndarray,
    is_open: np.ndarray,
    layout: BinnedLayout,
    settings: ForestSettings,
) -> DataFrame:
    """Return the best ``split`` for each open ``node``, plus its histogram (``sums``) unless its children are at max depth.

    Makes one pass over the blocks. ``parent_level_df`` is this function's result for the previous level.
    """
    shape = (1, 3, len(layout.features), settings.bins)
    parents = growth.get_parent_indices(top_nodes)
    is_aggregated = is_open & (parents < 0)
    left_children = top_nodes["left"][parents[is_open & (parents >= 0)]]
    is_aggregated[
        left_children
        + (
            top_nodes["sums"][left_children + 1, ROWS]
            < top_nodes["sums"][left_children, ROWS]
        )
    ] = True
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_SCHEMA))

    def iter_partial_histograms(
        share: TrialPartition, paired_bins: PairedBins, roots: np.ndarray
    ) -> Iterator[dict]:
        shard_rows = layout.shard_rows[share.trial]
        node_roots = top_nodes["root"]
        weights = {
            root: growth.draw_bootstrap_counts(
                share, shard_rows, settings.seed, top_nodes["tree"][root]
            )
            for root in roots
        }
        for nodes, row_mask in growth.group_leaves_by_path(
            top_nodes, roots, share.bins
        ):
            sums = {}
            if len(agg_nodes := nodes[is_aggregated[nodes]]):
                node_weights = [weights[root] for root in node_roots[agg_nodes]]
                sums = dict(
                    zip(
                        agg_nodes,
                        growth.compute_shared_node_sums(
                            share,
                            paired_bins,
                            node_weights,
                            np.flatnonzero(row_mask),
                            settings.bins,
                        ),
                    )
                )
            for node in nodes[is_open[nodes] | is_aggregated[nodes]]:
                if (is_sampled := row_mask & (weights[node_roots[node]] > 0)).any():
                    min_label, max_label = growth.find_distinct_labels(
                        share.labels, is_sampled
                    )
                    sums_bytes = sums[node].tobytes() if is_aggregated[node] else None
                    yield {
                        "parent": parents[node],
                        "node": node,
                        "sums": sums_bytes,
                        "lowest": min_label,
                        "highest": max_label,
                    }

    def aggregate_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for partition in _iter_quantized_partitions(batches, layout):
            if len(
                roots := np.unique(
                    top_nodes["root"][is_open & (top_nodes["trial"] == partition.trial)]
                )
            ):
                paired_bins = PairedBins(partition.bins, settings.bins)
                n_chunks = len(roots) * len(partition.labels) / _WEIGHTS_HELD
                for root_chunk in np.array_split(
                    roots, min(len(roots), math.ceil(n_chunks))
                ):
                    for records in batched(
                        iter_partial_histograms(partition, paired_bins, root_chunk), 64
                    ):
                        yield pa.RecordBatch.from_pylist(records, schema)

    def find_child_splits(parent: int, partials: Iterator[dict]) -> Iterator[dict]:
        sums = defaultdict(float)
        labels = defaultdict(list)
        for partial in partials:
            if partial["sums"]:
                sums[partial["node"]] += np.frombuffer(partial["sums"])
            if is_open[partial["node"]]:
                labels[partial["node"]] += partial["lowest"], partial["highest"]
        for node, node_labels in labels.items():
            histogram = (
                sums[node]
                if is_aggregated[node]
                else sums[parent] - sums[2 * top_nodes["left"][parent] + 1 - node]
            )
            summary = NodeSummary(
                histogram.reshape(shape),
                np.array([min(node_labels)]),
                np.array([max(node_labels)]),
            )
            sums_bytes = (
                b""
                if top_nodes["depth"][node] + 1 == settings.depth
                else histogram.tobytes()
            )
            yield {
                "node": node,
                "split": growth.find_summary_splits(
                    summary, settings.min_leaf_rows
                ).tobytes(),
                "sums": sums_bytes,
            }

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent_groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("parent"),
        )
        for splits in batched(
            (split for group in parent_groups for split in find_child_splits(*group)),
            64,
        ):
            yield pa.RecordBatch.from_pylist(splits)

    partials_df = blocks.mapInArrow(aggregate_partitions, _PARTIAL_SCHEMA)
    if parent_level_df is not None:
        partials_df = partials_df.unionByName(
            parent_level_df.selectExpr("node AS parent", "node", "sums"),
            allowMissingColumns=True,
        )
    by_parent_df = partials_df.repartition("parent").sortWithinPartitions("parent")
    return by_parent_df.mapInArrow(
        select_splits, "node long, split binary, sums binary"
    )


def _plan_subtrees(
    top_nodes: np.ndarray, is_subtree_root: np.ndarray, settings: ForestSettings
) -> _SubtreePlan:
    roots = top_nodes["root"]
    row_counts = np.where(is_subtree_root, top_nodes["sums"][:, ROWS], 0).astype(
        np.int64
    )
    node_numbers = growth.exclusive_cumsum_by_group(roots, np.ones_like(row_counts))
    descendant_offsets = np.bincount(roots)[roots] + growth.exclusive_cumsum_by_group(
        roots, 2 * (row_counts // settings.min_leaf_rows)
    )
    rows_per_tree = np.bincount(roots, row_counts).astype(np.int64)
    row_offsets = (np.cumsum(rows_per_tree) - rows_per_tree)[
        roots
    ] + growth.exclusive_cumsum_by_group(roots, row_counts)
    part_ids = (np.int64(top_nodes["tree"][0]) << 32) + row_offsets // _PART_ROWS
    bundle_ids = np.where(
        is_subtree_root, row_offsets // _BUNDLE_ROWS + top_nodes["trial"], -1
    )
    return _SubtreePlan(node_numbers, descendant_offsets, part_ids, bundle_ids)


def _pack_bundles(
    share: TrialPartition, trees: Iterator[Draws], bundle_ids: np.ndarray
) -> Iterator[dict]:
    """Serialize a trial partition's rows into one record per bundle. ``trees`` must be in bundle order."""
    draws_with_ids = ((draws, bundle_ids[draws.nodes]) for draws in trees)
    bundle_draws = (
        (bundle_id, draws.take(ids == bundle_id))
        for draws, ids in draws_with_ids
        for bundle_id in np.unique(ids)
    )
    for bundle_id, group in groupby(bundle_draws, itemgetter(0)):
        rows, weights, nodes = np.hstack([draws for _, draws in group])
        is_used = np.bincount(rows) > 0
        distinct_rows, draws = np.flatnonzero(is_used), np.array(
            [np.cumsum(is_used)[rows] - 1, weights, nodes], np.int32
        )
        arrays = {
            "bins": share.bins.take(distinct_rows, axis=1),
            "labels": share.labels[distinct_rows],
            "draws": draws,
        }
        yield {"bundle": bundle_id} | {
            name: values.tobytes() for name, values in arrays.items()
        }


def _unpack_bundle(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray, Draws]:
    bins, labels, draws, n_rows = [], [], [], 0
    for record in bundle.to_pylist():
        labels.append(np.frombuffer(record["labels"]))
        bins.append(
            np.frombuffer(record["bins"], np.uint8).reshape(-1, len(labels[-1]))
        )
        draws.append(
            np.frombuffer(record["draws"], np.int32).reshape(3, -1)
            + [[n_rows], [0], [0]]
        )
        n_rows += len(labels[-1])
    return np.hstack(bins), np.concatenate(labels), Draws(*np.hstack(draws))


def _grow_subtrees(
    bundle: pa.Table,
    top_nodes: np.ndarray,
    plan: _SubtreePlan,
    layout: BinnedLayout,
    settings: ForestSettings,
) -> pa.Table:
    """Grow every subtree in a bundle down to its leaves and return the node table."""
    raise_malloc_threshold()
    bins, labels, draws = _unpack_bundle(bundle)
    subtree_roots, local_indices = np.unique(draws.nodes, return_inverse=True)
    draws = draws._replace(nodes=local_indices)

    def find_splits(nodes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        nonlocal draws
        draws = growth.route_to_children(nodes, bins, draws)
        draws = draws.take(np.flatnonzero(slots[draws.nodes] >= 0))
        slot_draws = draws._replace(nodes=slots[draws.nodes])
        return growth.find_local_splits(
            bins, labels, slot_draws, settings.bins, settings.min_leaf_rows
        )

    nodes = growth.grow_trees(
        growth.to_root_nodes(top_nodes[subtree_roots]), settings.may_split, find_splits
    )
    node_roots, positions = subtree_roots[
        nodes["root"]
    ], growth.exclusive_cumsum_by_group(nodes["root"], np.ones(len(nodes), np.int64))
    node_numbers = np.where(
        positions == 0,
        plan.numbers[node_roots],
        plan.numbers_below[node_roots] + positions - 1,
    )
    table = growth.to_node_table(nodes, node_numbers, layout)
    return table.append_column("part", [plan.parts[node_roots]]).append_column(
        "in_crown", [positions == 0]
    )


def _complete_trees(
    blocks: DataFrame,
    top_nodes: np.ndarray,
    is_subtree_root: np.ndarray,
    layout: BinnedLayout,
    settings: ForestSettings,
) -> DataFrame:
    """Grow the remaining subtrees and return their nodes together with the top-tree nodes."""
    spark = blocks.sparkSession
    plan = _plan_subtrees(top_nodes, is_subtree_root, settings)

    def emit_bundle_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition, tree_draws in _route_samples(
            batches, top_nodes, plan.bundles >= 0, layout, settings.seed
        ):
            for record in _pack_bundles(partition, tree_draws, plan.bundles):
                yield pa.RecordBatch.from_pylist([record])

    def grow_bundle(bundle: pa.Table) -> pa.Table:
        return _grow_subtrees(bundle, top_nodes, plan, layout, settings)

    top_table = growth.to_node_table(top_nodes, plan.numbers, layout)
    top_table = top_table.append_column(
        "part", pa.array(plan.parts, mask=~growth.is_leaf(top_nodes))
    )
    top_table = spark.createDataFrame(
        top_table.append_column("in_crown", pa.repeat(True, len(top_nodes))).filter(
            ~is_subtree_root
        )
    )
    if not is_subtree_root.any():
        return top_table
    # Bundles are CPU-heavy for their size in bytes, so set the partition count explicitly instead of leaving it to the planner.
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, int(plan.bundles.max()) // 32
    )
    bundles = (
        blocks.mapInArrow(emit_bundle_records, _BUNDLE_SCHEMA)
        .repartition(n_partitions, "bundle")
        .groupBy("bundle")
    )
    return bundles.applyInArrow(grow_bundle, FOREST_NODE_SCHEMA).union(top_table)


def _grow_trees(
    blocks: DataFrame, roots: np.ndarray, layout: BinnedLayout, settings: ForestSettings
) -> list[DataFrame]:
    """Grow the trees at ``roots`` together and return their node tables, retrying in halves if the top trees get too large."""
    n_rows = np.array([shard_rows.sum() for shard_rows in layout.shard_rows])
    max_subtree_rows = np.full_like(
        n_rows,
        settings.branch_rows
        or np.clip(n_rows // 32, _MIN_BRANCH_ROWS, _MAX_BRANCH_ROWS),
    )
    if not settings.branch_rows and (settings.depth or np.inf) <= _MIN_TOP_TREE_DEPTH:
        max_subtree_rows[n_rows > _MIN_BRANCH_ROWS] = 0

    def is_large(nodes: np.ndarray) -> np.ndarray:
        return nodes["sums"][:, ROWS] > max_subtree_rows[nodes["trial"]]

    def is_open(nodes: np.ndarray) -> np.ndarray:
        return settings.may_split(nodes) & is_large(nodes)

    def find_splits(top_nodes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        if len(top_nodes) + 2 * (slots.max() + 1) > BROADCAST_NODES:
            raise TopTreesTooLargeError(
                f"A tree has over {BROADCAST_NODES} large nodes; raise branch_rows or limit the depth"
            )
        level_df = _find_level_splits(
            blocks, level_dfs[-1], top_nodes, slots >= 0, layout, settings
        )
        level_dfs.append(write_through(level_df, temp_dir / str(len(level_dfs))))
        best_splits = level_dfs[-1].select("node", "split").toArrow().sort_by("node")
        return np.frombuffer(b"".join(best_splits["split"].to_pylist()), SPLIT_DTYPE)

    level_dfs: list[DataFrame | None] = [None]
    try:
        with temporary_folder(blocks.sparkSession, "crown-levels") as temp_dir:
            top_nodes = growth.grow_trees(
                growth.to_root_nodes(roots), is_open, find_splits
            )
    except TopTreesTooLargeError:
        if len(roots) == 1:
            raise
        return [
            table
            for half in np.array_split(roots, 2)
            for table in _grow_trees(blocks, half, layout, settings)
        ]
    return [
        _complete_trees(
            blocks,
            top_nodes,
            settings.may_split(top_nodes) & ~is_large(top_nodes),
            layout,
            settings,
        )
    ]


def fit_forests(
    rows: DataFrame, trials: Sequence[Trial], settings: ForestSettings
) -> DataFrame:
    """Fit one random forest per ``trial`` and return the nodes as ``FOREST_NODE_SCHEMA`` rows.

    A forest predicts the mean of its trees and depends only on its training rows and settings. Every trial must have
    training rows.
    """
    if not trials:
        return create_empty_df(rows.sparkSession, FOREST_NODE_SCHEMA)
    roots = np.zeros(len(trials) * settings.trees, growth.NODE_DTYPE)
    roots["trial"], roots["tree"] = np.divmod(np.arange(len(roots)), settings.trees)
    # A root's sums are only computed when it is evaluated for a split, so start with a row count high enough to qualify.
    roots["sums"][:, ROWS] = np.maximum(
        [trial.n_train for trial in trials], 2 * settings.min_leaf_rows
    )[roots["trial"]]
    with binned_rows(
        rows, [replace(trial, test="false") for trial in trials], settings.bins
    ) as (blocks, layout):
        tables = _grow_trees(blocks, roots, layout, settings)
        return materialize(reduce(lambda acc, df: acc.union(df), tables), "forests")
