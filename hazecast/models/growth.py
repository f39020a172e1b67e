"""Level-wise tree growth for random forests. Trees are stored as node arrays in which siblings are adjacent."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazecast.models.binning import MAX_BINS, BinnedLayout, TrialPartition
from hazecast.models.histograms import (
    ROWS,
    SPLIT_DTYPE,
    TOTAL,
    WEIGHT,
    PairedBins,
    find_best_splits,
    build_histograms,
    build_weighted_histograms,
)

# A leaf's ``left`` points to itself, and its ``cut`` sends every row left.
_NODE_INT_FIELDS = ("trial", "tree", "root", "depth", "feature", "cut", "left")
NODE_DTYPE = np.dtype([*[(name, "i4") for name in _NODE_INT_FIELDS], ("sums", "f8", 3)])

_NODE_BATCH_SIZE = 32
# Up to this many rows, sorting is faster than scanning a mostly empty histogram.
_SORTED_SPLIT_MAX_ROWS = 32
_SORTED_SPLIT_BATCH_SIZE = 1_024
_LABEL_PROBE_ROWS = 4_096
# Minimum node count, and combined rows per bin, for nodes with the same rows to be aggregated together.
_ALIKE_NODES, _ALIKE_ROWS_PER_BIN = 24, 8_000
# Added to each row's weight so that one sum gives both the total weight and the row count. A task holds far too few
# rows for these increments to reach 1.
_ROW_COUNT_UNIT = 2.0**-26


class Draws(NamedTuple):
    """Bootstrap-sampled rows: each row's index, its sample count, and its current node."""

    rows: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray

    def take(self, selection: np.ndarray) -> "Draws":
        return self._make(column[selection] for column in self)


class NodeSummary(NamedTuple):
    """Per-node histograms, in the layout ``find_best_splits`` expects, and label ranges."""

    sums: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def to_root_nodes(nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    roots["root"], roots["left"], roots["cut"] = (
        np.arange(len(roots)),
        np.arange(len(roots)),
        MAX_BINS,
    )
    return roots


def is_leaf(nodes: np.ndarray) -> np.ndarray:
    return nodes["cut"] == MAX_BINS


def draw_bootstrap_counts(
    share: TrialPartition, shard_rows: np.ndarray, seed: int, tree: int
) -> np.ndarray:
    """Return how many times each row of a trial partition appears in a tree's bootstrap sample.

    The sample is drawn with replacement and has as many rows as the trial. Every task computes the same per-shard
    sample sizes, then samples rows from its own shards only.
    """
    sample_sizes = np.random.default_rng([seed, tree]).multinomial(
        shard_rows.sum(), shard_rows / shard_rows.sum()
    )
    counts = []
    for shard in share.shards:
        sampled_rows = np.random.default_rng([seed, tree, 1 + shard]).integers(
            shard_rows[shard], size=sample_sizes[shard]
        )
        counts.append(
            np.bincount(sampled_rows, minlength=shard_rows[shard]).astype(np.uint8)
        )
    return np.concatenate(counts)


def draw(
    share: TrialPartition, shard_rows: np.ndarray, seed: int, tree: int, root: int
) -> Draws:
    """Return a trial partition's rows in a tree's bootstrap sample, all assigned to ``root``."""
    weights = draw_bootstrap_counts(share, shard_rows, seed, tree)
    rows = np.flatnonzero(weights > 0)
    return Draws(rows, weights[rows], np.full(len(rows), root))


def get_parent_indices(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent index. Each root gets a unique negative value."""
    parents = ~np.arange(len(nodes))
    internal_nodes = np.flatnonzero(~is_leaf(nodes))
    parents[nodes["left"][internal_nodes]] = parents[
        nodes["left"][internal_nodes] + 1
    ] = internal_nodes
    return parents


def group_leaves_by_path(
    nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the leaves of several trees by split path, yielding each group with a mask of the rows that reach it."""
    stack = [(roots, np.ones(bins.shape[1], bool))]
    while stack:
        group, row_mask = stack.pop()
        features, cuts, left_children = (
            nodes[name][group] for name in ("feature", "cut", "left")
        )
        is_same_split = (cuts == cuts[0]) & (
            (features == features[0]) | (cuts == MAX_BINS)
        )
        if not is_same_split.all():
            stack.append((group[~is_same_split], row_mask))
        if cuts[0] == MAX_BINS:
            yield group[is_same_split], row_mask
        else:
            left_mask = row_mask & (bins[features[0]] <= int(cuts[0]))
            stack += [
                (left_children[is_same_split], left_mask),
                (left_children[is_same_split] + 1, row_mask ^ left_mask),
            ]


def _pack_sums(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    packed = np.empty(len(weights), complex)
    packed.real, packed.imag = weights + _ROW_COUNT_UNIT, weights * labels
    return packed


def _unpack_sums(packed: np.ndarray) -> np.ndarray:
    weight = np.floor(packed.real)
    return np.stack(
        [(packed.real - weight) / _ROW_COUNT_UNIT, weight, packed.imag], axis=-3
    )


def node_sums(
    bins: PairedBins, labels: np.ndarray, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Build one large node's histogram for ``find_best_splits``, skipping any out-of-bag ``rows``."""
    sampled_rows = rows.take(np.flatnonzero(weights.take(rows) > 0))
    return _unpack_sums(
        bins.histogram(
            sampled_rows,
            lambda batch: _pack_sums(weights.take(batch), labels.take(batch)),
        )
    )


def compute_shared_node_sums(
    share: TrialPartition,
    paired_bins: PairedBins,
    weights: Sequence[np.ndarray],
    rows: np.ndarray,
    n_bins: int,
) -> Sequence[np.ndarray]:
    """Compute ``node_sums`` for nodes that share the same ``rows``, given the bootstrap ``weights`` of each node's tree."""
    if (
        len(weights) < _ALIKE_NODES
        or len(weights) * len(rows) < _ALIKE_ROWS_PER_BIN * n_bins
    ):
        return [
            node_sums(paired_bins, share.labels, tree_weights, rows)
            for tree_weights in weights
        ]
    weight_matrix = np.empty((len(weights), len(rows)), np.uint8)
    for node_weights, tree_weights in zip(weight_matrix, weights):
        node_weights[:] = tree_weights.take(rows)
    return build_weighted_histograms(
        share.bins.take(rows, axis=1), share.labels.take(rows), weight_matrix, n_bins
    )


def find_distinct_labels(
    labels: np.ndarray, row_mask: np.ndarray
) -> tuple[float, float]:
    """Return a low and a high label of a node, equal only if all its labels are. The first few rows usually suffice."""
    for end in (_LABEL_PROBE_ROWS, None):
        node_labels = labels[:end][row_mask[:end]]
        min_label = node_labels.min(initial=np.inf)
        max_label = node_labels.max(initial=-np.inf)
        if min_label < max_label:
            break
    return min_label, max_label


def route_to_children(nodes: np.ndarray, bins: np.ndarray, draws: Draws) -> Draws:
    """Route each row to the matching child of its current node. Rows at a leaf stay there."""
    values = bins.take(nodes["feature"][draws.nodes] * bins.shape[1] + draws.rows)
    return draws._replace(
        nodes=np.add(
            nodes["left"][draws.nodes],
            values > nodes["cut"][draws.nodes],
            dtype=np.intp,
        )
    )


def summaries(
    bins: np.ndarray, labels: np.ndarray, draws: Draws, slots: range, n_bins: int
) -> Iterator[NodeSummary]:
    """Yield summaries of the nodes in ``slots``, in batches small enough for their histograms to fit in the CPU cache."""
    for start in slots[::_NODE_BATCH_SIZE]:
        size = min(_NODE_BATCH_SIZE, slots.stop - start)
        rows, weights, nodes = draws.take(
            np.flatnonzero((draws.nodes >= start) & (draws.nodes < start + size))
        )
        nodes, values = nodes - start, labels[rows]
        min_labels = np.full(size, np.inf)
        max_labels = np.full(size, -np.inf)
        np.minimum.at(min_labels, nodes, values)
        np.maximum.at(max_labels, nodes, values)
        yield NodeSummary(
            _unpack_sums(
                build_histograms(
                    bins, rows, nodes, _pack_sums(weights, values), size, n_bins
                )
            ),
            min_labels,
            max_labels,
        )


def find_summary_splits(summary: NodeSummary, min_rows: int) -> np.ndarray:
    """Return the best split for each node. Pure nodes (all labels equal) get a score of ``-inf``."""
    splits = find_best_splits(summary.sums, min_rows)
    splits["score"][summary.lowest == summary.highest] = -np.inf
    return splits


def _find_sorted_splits(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, min_rows: int
) -> np.ndarray:
    """Sort-based ``find_summary_splits`` for small nodes of equal size. ``bins`` is indexed by node, feature and row."""
    nodes = np.arange(len(labels))
    size = labels.shape[1]
    positions = np.arange(labels.size, dtype=np.int32).reshape(-1, 1, size)
    sorted_keys = np.sort(bins.astype(np.int32, order="C") << 16 | positions)
    values = weights + 1j * (weights * labels)
    left = values.take(sorted_keys[..., : size - min_rows] & 0xFFFF).cumsum(axis=-1)[
        ..., min_rows - 1 :
    ]
    right = values.sum(axis=1)[:, None, None] - left
    cuts = sorted_keys[..., min_rows - 1 : size - min_rows + 1] >> 16
    scores = left.imag**2 / left.real + right.imag**2 / right.real
    scores[cuts[..., :-1] == cuts[..., 1:]] = -np.inf
    scores[(labels == labels[:, :1]).all(axis=1)] = -np.inf

    features, offsets = np.divmod(
        scores.reshape(len(nodes), -1).argmax(axis=1), scores.shape[-1]
    )
    splits = np.empty(len(nodes), SPLIT_DTYPE)
    best = (nodes, features, offsets)
    splits["score"], splits["feature"], splits["cut"] = (
        scores[best],
        features,
        cuts[best],
    )
    for side, (n_rows, sums) in enumerate(
        [(min_rows + offsets, left[best]), (size - min_rows - offsets, right[best])]
    ):
        splits["sides"][:, side] = np.column_stack([n_rows, sums.real, sums.imag])
    return splits


def find_local_splits(
    bins: np.ndarray, labels: np.ndarray, draws: Draws, n_bins: int, min_rows: int
) -> np.ndarray:
    """Return the best split for each node whose rows are all in local memory. Nodes must be numbered from 0."""
    sizes = np.bincount(draws.nodes)
    is_small = (sizes >= 2 * min_rows) & (sizes <= _SORTED_SPLIT_MAX_ROWS)
    splits = np.empty(len(sizes), SPLIT_DTYPE)
    if len(large_nodes := np.flatnonzero(~is_small)):
        large_draws = draws.take(np.flatnonzero(~is_small[draws.nodes]))
        large_draws = large_draws._replace(
            nodes=(np.cumsum(~is_small) - 1)[large_draws.nodes]
        )
        node_summaries = summaries(
            bins, labels, large_draws, range(len(large_nodes)), n_bins
        )
        splits[large_nodes] = np.concatenate(
            [find_summary_splits(summary, min_rows) for summary in node_summaries]
        )
    if is_small.any():
        order = np.argsort(draws.nodes)
        offsets = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[is_small]):
            same_size_nodes = np.flatnonzero(sizes == size)
            for nodes in np.array_split(
                same_size_nodes,
                -(-len(same_size_nodes) * size // _SORTED_SPLIT_BATCH_SIZE),
            ):
                rows, weights, _ = draws.take(
                    order[offsets[nodes, None] + np.arange(size)]
                )
                splits[nodes] = _find_sorted_splits(
                    bins.take(rows, axis=1).swapaxes(0, 1),
                    labels[rows],
                    weights,
                    min_rows,
                )
    return splits


def grow_trees(
    nodes: np.ndarray,
    is_open: Callable[[np.ndarray], np.ndarray],
    find_splits: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Grow trees level by level from the given roots, and return the roots with all their descendants.

    Args:
        is_open: Returns a mask of the nodes in a level that should be evaluated for a split.
        find_splits: Takes all nodes so far and each node's slot index (-1 unless the node is open). Returns one split
            per slot.
    """
    level = np.arange(len(nodes))
    while len(open_nodes := level[is_open(nodes[level])]):
        slots = np.full(len(nodes), -1)
        slots[open_nodes] = np.arange(len(open_nodes))
        splits = find_splits(nodes, slots)
        nodes["sums"][open_nodes] = splits["sides"].sum(axis=1)

        is_split = splits["score"] > -np.inf
        parents = open_nodes[is_split]
        splits = splits[is_split]
        children = np.repeat(nodes[parents], 2)
        level = len(nodes) + np.arange(2 * len(parents))
        children["depth"] += 1
        children["left"], children["sums"] = level, splits["sides"].reshape(-1, 3)
        for name, values in (
            ("left", level[::2]),
            ("feature", splits["feature"]),
            ("cut", splits["cut"]),
        ):
            nodes[name][parents] = values
        nodes = np.concatenate([nodes, children])
    return nodes


def exclusive_cumsum_by_group(groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of ``sizes`` over the preceding elements in its group."""
    order = np.argsort(groups, kind="stable")
    prefix_sums = np.cumsum(sizes[order]) - sizes[order]
    totals = np.empty_like(prefix_sums)
    totals[order] = (
        prefix_sums - prefix_sums[np.searchsorted(groups[order], groups[order])]
    )
    return totals


def to_node_table(
    nodes: np.ndarray, node_numbers: np.ndarray, layout: BinnedLayout
) -> pa.Table:
    """Convert nodes to the registry format using ``node_numbers``, adding trial, depth and distinct row count."""
    trials = nodes["trial"]
    leaf_mask = is_leaf(nodes)
    sums = nodes["sums"]
    means = np.clip(
        sums[:, TOTAL] / np.maximum(sums[:, WEIGHT], 1),
        layout.lowest[trials],
        layout.highest[trials],
    )
    thresholds = layout.thresholds[
        trials, nodes["feature"], np.where(leaf_mask, 0, nodes["cut"])
    ]
    return pa.table(
        {
            "tree_no": nodes["tree"],
            "node_no": pa.array(node_numbers, pa.int32()),
            "feature": pa.array(layout.features).take(
                pa.array(nodes["feature"], mask=leaf_mask)
            ),
            "threshold": pa.array(thresholds, mask=leaf_mask),
            "left_no": pa.array(node_numbers[nodes["left"]], pa.int32(), leaf_mask),
            "right_no": pa.array(
                node_numbers[nodes["left"] + ~leaf_mask], pa.int32(), leaf_mask
            ),
            "leaf_value": pa.array(means, mask=~leaf_mask),
            "cover": sums[:, WEIGHT].astype(np.int64),
            "trial": trials,
            "depth": nodes["depth"],
            "n_distinct": sums[:, ROWS].astype(np.int64),
        }
    )
