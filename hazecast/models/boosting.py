"""Gradient-boosted regression trees with L2 regularization, fitted for many trials at once (Chen and Guestrin, 2016).

The binned rows and their residuals stay on the executors. One pass over them grows a tree level for every fit: tasks
aggregate residuals by fit, node, feature and bin, Spark merges those histograms, and splits are chosen from the result.
Only the smaller child of a split is aggregated; its sibling's histogram is derived by subtraction from the parent's.
Each pass also speculatively aggregates the nodes likely to be needed next. This can save a pass but never changes a tree.

A fit takes hundreds of short passes, and planning each as a query would take longer than executing it. This is
therefore the only place where rows are held in an RDD.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.models.binning import MAX_BINS, BinnedLayout, binned_rows
from hazecast.models.histograms import find_best_splits
from hazecast.models.residuals import (
    PIECE_ROWS,
    Path,
    HistogramSums,
    Tree,
    add_sums,
    by_middle_row,
    count_rows,
    hold,
    merge_sparse,
    sum_up,
    sum_up_sparsely,
    take_off,
)
from hazecast.models.trials import Trial
from hazecast.schema import TREE_NODE_SCHEMA
from hazecast.sources.scratch import IterativeRDD
from hazecast.sources.tables import create_empty_df

BOOSTED_NODE_SCHEMA = (
    StructType([*TREE_NODE_SCHEMA]).add("base_value", "double").add("trial", "integer")
)

# Maximum number of partial histograms merged by any one task or by the driver.
_FAN_IN = 32
# Materializing residuals copies all rows, so wait for this many trees. Until then, each pass subtracts them on the fly.
_TREES_PER_UPDATE = 6
# Repartition once a partition exceeds this multiple of the average rows per core, plus one chunk.
_MAX_LOAD_RATIO = 1.3
# Maximum number of block-packing tasks whose output is merged into one training partition (about 330 MB).
_MAX_MERGED = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Trees grow best-first until they have ``leaves`` leaves or no split has positive gain.

    Attributes:
        l2: L2 penalty, added to a leaf's row count when averaging its residuals. It shrinks small leaves most.
        depth: Maximum number of splits from the root to a leaf, or ``None`` for no limit.
        held_back_share: Most recent fraction of the training rows, held out for early stopping. With 0, all rounds run.
        patience: Stop after this many rounds without an improvement in validation error.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    l2: float = 1.0
    leaves: int = 31
    depth: int | None = 4
    min_leaf_rows: int = 20
    bins: int = MAX_BINS
    held_back_share: float = 0.1
    patience: int = 10

    def __post_init__(self):
        if (
            min(
                self.rounds,
                self.leaves - 1,
                self.min_leaf_rows,
                1 if self.depth is None else self.depth,
            )
            < 1
        ):
            raise ValueError(
                f"Boosting needs a round, and room for a split with a row on each side: {self}"
            )


def find_early_stopping_round(
    errors: Sequence[float], patience: int = BoostingSettings.patience
) -> int:
    """Return the first round (1-based) with the lowest error so far and no improvement within ``patience`` rounds."""
    best = 0
    for i, error in enumerate(errors):
        if i - best <= patience and error < errors[best]:
            best = i
    return best + 1


def split_validation(
    rows: DataFrame, trials: Sequence[Trial], share: float
) -> list[Trial]:
    """Split each trial's training rows chronologically, holding out the most recent ``share`` for validation.

    Randomly sampled days would leak weather and labels from neighbouring days, so validation error would keep falling
    while the trees overfit. As in every split, earlier rows whose label falls in the validation period are excluded
    from both sets. The first hour is always used for training, so neither set is ever empty.
    """
    if not share:
        return [replace(trial, test="false") for trial in trials]
    slot_exprs = ", ".join(f"IF({trial.is_train}, slot, NULL)" for trial in trials)
    slots_by_trial = (
        rows.selectExpr(f"posexplode(array({slot_exprs})) AS (trial, slot)")
        .dropna()
        .groupBy("trial")
    )
    cutoff_expr = F.expr(
        f"CAST(percentile_disc({1 - share}) WITHIN GROUP (ORDER BY slot) AS long)"
    )
    return [
        replace(
            trial,
            train=f"({trial.train}) AND (slot + {trial.horizon} < {cutoff} OR slot = {first_slot})",
            test=f"({trial.train}) AND slot >= {cutoff}",
        )
        for trial, (_, first_slot, cutoff) in zip(
            trials, sorted(slots_by_trial.agg(F.min("slot"), cutoff_expr).collect())
        )
    ]


@dataclass(eq=False)
class _Node:
    """A candidate tree node. Once its histogram is known, ``children`` holds the two sides of its best split."""

    path: Path = ()
    n_rows: float = 0
    total: float = 0
    histogram: np.ndarray | None = None
    gain: float = 0
    children: list["_Node"] = field(default_factory=list)

    def by_size(self) -> list["_Node"]:
        return sorted(self.children, key=attrgetter("n_rows"))

    def counts_of(self, child: "_Node") -> np.ndarray:
        """Return a child's row counts by feature and bin.

        If the child has no histogram, the counts are exact for the split feature and estimated for the others.
        """
        if child.histogram is not None:
            return child.histogram.real
        (feature, split_bin, is_left), parent_counts = (
            child.path[-1],
            self.histogram.real,
        )
        counts = parent_counts * (child.n_rows / self.n_rows)
        counts[feature] = parent_counts[feature] * (
            (np.arange(parent_counts.shape[1]) <= split_bin) == is_left
        )
        return counts


class _BoostingState:
    """Training state of one trial: its completed trees and the tree currently being grown."""

    def __init__(
        self,
        trial_id: int,
        trial: Trial,
        layout: BinnedLayout,
        settings: BoostingSettings,
    ):
        self.number = trial_id
        self.layout = layout
        self.settings = settings
        self.bounds = trial.n_train, 2 * float(
            abs(layout.lowest[trial_id]) + abs(layout.highest[trial_id])
        )
        self.base, self.root = 0.0, _Node()
        self.trees: list[list[dict]] = []
        self.pending: list[Tree] = []
        self.errors: list[float] = []
        # Keyed by node path: the predicted smaller child, and the histogram aggregated for the current tree.
        self.expected: dict[Path, Path] = {}
        self.summed: dict[Path, np.ndarray] = {}

    def _examine(self, node: _Node, histogram: np.ndarray) -> None:
        sums = np.stack([histogram.real, histogram.real, histogram.imag])
        [(score, feature, split_bin, child_sums)] = find_best_splits(
            sums[None], self.settings.min_leaf_rows, self.settings.l2
        ).tolist()
        node.histogram, (_, node.n_rows, node.total) = (
            histogram,
            child_sums.sum(axis=0).tolist(),
        )
        node.gain = score - node.total**2 / (node.n_rows + self.settings.l2)
        node.children = [
            _Node((*node.path, (feature, split_bin, is_left)), n_rows, total)
            for is_left, (_, n_rows, total) in zip((True, False), child_sums.tolist())
        ]

    def _best_first(self) -> tuple[list[_Node], list[_Node]]:
        """Return the split nodes in best-first order and the leaves, given the histograms available so far."""
        split_nodes, leaves = [], [self.root]
        while (
            len(leaves) < self.settings.leaves
            and (best := max(leaves, key=attrgetter("gain"))).gain > 0
        ):
            leaves.remove(best)
            leaves += best.children
            split_nodes.append(best)
        return split_nodes, leaves

    def plant(self, histogram: np.ndarray) -> None:
        self.root = _Node()
        self._examine(self.root, histogram)

    def _may_deepen(self, node: _Node) -> bool:
        return (
            len(node.path) + 1 != self.settings.depth
            and node.by_size()[1].n_rows >= 2 * self.settings.min_leaf_rows
        )

    def frontier(self) -> list[_Node]:
        """Return the split nodes whose children could be split further but have no histogram yet."""
        split_nodes = self._best_first()[0][: self.settings.leaves - 2]
        return [
            node
            for node in split_nodes
            if node.children[0].histogram is None and self._may_deepen(node)
        ]

    def extend(self) -> list[Path]:
        """Grow the tree as far as the histograms in ``summed`` allow, and return the node paths to aggregate next."""
        while True:
            parents = {parent.by_size()[0].path: parent for parent in self.frontier()}
            if not (ready := parents.keys() & self.summed.keys()):
                return list(parents)
            for path in ready:
                parent, histogram = parents[path], self.summed.pop(path)
                self.expected[parent.path] = path
                for child, child_histogram in zip(
                    parent.by_size(), (histogram, parent.histogram - histogram)
                ):
                    self._examine(child, child_histogram)

    def with_guesses(self, paths: Sequence[Path]) -> list[Path]:
        """Return ``paths`` followed by the predicted descendants of those nodes and of their siblings."""
        all_paths = list(paths)
        for path in all_paths:
            siblings = (
                [(*path[:-1], (*path[-1][:2], is_left)) for is_left in (True, False)]
                if path
                else [path]
            )
            all_paths += [
                self.expected[sibling]
                for sibling in siblings
                if sibling in self.expected
            ]
        return all_paths

    def _foresee(
        self, split: Sequence[_Node], leaf_values: Mapping[Path, float]
    ) -> None:
        """Predict the next tree's first splits by subtracting this tree's estimated output from its node histograms."""
        deltas: dict[_Node, np.ndarray] = {}
        for node in reversed(split):
            deltas[node] = sum(
                deltas[x] if x in deltas else leaf_values[x.path] * node.counts_of(x)
                for x in node.children
            )
        queue = list(split[:1])
        for node in queue:
            self._examine(
                predicted := _Node(node.path), node.histogram - 1j * deltas[node]
            )
            if predicted.gain > 0 and self._may_deepen(predicted):
                self.expected[node.path] = predicted.by_size()[0].path
                if predicted.children[0].path == node.children[0].path:
                    queue += [child for child in node.children if child in deltas]

    def harvest(self) -> None:
        """Add the finished tree to the model and queue it for subtraction from the stored residuals."""
        split_nodes, leaves = self._best_first()
        learning_rate = self.settings.learning_rate
        l2 = self.settings.l2
        leaf_values = {
            leaf.path: learning_rate * leaf.total / (leaf.n_rows + l2)
            for leaf in leaves
        }
        nodes = [self.root, *[child for node in split_nodes for child in node.children]]
        tree = [
            {
                "node_no": i,
                "leaf_value": leaf_values.get(x.path),
                "cover": int(x.n_rows),
            }
            for i, x in enumerate(nodes)
        ]
        steps, current_leaves = [], [self.root]
        for split_idx, node in enumerate(split_nodes):
            (feature, split_bin, _), leaf_idx = node.children[0].path[
                -1
            ], current_leaves.index(node)
            steps.append((leaf_idx, feature, split_bin))
            current_leaves[leaf_idx] = node.children[0]
            current_leaves.append(node.children[1])
            tree[nodes.index(node)].update(
                feature=self.layout.features[feature],
                threshold=self.layout.thresholds[self.number, feature, split_bin],
                left_no=2 * split_idx + 1,
                right_no=2 * split_idx + 2,
            )
        self.trees.append(tree)
        self.pending.append(
            (steps, [leaf_values[leaf.path] for leaf in current_leaves])
        )
        self._foresee(split_nodes, leaf_values)

    @property
    def n_kept(self) -> int:
        return (
            find_early_stopping_round(self.errors, self.settings.patience)
            if self.errors
            else len(self.trees)
        )

    @property
    def is_done(self) -> bool:
        return len(self.trees) >= min(
            self.settings.rounds, self.n_kept + self.settings.patience
        )

    def node_rows(self) -> list[dict]:
        model_fields = {"trial": self.number, "base_value": self.base}
        return [
            model_fields | {"tree_no": i} | node
            for i, tree in enumerate(self.trees[: self.n_kept])
            for node in tree
        ]


def _one_pass(
    residuals: RDD,
    wanted: Mapping[_BoostingState, list[Path]],
    n_bins: int,
    with_counts: bool = True,
) -> HistogramSums:
    requests = {
        fit.number: (paths, fit.pending, *fit.bounds) for fit, paths in wanted.items()
    }
    if (n_partitions := residuals.getNumPartitions()) <= _FAN_IN:
        partials = residuals.mapPartitions(
            partial(sum_up_sparsely, requests, n_bins, with_counts=with_counts)
        )
        return merge_sparse(partials.collect())
    partials = residuals.mapPartitions(
        partial(sum_up, requests, n_bins, with_counts=with_counts)
    )
    return partials.treeReduce(add_sums, math.ceil(math.log(n_partitions, _FAN_IN)))


def _grow_trees(residuals: RDD, fits: Iterable[_BoostingState], n_bins: int) -> None:
    while paths_by_fit := {
        fit: fit.with_guesses(paths) for fit in fits if (paths := fit.extend())
    }:
        sums, fits = _one_pass(residuals, paths_by_fit, n_bins), paths_by_fit
        for fit, paths in paths_by_fit.items():
            fit.summed.update(zip(paths, sums[fit.number, False]))


def _balance_partitions(blocks: DataFrame) -> DataFrame:
    """Repartition the blocks into a few evenly sized partitions that use all cores.

    Size-based file splitting leaves partitions empty and cores idle, and that cost would recur on every pass.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_pack_tasks = blocks.agg(F.max("task")).first()[0] + 1
    n_partitions = min(
        n_pack_tasks, cores * math.ceil(n_pack_tasks / (cores * _MAX_MERGED))
    )
    return blocks.repartitionById(
        n_partitions, F.expr(f"int(task * {n_partitions} DIV {n_pack_tasks})")
    )


def _rebalance_residuals(residuals: IterativeRDD) -> None:
    """Repartition the remaining rows across all cores if they are skewed.

    Each partition holds only a few fits, so its core goes idle once they finish.
    """
    chunks = residuals.current
    cores = residuals.current.context.defaultParallelism
    sizes = chunks.mapPartitions(count_rows).collect()
    *offsets, total = accumulate(sizes, initial=0)
    if max(sizes) > _MAX_LOAD_RATIO * total / cores + PIECE_ROWS:
        keyed_chunks = chunks.mapPartitionsWithIndex(partial(by_middle_row, offsets))
        # Sorting keeps the chunk keys deterministic in the next rebalance, even if a task is retried.
        residuals.replace(
            keyed_chunks.repartitionAndSortWithinPartitions(
                cores, lambda row: row * cores // total
            ).values()
        )


def _run_boosting_rounds(
    residuals: IterativeRDD, fits: Sequence[_BoostingState], n_bins: int
) -> None:
    """Run the boosting rounds of all fits in lockstep, dropping finished fits and releasing their rows."""
    sums = _one_pass(residuals.current, dict.fromkeys(fits, [()]), n_bins)
    for fit in fits:
        fit.plant(*sums[fit.number, False])
        fit.base = fit.root.total / fit.root.n_rows
        fit.pending.append(([], [fit.base]))
    n_stored_fits = len(fits)
    while fits:
        if len(fits[0].pending) >= _TREES_PER_UPDATE:
            residuals.update(
                partial(take_off, {fit.number: fit.pending for fit in fits})
            )
            for fit in fits:
                fit.pending = []
            if len(fits) < n_stored_fits:
                _rebalance_residuals(residuals)
                n_stored_fits = len(fits)
        # The root covers the same rows in every round, so reuse its counts from the first pass.
        paths_by_fit = {fit: fit.with_guesses([()]) for fit in fits}
        sums = _one_pass(residuals.current, paths_by_fit, n_bins, with_counts=False)
        for fit, paths in paths_by_fit.items():
            fit.summed = dict(zip(paths, sums[fit.number, False]))
            fit.plant(fit.root.histogram.real + fit.summed.pop(()))
            if fit.trees and (fit.number, True) in sums:
                fit.errors.append(sums[fit.number, True])
        fits = [fit for fit in fits if not fit.is_done]
        _grow_trees(residuals.current, fits, n_bins)
        for fit in fits:
            fit.harvest()


def fit_boosting(
    rows: DataFrame, trials: Sequence[Trial], settings: BoostingSettings
) -> DataFrame:
    """Fit one boosted model per trial and return the tree nodes.

    A model predicts its ``base_value`` plus the sum of its trees. Every trial must have training rows.
    """
    if not trials:
        return create_empty_df(rows.sparkSession, BOOSTED_NODE_SCHEMA)
    with binned_rows(
        rows, split_validation(rows, trials, settings.held_back_share), settings.bins
    ) as (blocks, layout):
        fits = [
            _BoostingState(trial_id, trial, layout, settings)
            for trial_id, trial in enumerate(trials)
        ]
        with IterativeRDD(
            rows.sparkSession, _balance_partitions(blocks).rdd.mapPartitions(hold)
        ) as residuals:
            _run_boosting_rounds(residuals, fits, settings.bins)
    log.info("Boosting keeps %s rounds", ", ".join(str(fit.n_kept) for fit in fits))
    nodes = pa.Table.from_pylist(
        [node for fit in fits for node in fit.node_rows()],
        to_arrow_schema(BOOSTED_NODE_SCHEMA),
    )
    return rows.sparkSession.createDataFrame(nodes)
