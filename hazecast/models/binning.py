"""The rows of many fits, binned once and packed into blocks that the tree learners pass over again and again.

Every fit gets thresholds from its own train rows alone, and its rows are dealt into shards by a hash of their key. So
a model depends neither on the fits that run beside it, nor on the order or partitioning of the input.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.batches import (
    pack_columns_sql,
    batches_to_tables,
    unpack_column_matrix,
)
from hazecast.models.trials import Trial, get_trial_features
from hazecast.sources.scratch import staged

MAX_BINS = 255

_MIN_BLOCK_ROWS = 8_192
_MAX_TASK_ROWS = 1_000_000
# No threshold separates values that differ only by rounding, as a recomputed value could fall on its other side.
_MIN_GAP = 1e-6
_BINNED_ROW_TYPES = {
    "shard": "int32",
    "city_name": "string",
    "slot": "int64",
    "label": "double",
}
_BLOCK_SCHEMA = "trial long, is_test boolean, shard long, task long, n long, lowest double, highest double"


class BinnedLayout(NamedTuple):
    """What the learners know of the binned rows. All but ``features`` are indexed by trial.

    Attributes:
        thresholds: By feature and bin, the highest value in that bin.
        shard_rows: The number of train rows in each shard.
        lowest, highest: The range of the labels.
    """

    features: tuple[str, ...]
    thresholds: np.ndarray
    shard_rows: list[np.ndarray]
    lowest: np.ndarray
    highest: np.ndarray


class TrialPartition(NamedTuple):
    """The train or test rows of one trial that one task holds: those of some ``shards``, one after the other."""

    trial: int
    is_test: bool
    shards: list[int]
    bins: np.ndarray
    labels: np.ndarray


def shares(blocks: Iterable[Mapping]) -> Iterator[TrialPartition]:
    """Unpack the rows of a block table inside a task."""
    for (trial, is_test, _), group in groupby(
        blocks, itemgetter("trial", "is_test", "task")
    ):
        group = list(group)
        bins = np.hstack(
            [
                np.frombuffer(block["bins"], np.uint8).reshape(-1, block["n"])
                for block in group
            ]
        )
        labels = np.concatenate([np.frombuffer(block["labels"]) for block in group])
        yield TrialPartition(
            trial, is_test, [block["shard"] for block in group], bins, labels
        )


def _with_masked_labels(
    rows: DataFrame, uses: Sequence[tuple[Trial, str]], columns: Sequence[str]
) -> DataFrame:
    """The rows that meet the condition of any use. ``label_<n>`` is null unless they meet that of use ``n``."""
    labels = [
        f"double(IF({side}, {trial.label_value}, NULL)) AS label_{n}"
        for n, (trial, side) in enumerate(uses)
    ]
    return rows.selectExpr(*columns, *labels).filter(
        F.coalesce(*[f"label_{n}" for n in range(len(uses))]).isNotNull()
    )


def _iter_subset_indices(
    table: pa.Table, n_uses: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each use that has rows in a table of ``_with_labels``, and their positions."""
    for use in range(n_uses):
        if table[f"label_{use}"].null_count < table.num_rows:
            yield use, np.flatnonzero(table[f"label_{use}"].is_valid().to_numpy())


def _merge_ranges(*ranges: np.ndarray) -> np.ndarray:
    """Ranges of values merged into cells about a thousandth of their size wide, of which there are only so many.

    Both have three rows: the lowest value, the highest, and the number of values.
    """
    ranges = np.hstack(ranges)
    low, high, counts = ranges.take(np.argsort(ranges[0], kind="stable"), axis=1)
    cells = np.sign(low) * np.floor(1024 * (np.log(np.abs(low) + 0.01) - np.log(0.01)))
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return np.stack(
        [
            low[starts],
            np.maximum.reduceat(high, starts),
            np.add.reduceat(counts, starts),
        ]
    )


def _quantile_midpoints(cells: np.ndarray, n_bins: int) -> np.ndarray:
    """Midpoints between neighbouring cells: all of them if there are few, else the first after each quantile."""
    high = cells[1, :-1]
    following = cells[0, 1:]
    below = cells[2].astype(np.int64).cumsum()
    quantiles = (below if len(below) <= n_bins else below * n_bins // below[-1])[:-1]
    gaps = np.flatnonzero(
        (quantiles > 0) & (following - high > _MIN_GAP * np.maximum(1, np.abs(high)))
    )
    chosen = gaps[np.diff(quantiles[gaps], prepend=0) > 0]
    return high[chosen] / 2 + following[chosen] / 2


def _compute_thresholds(
    rows: DataFrame, trials: Sequence[Trial], n_bins: int
) -> np.ndarray:
    """The ``_midpoints`` by trial and feature. A task reads each row once and sends only its counts per cell."""
    features = get_trial_features(trials)
    n_trials = len(trials)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for table in batches_to_tables(batches):
            # A value that is not a number counts as the largest.
            columns = np.fmin(unpack_column_matrix(table, len(features)), np.inf)
            for trial, members in _iter_subset_indices(table, n_trials):
                cells = found.setdefault(trial, [np.zeros((3, 0))] * len(features))
                for feature, column in enumerate(columns):
                    values, counts = np.unique(column[members], return_counts=True)
                    cells[feature] = _merge_ranges(
                        cells[feature], np.stack([values, values, counts])
                    )
        for trial, cells in found.items():
            counted = [
                {"trial": trial, "feature": n, "cells": own.tobytes()}
                for n, own in enumerate(cells)
            ]
            yield pa.RecordBatch.from_pylist(counted)

    def choose(group: pa.Table) -> pa.Table:
        cells = reduce(
            _merge_ranges,
            (np.frombuffer(own.as_py()).reshape(3, -1) for own in group["cells"]),
        )
        return group.select(["trial", "feature"])[:1].append_column(
            "found", [[_quantile_midpoints(cells, n_bins).tobytes()]]
        )

    train = _with_masked_labels(
        rows,
        [(trial, trial.is_train) for trial in trials],
        [pack_columns_sql(features)],
    )
    counts = train.mapInArrow(count, "trial long, feature long, cells binary").groupBy(
        "trial", "feature"
    )
    thresholds = np.full((n_trials, len(features), n_bins), np.inf)
    for trial, feature, found in counts.applyInArrow(
        choose, "trial long, feature long, found binary"
    ).collect():
        if features[feature] in trials[trial].features:
            midpoints = np.frombuffer(found)
            thresholds[trial, feature, : len(midpoints)] = midpoints
    return thresholds


def _binned_row_schema(n_features: int) -> pa.Schema:
    return pa.schema(_BINNED_ROW_TYPES | {"bins": pa.binary(n_features)})


def _bin_rows(
    rows: DataFrame,
    trials: Sequence[Trial],
    thresholds: np.ndarray,
    tasks: Sequence[np.ndarray],
) -> DataFrame:
    """Each row once per trial that trains on it and once per trial that tests on it, with one byte per feature.

    A value is searched once among the thresholds of all trials, and its place there tells its bin in each. A shuffle
    costs more per row than binning does, so the ``rows`` of one ``use`` that go to one ``task`` form a parcel.
    """
    features = get_trial_features(trials)
    uses = [(t, side) for t in trials for side in (t.is_train, t.is_test)]
    schema = _binned_row_schema(len(features))

    def parcels(use: int, binned: pa.RecordBatch) -> Iterator[dict]:
        addresses = np.unique(
            tasks[use // 2][binned["shard"].to_numpy()],
            return_index=True,
            return_counts=True,
        )
        for task, first, size in zip(*addresses):
            yield {
                "task": task,
                "use": use,
                "rows": binned.slice(first, size).serialize().to_pybytes(),
            }

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.unique(own) for own in thresholds.swapaxes(0, 1)]
        bins_at = [
            [
                own[:-1].searchsorted(np.append(shared, np.nan)).astype(np.uint8)
                for own, shared in zip(trial, edges)
            ]
            for trial in thresholds
        ]
        for table in batches_to_tables(batches):
            places = [
                shared.searchsorted(column)
                for shared, column in zip(
                    edges, unpack_column_matrix(table, len(features))
                )
            ]
            for use, members in _iter_subset_indices(table, 2 * len(thresholds)):
                bins = np.stack(
                    [
                        own.take(found.take(members))
                        for own, found in zip(bins_at[use // 2], places)
                    ]
                )
                packed = pa.Array.from_buffers(
                    schema.types[-1], len(members), [None, pa.py_buffer(bins.T.copy())]
                )
                shards = table["key_hash"].to_numpy()[members] % len(tasks[use // 2])
                kept = (
                    table.select(["city_name", "slot", f"label_{use}"])
                    .take(members)
                    .columns
                )
                by_task = pc.sort_indices(pa.array(tasks[use // 2][shards]))
                for binned in (
                    pa.table([shards, *kept, packed], schema=schema)
                    .take(by_task)
                    .to_batches()
                ):
                    yield pa.RecordBatch.from_pylist(list(parcels(use, binned)))

    key = (
        "string(city_name) AS city_name",
        "bigint(slot) AS slot",
        "xxhash64(city_name, slot) AS key_hash",
    )
    labelled = _with_masked_labels(rows, uses, [*key, pack_columns_sql(features)])
    return labelled.mapInArrow(bin_batches, "task long, use long, rows binary")


def _build_blocks(
    rows: DataFrame, trials: Sequence[Trial], thresholds: np.ndarray
) -> DataFrame:
    """One row per shard and side of each trial. A task gets neighbouring blocks, so it sums up few trials."""
    sizes = [trial.n_train for trial in trials]
    schema = _binned_row_schema(thresholds.shape[1])
    n_shards = [
        math.ceil(size / max(_MIN_BLOCK_ROWS, math.sqrt(size))) for size in sizes
    ]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        sum(n_shards), cores * math.ceil(sum(sizes) / (cores * _MAX_TASK_ROWS))
    )
    rows_before = [
        sum(sizes[:trial]) + sizes[trial] * (np.arange(n) + 0.5) / n
        for trial, n in enumerate(n_shards)
    ]
    tasks = [(n_tasks * before / sum(sizes)).astype(np.int64) for before in rows_before]

    def as_block(use: int, own: pa.Table) -> dict:
        trial = use // 2
        shard = own["shard"][0].as_py()
        labels = own["label"].to_numpy()
        packed = own["bins"].combine_chunks().buffers()[1]
        bins = np.frombuffer(
            packed, np.uint8, len(labels) * schema.types[-1].byte_width
        ).reshape(len(labels), -1)
        block = {
            "trial": trial,
            "is_test": use % 2 == 1,
            "shard": shard,
            "task": tasks[trial][shard],
            "n": len(labels),
        }
        block |= {"lowest": labels.min(), "highest": labels.max()}
        return block | {"bins": bins.T.copy().tobytes(), "labels": labels.tobytes()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels = (
            parcel
            for batch in batches
            for parcel in zip(batch["use"].to_pylist(), batch["rows"])
        )
        for use, own in groupby(parcels, itemgetter(0)):
            opened = (
                pa.ipc.read_record_batch(pa.py_buffer(parcel.as_py()), schema)
                for _, parcel in own
            )
            binned = pa.Table.from_batches(opened, schema).combine_chunks()
            order = pc.sort_indices(
                binned, [(name, "ascending") for name in ("shard", "city_name", "slot")]
            )
            ends = np.unique_counts(binned["shard"].to_numpy()).counts.cumsum()
            for members in np.split(order.to_numpy(), ends[:-1]):
                yield pa.RecordBatch.from_pylist([as_block(use, binned.take(members))])

    delivered = _bin_rows(rows, trials, thresholds, tasks).repartitionById(
        n_tasks, F.col("task").cast("int")
    )
    return delivered.sortWithinPartitions("use").mapInArrow(
        pack, f"{_BLOCK_SCHEMA}, bins binary, labels binary"
    )


@contextmanager
def binned_rows(
    rows: DataFrame, trials: Sequence[Trial], n_bins: int
) -> Iterator[tuple[DataFrame, BinnedLayout]]:
    """The train and test rows of the trials as a table of blocks, which can be read until the block ends.

    Every trial must have train rows.
    """
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(f"A feature can have 2 to {MAX_BINS} bins, not {n_bins}")
    thresholds = _compute_thresholds(rows, trials, n_bins)
    with staged(_build_blocks(rows, trials, thresholds), "binned-rows") as blocks:
        sizes = F.expr("collect_list(array(shard, n)) FILTER (WHERE NOT is_test)")
        found = sorted(
            blocks.groupBy("trial")
            .agg(sizes, F.min("lowest"), F.max("highest"))
            .collect()
        )
        _, shards, lowest, highest = zip(*found)
        shard_rows = [
            np.bincount(*np.transpose(pairs)).astype(np.int64) for pairs in shards
        ]
        yield blocks, BinnedLayout(
            get_trial_features(trials),
            thresholds,
            shard_rows,
            np.array(lowest),
            np.array(highest),
        )
