"""Task-side operations on binned rows and their residuals during a gradient boosting pass.

These functions are serialized with each of thousands of short tasks, so they use plain tuples and few dependencies.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np

from hazecast.models.batches import raise_malloc_threshold, freeze_gc
from hazecast.models.binning import shares
from hazecast.models.histograms import quantize_for_exact_sum

# Path from the root to a node: (feature, bin threshold, is_left) for each ancestor split.
Path = tuple[tuple[int, int, bool], ...]
# (splits in creation order, leaf values). Each split is (leaf, feature, bin threshold). Rows that go left
# keep that leaf index, and the others get the next unused one.
Tree = tuple[list[tuple[int, int, int]], list[float]]
# A chunk of one trial's rows: (trial index, is_holdout, bins, residuals).
RowChunk = tuple[int, bool, np.ndarray, np.ndarray]
# One trial's request for a pass: (node paths, trees not yet subtracted, row count bound, residual bound).
HistogramRequest = tuple[list[Path], list[Tree], int, float]
# Keyed by (trial, is_holdout): histograms for training rows, and the sum of squared errors for holdout rows.
HistogramSums = dict[tuple[int, bool], np.ndarray]
# As above, with histograms encoded as (shape, bitmap of non-empty cells, their counts, their residual sums).
SparseHistogramSums = dict[tuple[int, bool], tuple | np.ndarray]

# Tasks process one chunk at a time, so the working set fits in the CPU cache regardless of partition size.
PIECE_ROWS = 50_000


def _find_rows_on_path(bins: np.ndarray, path: Path) -> np.ndarray:
    mask = np.ones(bins.shape[1], bool)
    for feature, threshold, is_left in path:
        mask &= bins[feature] <= threshold if is_left else bins[feature] > threshold
    return np.flatnonzero(mask)


def _subtract_tree_predictions(
    trees: Sequence[Tree], bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    for splits, leaf_values in trees:
        leaf_indices = np.zeros(len(residuals), np.min_scalar_type(len(splits)))
        for new_leaf, (leaf, feature, threshold) in enumerate(splits, 1):
            goes_right = (leaf_indices == leaf) & (bins[feature] > threshold)
            leaf_indices += goes_right.view(np.uint8) * leaf_indices.dtype.type(
                new_leaf - leaf
            )
        residuals = residuals - np.array(leaf_values).take(leaf_indices)
    return residuals


def hold(blocks: Iterable[Mapping]) -> Iterator[RowChunk]:
    """Split a partition's blocks into row chunks, initializing the residuals to the labels."""
    for subset in shares(blocks):
        n_chunks = -(-len(subset.labels) // PIECE_ROWS)
        for bins, labels in zip(
            np.array_split(subset.bins, n_chunks, axis=1),
            np.array_split(subset.labels, n_chunks),
        ):
            yield subset.trial, subset.is_test, np.ascontiguousarray(bins), labels


def take_off(
    trees: Mapping[int, Sequence[Tree]], piece: RowChunk | None
) -> RowChunk | None:
    """Subtract the trial's tree predictions from a chunk's residuals. Return None if its trial is not in ``trees``."""
    if not piece or piece[0] not in trees:
        return None
    trial, is_holdout, bins, residuals = piece
    return (
        trial,
        is_holdout,
        bins,
        _subtract_tree_predictions(trees[trial], bins, residuals),
    )


def count_rows(pieces: Iterable[RowChunk | None]) -> list[int]:
    return [sum(len(chunk[-1]) for chunk in pieces if chunk)]


def by_middle_row(
    firsts: Sequence[int], task: int, pieces: Iterable[RowChunk | None]
) -> Iterator[tuple[int, RowChunk]]:
    """Key each chunk by the global index of its middle row. ``firsts`` holds each task's starting row offset."""
    offset = firsts[task]
    for chunk in filter(None, pieces):
        yield offset + len(chunk[-1]) // 2, chunk
        offset += len(chunk[-1])


def add_sums(sums: HistogramSums, more: HistogramSums) -> HistogramSums:
    return sums | {
        key: sums[key] + value if key in sums else value for key, value in more.items()
    }


def _accumulate_root(
    histogram: np.ndarray, bins: np.ndarray, residuals: np.ndarray, with_counts: bool
) -> None:
    for cells, column in zip(histogram, bins):
        cells.imag += np.bincount(column, residuals, len(cells))
        if with_counts:
            cells.real += np.bincount(column, None, len(cells))


def _accumulate_node_rows(
    histograms: np.ndarray,
    batches: Sequence[tuple],
    trees: Sequence[Tree],
    sum_bound: float,
) -> None:
    """Add row batches to the histograms. Each batch is (bins, residuals, flat offset of each row's histogram)."""
    bins, residuals, offsets = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*batches)
    )
    increments = np.ones(len(residuals), complex)
    cells = histograms.reshape(-1)
    increments.imag = quantize_for_exact_sum(
        _subtract_tree_predictions(trees, bins, residuals), sum_bound
    )
    for feature, column in enumerate(bins):
        np.add.at(cells[feature * histograms.shape[-1] :], offsets + column, increments)


def _accumulate_chunks(
    histograms: np.ndarray,
    pieces: Iterable[RowChunk],
    request: HistogramRequest,
    with_counts: bool,
) -> None:
    """Add a trial's training chunks to its histograms. Most nodes have few rows per chunk, so updates are buffered."""
    paths, trees, n_rows, max_residual = request
    non_root_slots = [slot for slot, path in enumerate(paths) if path]
    buffer = []
    n_buffered = 0
    pending_trees = [] if () in paths else trees
    for _, _, bins, residuals in pieces:
        if () in paths:
            residuals = quantize_for_exact_sum(
                _subtract_tree_predictions(trees, bins, residuals),
                n_rows * max_residual,
            )
            _accumulate_root(histograms[paths.index(())], bins, residuals, with_counts)
        if non_root_slots:
            node_rows = [
                _find_rows_on_path(bins, paths[slot]) for slot in non_root_slots
            ]
            rows = np.concatenate(node_rows)
            offsets = (
                np.repeat(non_root_slots, list(map(len, node_rows)))
                * histograms[0].size
            )
            buffer.append(
                (bins.take(rows, axis=1, mode="wrap"), residuals.take(rows), offsets)
            )
            n_buffered += len(rows)
        if n_buffered >= PIECE_ROWS // 4:
            _accumulate_node_rows(
                histograms, buffer, pending_trees, n_rows * max_residual
            )
            buffer, n_buffered = [], 0
    if n_buffered:
        _accumulate_node_rows(histograms, buffer, pending_trees, n_rows * max_residual)


def sum_up(
    wanted: Mapping[int, HistogramRequest],
    n_bins: int,
    pieces: Iterable[RowChunk | None],
    with_counts: bool = True,
) -> list[HistogramSums]:
    """Compute one task's partial histograms and holdout squared errors for a boosting pass.

    If the root's bin counts are already known, ``with_counts=False`` saves time by leaving them at 0.
    """
    freeze_gc()
    raise_malloc_threshold()
    sums: HistogramSums = {}
    for key, group in groupby(
        (chunk for chunk in pieces if chunk and chunk[0] in wanted), itemgetter(0, 1)
    ):
        trial, is_holdout = key
        paths, trees, n_rows, max_residual = wanted[trial]
        if not is_holdout:
            first_chunk = next(group)
            histograms = sums.setdefault(
                key, np.zeros((len(paths), len(first_chunk[2]), n_bins), complex)
            )
            _accumulate_chunks(
                histograms, chain([first_chunk], group), wanted[trial], with_counts
            )
        elif () in paths:
            squared_errors = (
                quantize_for_exact_sum(
                    _subtract_tree_predictions(trees, *chunk[2:]) ** 2,
                    n_rows * max_residual**2,
                ).sum()
                for chunk in group
            )
            sums[key] = sum(squared_errors, sums.get(key, 0))
    return [sums]


def sum_up_sparsely(
    wanted: Mapping[int, HistogramRequest],
    n_bins: int,
    pieces: Iterable[RowChunk | None],
    with_counts: bool = True,
) -> list[SparseHistogramSums]:
    """Run ``sum_up`` and drop empty cells, which take longer to transfer than a small node takes to aggregate."""
    [sums] = sum_up(wanted, n_bins, pieces, with_counts)
    for (trial, is_holdout), histograms in sums.items():
        if not is_holdout:
            is_nonzero = histograms != 0
            cells = histograms.take(np.flatnonzero(is_nonzero))
            counts = cells.real.astype(
                np.min_scalar_type(int(cells.real.max(initial=0)))
            )
            sums[trial, False] = (
                histograms.shape,
                np.packbits(is_nonzero),
                counts,
                cells.imag.copy(),
            )
    return [sums]


def merge_sparse(partials: Iterable[SparseHistogramSums]) -> HistogramSums:
    sums: HistogramSums = {}
    for key, value in (item for partial in partials for item in partial.items()):
        if not isinstance(value, tuple):
            sums[key] = sums.get(key, 0) + value
            continue
        shape, bitmap, counts, residual_sums = value
        if key not in sums:
            sums[key] = np.zeros(shape, complex)
        cells = counts.astype(complex)
        cells.imag = residual_sums
        np.add.at(
            sums[key].reshape(-1),
            np.flatnonzero(np.unpackbits(bitmap).view(bool)),
            cells,
        )
    return sums
