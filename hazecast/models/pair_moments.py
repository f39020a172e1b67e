"""Mergeable moments for pairwise-complete correlations, computed on executors.

The moments of ``k`` columns are four ``k`` by ``k`` matrices. Entry ``(a, b)`` covers the rows where both columns are
non-null: the row count, the mean of ``a``, its centred sum of squares, and its centred sum of products with ``b``.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.models.batches import to_column_matrix

SUMMARY_SCHEMA = "is_raw boolean, numbers binary"
MATRIX_SCHEMA = "n_pairs array<bigint>, correlation array<double>"

_SERIES_PER_BATCH = 1000


def _compute_moments(columns: np.ndarray) -> np.ndarray:
    is_valid = ~np.isnan(columns)
    pair_mask = is_valid[:, None] & is_valid[None]
    # Shift by the first value in the pair's rows, so a constant column is exactly zero despite rounding in its mean.
    first_values = np.nan_to_num(
        np.take_along_axis(columns, pair_mask.argmax(axis=2), axis=1)
    )
    shifted = np.where(pair_mask, columns[:, None] - first_values[:, :, None], 0)
    n = pair_mask.sum(axis=2)
    shifted_mean = shifted.sum(axis=2) / np.maximum(n, 1)
    np.subtract(shifted, shifted_mean[:, :, None], out=shifted, where=pair_mask)
    return np.stack(
        [
            n,
            first_values + shifted_mean,
            np.vecdot(shifted, shifted),
            np.vecdot(shifted, shifted.swapaxes(0, 1)),
        ]
    )


def _merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    right_fraction = right[0] / np.maximum(left[0] + right[0], 1)
    delta = right[1] - left[1]
    weighted_delta = left[0] * right_fraction * delta
    return left + np.stack(
        [
            right[0],
            right_fraction * delta,
            right[2] + weighted_delta * delta,
            right[3] + weighted_delta * delta.T,
        ]
    )


def _group_by_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Yield the key values and batch slices of each series. The batches must be sorted by series key."""

    def iter_key_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            boundaries = reduce(
                np.union1d,
                [pc.run_end_encode(batch[name]).run_ends for name in keys],
                [0],
            )
            for start, end in pairwise(boundaries):
                yield tuple(batch[name][start] for name in keys), batch[start:end]

    return (
        (series_key, map(itemgetter(1), group))
        for series_key, group in groupby(iter_key_slices(), itemgetter(0))
    )


def _to_record_batches(
    rows: Iterable[tuple], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _SERIES_PER_BATCH):
        yield pa.record_batch([pa.array(column) for column in zip(*batch_rows)], names)


def summarise(
    keys: Sequence[str], names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per series with its serialized moments, or its raw values if those are smaller."""

    def summarise_series(chunks: Iterator[pa.RecordBatch]) -> tuple[bool, bytes]:
        first_values = to_column_matrix(next(chunks), names)
        other_moments = [
            _compute_moments(to_column_matrix(chunk, names)) for chunk in chunks
        ]
        is_raw = not other_moments and first_values.size < 4 * len(names) ** 2
        return (
            is_raw,
            (
                first_values
                if is_raw
                else reduce(_merge, other_moments, _compute_moments(first_values))
            ).tobytes(),
        )

    rows = (
        (*series_key, *summarise_series(chunks))
        for series_key, chunks in _group_by_series(batches, keys)
    )
    return _to_record_batches(rows, [*keys, "is_raw", "numbers"])


def correlate(
    keys: Sequence[str], k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge summaries incrementally into one row per series with flattened pair-count and correlation matrices.

    Undefined correlations are NaN.
    """

    def deserialize_moments(summary: dict) -> np.ndarray:
        values = np.frombuffer(summary["numbers"])
        return (
            _compute_moments(values.reshape(k, -1))
            if summary["is_raw"]
            else values.reshape(4, k, k)
        )

    def compute_matrices(
        chunks: Iterator[pa.RecordBatch],
    ) -> tuple[np.ndarray, np.ndarray]:
        n, _, sum_squares, sum_products = reduce(
            _merge,
            (
                deserialize_moments(summary)
                for chunk in chunks
                for summary in chunk.to_pylist()
            ),
        )
        denominator = np.sqrt(sum_squares) * np.sqrt(sum_squares.T)
        corr = np.divide(
            sum_products + sum_products.T,
            2 * denominator,
            out=np.full((k, k), np.nan),
            where=denominator > 0,
        )
        # Floating-point error can leave a perfect correlation slightly above or below 1 in magnitude.
        corr = np.where(np.abs(corr) > 1 - 1e-13, np.sign(corr), corr)
        return n.astype(np.int64).ravel(), corr.ravel()

    rows = (
        (*series_key, *compute_matrices(chunks))
        for series_key, chunks in _group_by_series(batches, keys)
    )
    return _to_record_batches(rows, [*keys, "n_pairs", "correlation"])
