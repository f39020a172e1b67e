"""Histogram construction and split finding over binned rows, shared by both tree learners.

``bins`` is a matrix with one row per feature. Each node is summarised by three statistics: its distinct row count,
total weight, and weighted label sum.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np

ROWS, WEIGHT, TOTAL = range(3)

# A row goes left if its bin for ``feature`` is at most ``cut``. ``sides`` holds the left and right child's statistics.
SPLIT_DTYPE = np.dtype(
    [("score", "f8"), ("feature", "i4"), ("cut", "i4"), ("sides", "f8", (2, 3))]
)

_MAX_PAIRED_BINS = 64
_ROW_BATCH_SIZE = 8_192
_WEIGHT_BATCH_SIZE = 1_200_000
_SINGLE_PRECISION_BITS = 24


def quantize_for_exact_sum(values: np.ndarray, bound: float) -> np.ndarray:
    """Round ``values`` just enough that any sum of them below ``bound`` is exact (Demmel and Nguyen, 2013).

    Exact sums are order-independent, so tie-breaking between splits does not depend on how the rows are partitioned.
    """
    step = 2.0 ** (math.frexp(bound)[1] - 52)
    return np.rint(values / step) * step


def build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    n_slots: int,
    n_bins: int,
) -> np.ndarray:
    """Sum the ``values`` of ``rows`` by slot, feature and bin. Values are complex so that one addition updates two sums."""
    sums = np.zeros((len(bins), n_slots * n_bins), complex)
    offsets = slots * n_bins
    for feature_sums, column in zip(sums, bins):
        np.add.at(feature_sums, offsets + column.take(rows), values)
    return sums.reshape(len(bins), n_slots, n_bins).swapaxes(0, 1)


class PairedBins:
    """Bins encoded for repeated aggregation. Pairs of features share a joint histogram, which halves the additions."""

    def __init__(self, bins: np.ndarray, n_bins: int):
        self._n_features = len(bins)
        n_pairs = len(bins) // 2 if n_bins <= _MAX_PAIRED_BINS else 0
        self._shape = len(bins) - n_pairs, n_bins, n_bins if n_pairs else 1
        self._codes = bins[: self._shape[0]].T.astype(np.uint16, order="C")
        self._codes *= self._shape[2]
        self._codes[:, :n_pairs] += bins[self._shape[0] :].T

    def histogram(
        self, rows: np.ndarray, get_values: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the complex values of ``rows`` by feature and bin, in batches that fit in the CPU cache."""
        sums = np.zeros(self._shape, complex)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch = rows[start : start + _ROW_BATCH_SIZE]
            values = get_values(batch)
            codes = self._codes.take(batch, axis=0).T.astype(np.intp, order="C")
            for pair_sums, column in zip(sums.reshape(len(sums), -1), codes):
                np.add.at(pair_sums, column, values)
        second_feature_sums = sums[: self._n_features - len(sums)].sum(axis=1)
        return np.concatenate(
            [sums.sum(axis=2), second_feature_sums.reshape(-1, self._shape[1])]
        )


def _decompose_labels(labels: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Decompose labels quantized by ``quantize_for_exact_sum`` into digits of magnitude at most ``2 ** bits``.

    Returns a matrix whose rows hold a constant 1 followed by one label's digits, and the scale of each digit.
    """
    digits, scales = [np.ones(len(labels))], []
    while labels.any() and bits * len(scales) <= 53:
        scales.append(2.0 ** (math.frexp(np.abs(labels).max())[1] - bits))
        digits.append(np.rint(labels / scales[-1]))
        labels = labels - digits[-1] * scales[-1]
    return np.stack(digits, axis=1, dtype=np.float32), np.array(scales)


def build_weighted_histograms(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build histograms of the same rows for ``find_best_splits``, one per row of the uint8 ``weights`` matrix.

    One matrix product aggregates a bin for all weight vectors. Labels are decomposed into digits, which keeps the
    product exact in single precision.
    """
    n_nodes = len(weights)
    padded_width = -(-len(weights) // 8) * 8
    sums = np.zeros((3, len(bins), n_bins, padded_width))
    for start, end in pairwise(
        np.linspace(
            0, len(labels), math.ceil(weights.size / _WEIGHT_BATCH_SIZE) + 1, dtype=int
        )
    ):
        row_weights = np.zeros((end - start, padded_width), np.uint8)
        row_weights[:, :n_nodes] = weights[:, start:end].T
        max_total_weight = int(weights[:, start:end].sum(axis=1, dtype=np.uint32).max())
        digits, scales = _decompose_labels(
            labels[start:end], _SINGLE_PRECISION_BITS - max_total_weight.bit_length()
        )
        for feature, column in enumerate(bins[:, start:end]):
            order = column.argsort(kind="stable")
            bin_ends = np.bincount(column).cumsum().tolist()
            sorted_weights = row_weights.take(order, axis=0)
            sorted_digits = digits.take(order, axis=0)
            products = np.zeros((n_bins, digits.shape[1], padded_width), np.float32)
            for product, bin_slice in zip(
                products, map(slice, [0, *bin_ends], bin_ends)
            ):
                np.dot(
                    sorted_digits[bin_slice].T,
                    sorted_weights[bin_slice].astype(np.float32),
                    out=product,
                )
            sums[WEIGHT, feature] += products[:, 0]
            sums[TOTAL, feature] += scales @ products[:, 1:]
            # Count rows for eight nodes per uint64 addition, in segments short enough not to overflow a byte.
            segment_starts = sorted({*bin_ends[:-1], *range(0, len(order), 255)})
            counts = np.add.reduceat(
                np.greater(sorted_weights, 0, out=sorted_weights.view(bool)).view(
                    np.uint64
                ),
                segment_starts,
            ).view(np.uint8)
            sums[ROWS, feature] += (
                np.arange(n_bins)[:, None] == column[order[segment_starts]]
            ) @ counts.astype(np.float32)
    return np.moveaxis(sums, -1, 0)[:n_nodes]


def find_best_splits(sums: np.ndarray, min_rows: int, l2: float = 0.0) -> np.ndarray:
    """Return each node's highest-scoring split as a ``SPLIT_DTYPE`` record.

    The score is ``TOTAL ** 2 / (WEIGHT + l2)`` summed over both children, or ``-inf`` if no cut leaves ``min_rows`` on
    both sides. Ties go to the first feature and bin.

    Args:
        sums: Histograms indexed by node, statistic (``ROWS``, ``WEIGHT`` or ``TOTAL``), feature and bin.
    """
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = left[:, TOTAL] ** 2 / (left[:, WEIGHT] + l2) + right[:, TOTAL] ** 2 / (
            right[:, WEIGHT] + l2
        )
    scores[np.minimum(left[:, ROWS], right[:, ROWS]) < min_rows] = -np.inf

    nodes = np.arange(len(sums))
    splits = np.empty(len(sums), SPLIT_DTYPE)
    features, cuts = np.divmod(
        scores.reshape(len(sums), -1).argmax(axis=1), sums.shape[-1]
    )
    splits["score"], splits["feature"], splits["cut"] = (
        scores[nodes, features, cuts],
        features,
        cuts,
    )
    splits["sides"] = np.stack(
        [side[nodes, :, features, cuts] for side in (left, right)], axis=1
    )
    return splits
