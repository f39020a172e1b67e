"""Build a sequence packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

The plan uses counts rather than individual chunks, so its size and cost depend on the context window, not the corpus.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

from hazecast.llm.arrays import concat_aranges

_TOLERANCE = 1e-9


class PlacementRun(NamedTuple):
    """Same-length chunks, starting at ``first_rank``, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int


def enumerate_size_combinations(total: int, depth: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most ``depth`` sizes, as descending, zero-padded rows."""
    combos = np.zeros((1, 0), np.int64)
    max_sizes = np.array([total])
    for n_slots in range(depth, 0, -1):
        remaining = total - combos.sum(axis=1)
        min_sizes = -(-remaining // n_slots)
        n_choices = np.minimum(max_sizes, remaining) - min_sizes + 1
        max_sizes = np.repeat(min_sizes, n_choices) + concat_aranges(n_choices)
        combos = np.column_stack([np.repeat(combos, n_choices, axis=0), max_sizes])
    return combos


def solve_repeat_counts(combos: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each combination that best fits ``demand``, the number of chunks per size.

    Uses the Lawson-Hanson active-set method and only builds matrix columns for the combinations in use. There are at
    most as many of those as there are sizes, so rounding the counts introduces little error.
    """
    scale = max(demand.max(), 1)
    target = demand / scale
    selected = np.zeros(0, np.int64)
    counts = np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(10 * len(target)):
        gains = (target - counts @ columns)[combos].sum(axis=1)
        if gains[best := gains.argmax()] <= _TOLERANCE:
            break
        column = np.bincount(combos[best], combos[best] > 0, len(target))
        selected = np.append(selected, best)
        counts = np.append(counts, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while (
            is_negative := (solution := np.linalg.solve(gram, columns @ target)) < 0
        ).any():
            counts += (solution - counts) * (
                counts[is_negative] / (counts - solution)[is_negative]
            ).min()
            keep = ~is_negative | (counts > _TOLERANCE)
            selected = selected[keep]
            counts = counts[keep]
            columns = columns[keep]
            gram = gram[keep][:, keep]
        counts = solution
    return np.bincount(selected, counts * scale, len(combos))


class _ChunkAllocator:
    """Allocates the chunks in a length histogram to blocks of consecutive sequences with the same layout."""

    def __init__(self, histogram: np.ndarray):
        self.window = len(histogram) - 1
        self.totals = histogram.tolist()
        self.left = histogram.tolist()
        self.runs: list[PlacementRun] = []
        self.n_sequences = 0
        self.blocks: list[tuple[int, int, int]] = (
            []
        )  # Sorted (free space per sequence, first sequence, sequence count)

    def _open(self, count: int) -> tuple[int, int, int]:
        self.n_sequences += count
        return self.window, self.n_sequences - count, count

    def _deal(
        self, block: tuple[int, int, int], length: int, per_sequence: int
    ) -> list[tuple[int, int, int]]:
        """Assign ``per_sequence`` chunks to each sequence of a block until the chunks run out.

        Returns the sub-block that received chunks, followed by the remainder of the block, if any.
        """
        free_space, first_id, count = block
        n_assigned = min(count, self.left[length] // per_sequence)
        self.runs.append(
            PlacementRun(
                length,
                self.totals[length] - self.left[length],
                n_assigned * per_sequence,
                first_id,
                per_sequence,
            )
        )
        self.left[length] -= n_assigned * per_sequence
        remainder = (
            [(free_space, first_id + n_assigned, count - n_assigned)]
            if n_assigned < count
            else []
        )
        return [(free_space - per_sequence * length, first_id, n_assigned), *remainder]

    def follow(self, length_ranges: list[range], repeats: int) -> None:
        """Fill sequences with one chunk from each length range, leaving gaps where the chunks run out."""
        if not (
            repeats := min(
                repeats, sum(self.left[length] for length in length_ranges[0])
            )
        ):
            return
        blocks = [self._open(repeats)]
        for lengths in length_ranges:
            pending, blocks = blocks, []
            for length in lengths:
                while pending and self.left[length]:
                    assigned, *remainder = self._deal(pending.pop(), length, 1)
                    blocks.append(assigned)
                    pending += remainder
            blocks += pending
        for block in blocks:
            insort(self.blocks, block)

    def finish(self) -> None:
        """Assign the remaining chunks using best-fit decreasing."""
        for length in range(self.window, 0, -1):
            while n_remaining := self.left[length]:
                best_fit = bisect_left(self.blocks, (length,))
                fits = best_fit < len(self.blocks)
                block = (
                    self.blocks.pop(best_fit)
                    if fits
                    else self._open(-(-n_remaining // (self.window // length)))
                )
                for sub_block in self._deal(
                    block, length, min(block[0] // length, n_remaining)
                ):
                    insort(self.blocks, sub_block)


def build_packing_plan(
    histogram: np.ndarray, depth: int, n_sizes: int
) -> list[PlacementRun]:
    """Return placement runs that assign every chunk exactly once, to sequences numbered consecutively from 0.

    Args:
        histogram: Number of chunks of each length, from 0 (which must have no chunks) to the window size.
        depth: Maximum number of chunks per combination. The greedy step may add more to a sequence.
        n_sizes: Maximum number of size buckets that lengths are rounded up to for the least-squares fit.
    """
    bucket_width = -(-(len(histogram) - 1) // n_sizes)
    n_buckets = (len(histogram) - 1) // bucket_width
    demand = np.append(
        0,
        histogram[1 : n_buckets * bucket_width + 1]
        .reshape(n_buckets, bucket_width)
        .sum(axis=1),
    )
    combos = enumerate_size_combinations(n_buckets, depth)
    repeats = np.rint(solve_repeat_counts(combos, demand)).astype(np.int64)
    allocator = _ChunkAllocator(histogram)
    for combo_idx in np.flatnonzero(repeats)[::-1]:
        length_ranges = [
            range(size * bucket_width, (size - 1) * bucket_width, -1)
            for size in combos[combo_idx]
            if size
        ]
        allocator.follow(length_ranges, int(repeats[combo_idx]))
    allocator.finish()
    return allocator.runs
