"""Find runs of consecutive matching shingles for many (text, source) pairs at once. Runs on executors."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazecast.llm.arrays import lengths_to_offsets, find_run_starts

# Pairs are aligned in batches of about this many shingles so that the arrays fit in the CPU cache.
BATCH_SHINGLES = 2**16

_POSITION_BITS = 32


class MatchRuns(NamedTuple):
    """Match runs sorted by ``pair`` and ``start``. ``start`` and ``source_start`` index the array of all shingles.

    Attributes:
        among_repeats: Whether any shingle shared by the run's pair occurs more than once in the text or the source.
    """

    pair: np.ndarray
    start: np.ndarray
    source_start: np.ndarray
    length: np.ndarray
    among_repeats: np.ndarray

    @property
    def end(self) -> np.ndarray:
        return self.start + self.length

    @property
    def source_end(self) -> np.ndarray:
        return self.source_start + self.length


def _resolve_ambiguous_matches(
    positions: np.ndarray,
    ambiguous_indices: np.ndarray,
    candidates: np.ndarray,
    canonical_positions: np.ndarray,
) -> list[int]:
    """Resolve each ambiguous match to the first candidate position of its shingle after the previous match.

    Falls back to the shingle's first occurrence if there is none. ``canonical_positions`` maps all occurrences of a
    shingle within one source to the same representative position.
    """
    keys = np.sort(
        canonical_positions[candidates] << _POSITION_BITS | candidates
    ).tolist()
    resolved = []
    columns = (
        positions[ambiguous_indices] << _POSITION_BITS,
        np.append(-1, positions)[ambiguous_indices],
        np.diff(ambiguous_indices, prepend=-2) == 1,
    )
    for group_key, prev_position, prev_is_ambiguous in zip(
        *(column.tolist() for column in columns)
    ):
        index = bisect_left(
            keys, group_key + (resolved[-1] if prev_is_ambiguous else prev_position) + 1
        )
        if index == len(keys) or keys[index] - group_key >> _POSITION_BITS:
            index = bisect_left(keys, group_key)
        resolved.append(keys[index] - group_key)
    return resolved


def _find_batch_runs(
    shingle_ids: np.ndarray, pairs: np.ndarray, position_lookup: np.ndarray
) -> MatchRuns:
    """Find the match runs for one batch of pairs. Sources are concatenated with one padding position between them.

    Args:
        shingle_ids: The dictionary-encoded shingles.
        position_lookup: A scratch buffer with one position per shingle id. It must be all -1 on entry and is reset
            before returning.
    """
    lengths, source_lengths = (pairs[:, 1::2] - pairs[:, ::2]).T
    offsets = lengths_to_offsets(lengths)
    source_offsets = lengths_to_offsets(source_lengths + 1)
    all_positions = np.arange(source_offsets[-1])
    matches = np.empty(offsets[-1], np.int64)
    canonical_positions = all_positions.copy()
    for (start, end, *source_range), offset, source_offset in zip(
        pairs.tolist(), offsets.tolist(), source_offsets.tolist()
    ):
        source = shingle_ids[slice(*source_range)]
        source_slice = slice(source_offset, source_offset + len(source))
        position_lookup[source] = all_positions[source_slice]
        matches[offset : offset + end - start], canonical_positions[source_slice] = (
            position_lookup[shingle_ids[start:end]],
            position_lookup[source],
        )
        position_lookup[source] = -1

    text_positions = np.flatnonzero(matches >= 0)
    source_positions = matches[text_positions]
    repeats_in_source = np.bincount(canonical_positions) > 1
    repeats_in_either = repeats_in_source | (
        np.bincount(source_positions, minlength=len(canonical_positions)) > 1
    )
    has_repeats = (
        np.diff(
            np.searchsorted(
                text_positions[repeats_in_either[source_positions]], offsets
            )
        )
        > 0
    )
    ambiguous_indices = np.flatnonzero(repeats_in_source[source_positions])
    source_positions[ambiguous_indices] = _resolve_ambiguous_matches(
        source_positions,
        ambiguous_indices,
        np.flatnonzero(repeats_in_source[canonical_positions]),
        canonical_positions,
    )

    run_offsets = np.flatnonzero(
        (np.diff(text_positions, prepend=-2) != 1)
        | (np.diff(source_positions, prepend=-2) != 1)
    )
    pair_indices = np.searchsorted(offsets, text_positions[run_offsets], "right") - 1
    starts = (
        text_positions[run_offsets] - offsets[pair_indices] + pairs[pair_indices, 0]
    )
    source_starts = (
        source_positions[run_offsets]
        - source_offsets[pair_indices]
        + pairs[pair_indices, 2]
    )
    return MatchRuns(
        pair_indices,
        starts,
        source_starts,
        np.diff(run_offsets, append=len(text_positions)),
        has_repeats[pair_indices],
    )


def find_match_runs(shingles: np.ndarray, pairs: np.ndarray) -> Iterator[MatchRuns]:
    """Yield batches of runs covering every shingle of a text that occurs in its source. A pair never spans batches.

    If a shingle occurs more than once in the source, it is matched to the first occurrence after the previous match.

    Args:
        pairs: One row per pair, with the start and end of the text in ``shingles``, then those of its source.
    """
    encoded = pa.array(shingles).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    position_lookup = np.full(len(encoded.dictionary), -1)
    pair_offsets = lengths_to_offsets((pairs[:, 1::2] - pairs[:, ::2]).sum(axis=1))[:-1]
    for batch_start, batch_end in pairwise(
        [*find_run_starts(pair_offsets // BATCH_SHINGLES), len(pairs)]
    ):
        runs = _find_batch_runs(
            shingle_ids, pairs[batch_start:batch_end], position_lookup
        )
        if len(runs.pair):
            yield runs._replace(pair=runs.pair + batch_start)
