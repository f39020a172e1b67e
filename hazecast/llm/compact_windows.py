"""Compact windows: all subsequences of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree over a text's shingle hashes, the root is the minimum hash, and its subtrees are built from the
hashes to its left and right. Every subsequence that contains a node and lies within that node's subtree has the
node's hash as its min-hash, so one window represents all of them. Only about ``2n / t`` of the ``n`` nodes have
subtrees wide enough for a subsequence of ``t`` shingles, and only those nodes are built.
"""

from collections.abc import Iterator

import numpy as np

from hazecast.llm.arrays import mix64, concat_aranges

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def find_wide_nodes(
    hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, min_width: int
) -> np.ndarray:
    """Find nodes whose subtrees span at least ``min_width`` hashes, level by level across all sequences at once.

    Args:
        hashes: Compared by their upper 32 bits. Sequence ``i`` is the ``lengths[i]`` hashes starting at ``offsets[i]``.

    Returns:
        An array with one column per node and four rows: sequence index, subtree start, node position and subtree end.
        The last three are relative to the start of the sequence.
    """
    keys = np.zeros(offsets[-1] + 1, np.uint64)
    keys[:-1] = (
        concat_aranges(np.diff(offsets)).view(np.uint64) * _HASH_MULTIPLIER
        & _LOW_32_MASK
    )
    keys[: len(hashes)] |= hashes & ~_LOW_32_MASK
    levels = [np.zeros((4, 0), np.int64)]
    seq_ids = np.arange(len(lengths))
    spans = np.column_stack([np.zeros_like(lengths), lengths])
    while (is_wide := spans[:, 1] - spans[:, 0] >= min_width).any():
        seq_ids, spans = seq_ids[is_wide], spans[is_wide]
        boundaries = (spans + offsets[seq_ids, None]).ravel()
        min_keys = np.minimum.reduceat(keys[: boundaries[-1] + 1], boundaries)[::2]
        pivots = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
        levels.append(np.stack([seq_ids, spans[:, 0], pivots, spans[:, 1]]))
        seq_ids = np.repeat(seq_ids, 2)
        spans = np.column_stack([spans[:, 0], pivots, pivots + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    return np.hstack(levels)


def generate_compact_windows(
    shingles: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    min_shingles: int,
    n_hashes: int,
) -> Iterator[np.ndarray]:
    """Yield an array of windows per hash function, with four rows: min-hash, min-hash position, start and width.

    Any longer passage is a run of minimum-length ones, so a window is represented as the interval of start positions
    of its subsequences of exactly ``min_shingles``. For each hash function, these intervals tile each text.
    """
    for multiplier in mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1:
        hashes = shingles * multiplier
        seq_ids, *relative_positions = find_wide_nodes(
            hashes, offsets, lengths, min_shingles
        )
        lefts, pivots, rights = offsets[seq_ids] + relative_positions
        starts = np.maximum(lefts, pivots - min_shingles + 1)
        widths = np.minimum(pivots, rights - min_shingles) + 1 - starts
        yield np.stack([hashes[pivots].view(np.int64), pivots, starts, widths])
