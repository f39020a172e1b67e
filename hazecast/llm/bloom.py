"""Blocked Bloom filters over well-mixed 64-bit hashes. An entry's bits share one word, so a lookup is a single read."""

import numpy as np

_BITS_PER_ENTRY = 6
_WORD_INDEX_SHIFT = 6 * _BITS_PER_ENTRY


def compute_word_masks(
    hashes: np.ndarray, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in ``[0, n_words)`` (from its high bits) and bitmask (from its low bits)."""
    masks = np.zeros_like(hashes)
    for shift in range(0, _WORD_INDEX_SHIFT, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> _WORD_INDEX_SHIFT).view(np.int64) * n_words >> (
        64 - _WORD_INDEX_SHIFT
    ), masks


def build_bloom_filter(hashes: np.ndarray, bits_per_entry: int) -> np.ndarray:
    words = np.zeros(len(hashes) * bits_per_entry // 64 + 1, np.uint64)
    np.bitwise_or.at(words, *compute_word_masks(hashes, len(words)))
    return words


def might_contain(
    words: np.ndarray,
    hashes: np.ndarray,
    filter_offsets: int | np.ndarray,
    n_words: int | np.ndarray,
) -> np.ndarray:
    """Test each hash for membership in the filter of ``n_words`` words at its offset. There are no false negatives."""
    word_indices, masks = compute_word_masks(hashes, n_words)
    return words[filter_offsets + word_indices] & masks == masks
