"""Blended spectrum features, computed within tasks: each text's set of character n-grams up to a maximum length.

The presence kernel of two texts is the number of n-grams they share, divided by the geometric mean of their distinct
n-gram counts (Ionescu, Popescu and Cahill, 2014).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    find_in_sorted,
    find_run_starts,
    split_batches_by_bytes,
)

# A key is an n-gram hash with its lowest bits replaced by the index of the text containing it.
_TEXT_INDEX_BITS = 6
_TEXT_INDEX_MASK = np.uint64(2**_TEXT_INDEX_BITS - 1)
_CHARS_AT_ONCE = 2**17
_COLUMNS_AT_ONCE = 2**15


def split_spectrum_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each fits in a single ``NgramSpectra``."""
    for batch in split_batches_by_bytes(batches, "text", _CHARS_AT_ONCE):
        yield from (
            batch.slice(start, 2**_TEXT_INDEX_BITS)
            for start in range(0, batch.num_rows, 2**_TEXT_INDEX_BITS)
        )


def _merge_distinct_keys(key_arrays: Iterable[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(list(key_arrays)))
    return keys[find_run_starts(keys)]


def _iter_ngram_keys(
    chars: np.ndarray, text_indices: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram keys for each length, skipping n-grams that cross a text boundary."""
    chars = hashes = mix64(chars.astype(np.uint64) + GOLDEN_GAMMA)
    for length in range(1, min(max_length, len(chars)) + 1):
        start_text_indices = text_indices[: len(hashes)]
        yield (hashes & ~_TEXT_INDEX_MASK | start_text_indices)[
            start_text_indices == text_indices[length - 1 :]
        ]
        hashes = hashes[:-1] * GOLDEN_GAMMA + chars[length:]


class NgramSpectra:
    """The distinct n-grams of a small batch of full texts, lowercased and with a single space around each word.

    Attributes:
        grams, owners: Parallel arrays of sorted n-gram hashes and text indices, one entry per (n-gram, text) pair.
        sizes: The number of distinct n-grams in each text.
    """

    def __init__(self, texts: pa.Array, max_length: int):
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        normalized = [f" {' '.join(text.lower().split())} " for text in decoded]
        chars = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_indices = np.repeat(
            np.arange(len(normalized), dtype=np.uint8), list(map(len, normalized))
        )
        chunks = [
            slice(start, start + _CHARS_AT_ONCE + max_length - 1)
            for start in range(0, len(chars), _CHARS_AT_ONCE)
        ]
        chunk_keys = [
            _merge_distinct_keys(
                _iter_ngram_keys(chars[chunk], text_indices[chunk], max_length)
            )
            for chunk in chunks
        ]
        keys = (
            _merge_distinct_keys(chunk_keys) if len(chunk_keys) > 1 else chunk_keys[0]
        )
        self.grams = keys & ~_TEXT_INDEX_MASK
        self.owners = (keys & _TEXT_INDEX_MASK).view(np.int64)
        self.sizes = np.bincount(self.owners, minlength=len(normalized))

    def times(
        self, vocabulary: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram in ``vocabulary``.

        Args:
            vocabulary: N-gram hashes in ascending order.
            get_rows: Returns the matrix rows at the given indices. Called only for n-grams present in these texts.
        """
        starts = find_run_starts(self.grams)
        vocab_indices = find_in_sorted(vocabulary, self.grams[starts])
        counts = np.diff(starts, append=len(self.grams))
        in_vocab = vocab_indices >= 0
        vocab_indices = vocab_indices[in_vocab]
        text_indices = self.owners[np.repeat(in_vocab, counts)]
        columns = np.repeat(np.arange(len(vocab_indices)), counts[in_vocab])

        product = 0.0
        for chunk_start in range(0, len(vocab_indices) + 1, _COLUMNS_AT_ONCE):
            chunk_indices = vocab_indices[chunk_start : chunk_start + _COLUMNS_AT_ONCE]
            entries = slice(
                *np.searchsorted(columns, [chunk_start, chunk_start + _COLUMNS_AT_ONCE])
            )
            matrix = get_rows(chunk_indices)
            presence = np.zeros((len(chunk_indices), len(self.sizes)), matrix.dtype)
            presence[columns[entries] - chunk_start, text_indices[entries]] = 1
            product = product + presence.T @ matrix
        return product / np.sqrt(self.sizes)[:, None]
