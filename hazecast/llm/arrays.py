"""NumPy views of Arrow batches of text, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_BATCH_BYTES = 2**20

# Constants of the SplitMix64 generator: its increment and the two multipliers of its finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values in which every bit affects every other."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive ranges starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n in ``lengths``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_first)


def find_in_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The first position of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive values, built by doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the offset of each value in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ranges of ``data`` between consecutive offsets, which count elements, as a binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of ``column``; a longer value is a batch of its own."""
    for batch in batches:
        offsets = get_binary_buffers(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordSpans:
    """The words of a column of texts, as ranges of its UTF-8 bytes.

    Attributes:
        data, text_offsets: The bytes of all texts, and where each text starts.
        starts, ends: The bytes of each word.
        bounds: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_binary_buffers(texts)
        self.starts, self.ends = self.runs_between(is_whitespace(self.data))
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def runs_between(self, is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the non-empty runs of bytes that cross neither a separator nor the end of a text."""
        is_edge = np.zeros(len(self.data) + 1, bool)
        is_edge[1:-1] = is_separator[1:] != is_separator[:-1]
        is_edge[self.text_offsets] = True
        inside = ~is_separator
        return (
            np.flatnonzero(is_edge[:-1] & inside),
            np.flatnonzero(is_edge[1:] & inside) + 1,
        )

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Ascending byte ranges that do not overlap, as a binary column."""
        edges = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return build_binary_array(self.data, edges).take(
            np.arange(0, len(edges) - 1, 2)
        )

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Whole numbers given per word, summed per text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every batch; words are read eight bytes at a time."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_bounds = lengths_to_offsets(n_chunks)
        at = np.repeat(self.starts - 8 * chunk_bounds[:-1], n_chunks) + 8 * np.arange(
            chunk_bounds[-1]
        )
        remaining = (np.repeat(self.ends, n_chunks) - at).view(np.uint64)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[at] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return mix64(
            np.add.reduceat(mix64(chunks + remaining * GOLDEN_GAMMA), chunk_bounds[:-1])
        )
