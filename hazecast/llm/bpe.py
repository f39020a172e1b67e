"""Shuffle-free byte-pair encoding (BPE) and decoding of DataFrames.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers. Training code can memory-map that
layout directly, and Spark's built-in functions can measure, slice and hash it.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    is_whitespace,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from hazecast.llm.frames import limit_arrow_batch_size, texts, flatten_row_struct
from hazecast.llm.merges import REMOVED_SYMBOL
from hazecast.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 48


def token_id_to_bytes(token_id: int) -> Column:
    return F.lit(np.array(token_id, TOKEN_ID_DTYPE).tobytes())


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts into independently encodable chunks, before whitespace that follows a word."""
    is_space = is_whitespace(data)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Don't split after possible non-ASCII whitespace: in UTF-8, two bytes starting with C2 or three with E1, E2 or E3.
    second_last = data.take(word_ends - 2, mode="clip")
    third_last = data.take(word_ends - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive bounds."""
    data, offsets = get_binary_buffers(values)
    return build_binary_array(data, offsets[bounds])


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    data, offsets = get_binary_buffers(words)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    symbols = vocabulary.merges.merge_words(symbols, offsets)
    for token, token_id in vocabulary.special_ids.items():
        if (word_idx := words.index(token).as_py()) >= 0:
            symbols[offsets[word_idx] : offsets[word_idx + 1]] = REMOVED_SYMBOL
            symbols[offsets[word_idx]] = token_id
    keep_mask = symbols != REMOVED_SYMBOL
    return build_binary_array(
        symbols[keep_mask].astype(TOKEN_ID_DTYPE),
        lengths_to_offsets(keep_mask)[offsets],
    )


def _encode_chunks(vocabulary: Vocabulary, chunks: list[bytes]) -> list[bytes]:
    chunk_words = [vocabulary.words(chunk.decode(errors="replace")) for chunk in chunks]
    words = pa.array(
        list(chain.from_iterable(chunk_words)), pa.large_string()
    ).dictionary_encode()
    ids = _encode_words(vocabulary, words.dictionary).take(words.indices)
    return (
        _concat_binary_ranges(
            ids, lengths_to_offsets(np.fromiter(map(len, chunk_words), int))
        )
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def encode_texts(
    vocabulary: Vocabulary, column: pa.Array, cache: dict[bytes, bytes]
) -> pa.Array:
    """Encode each text as token ids. Only distinct chunks missing from ``cache`` are pre-tokenized and merged."""
    data, offsets = get_binary_buffers(column)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = build_binary_array(data, boundaries).dictionary_encode()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    ids = np.fromiter(map(cache.get, distinct_chunks), object, len(distinct_chunks))
    if len(misses := np.flatnonzero(np.equal(ids, None))):
        ids[misses] = _encode_chunks(vocabulary, distinct_chunks[misses].tolist())
        cache.update(
            entry
            for entry in zip(distinct_chunks[misses], ids[misses])
            if len(entry[0]) <= MAX_CACHED_CHUNK_BYTES
        )
    # Evict the newest entries first, since frequent chunks tend to be cached early.
    while len(cache) > MAX_CACHED_CHUNKS:
        cache.popitem()
    return _concat_binary_ranges(
        pa.array(ids, pa.large_binary()).take(chunks.indices),
        np.searchsorted(boundaries, offsets),
    )


def decode_ids(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    """Decode each token id sequence to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    data, offsets = get_binary_buffers(column)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(f"Token ids must be {TOKEN_ID_DTYPE.itemsize} bytes each")
    ids = data.view(TOKEN_ID_DTYPE)
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=ids >= len(vocabulary.spellings))
    )
    token_offsets = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )[offsets // TOKEN_ID_DTYPE.itemsize]
    separator = pa.scalar(vocabulary.separator, pa.large_binary())
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(token_offsets, tokens.drop_null()), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``ids`` and ``n_tokens``. A null or empty text yields no tokens.

    No special tokens are added, and there is no truncation or padding. A special token that appears literally in a
    text is encoded as its id. Rows with a null or duplicate ``doc_id`` are encoded normally. Other columns are dropped.

    Args:
        round_trip: Also return a ``decoded`` column with the text decoded from the ids. Unlike a separate ``decode``
            call, this does not need a second Python worker per task.
    """
    # Workers reuse a broadcast value across tasks, so each worker only has to warm this cache once.
    cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids = encode_texts(vocabulary, batch["text"], cache.value)
            decoded = {"decoded": decode_ids(vocabulary, ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.cast(pa.binary()), **decoded}
            )

    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")
    encoded_df = limit_arrow_batch_size(texts(docs)).mapInArrow(encode_batches, schema)
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``. Null ids decode to an empty string.

    A byte-level vocabulary restores the original text. A vocabulary without a decoder returns its tokens joined by
    spaces. Other columns are passed through.
    """
    wrapped_df = limit_arrow_batch_size(df).select(
        F.struct("*").alias("row"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            yield pa.record_batch(
                {"row": batch["row"], "text": decode_ids(vocabulary, batch["ids"])}
            )

    decoded_df = wrapped_df.mapInArrow(
        decode_batches, StructType([wrapped_df.schema["row"]]).add("text", "string")
    )
    return flatten_row_struct(decoded_df, "text")
