"""Fitting an n-gram language model whose counts are kept in a Bloom filter.

Tokens are the words of a text, with A to Z in lower case, and one end token. They are told apart by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    MAX_BATCH_BYTES,
    WordSpans,
    build_binary_array,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    split_batches_by_bytes,
    concat_aranges,
)
from hazecast.llm.count_filter import NgramModelConfig, build_segment, get_segment_ids
from hazecast.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batch_size, texts
from hazecast.sources.scratch import materialize_small

TEXT_BYTES_PER_SEGMENT = 4 * 2**20
MIN_SEGMENTS = 256

_END_TOKEN_HASH = GOLDEN_GAMMA
_COUNT_COLUMN_DTYPES = {"contexts": np.uint64, "words": np.uint32, "counts": np.uint32}


class TokenizedTexts:
    """The tokens of a column of texts; text ``i`` has those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, column: pa.Array):
        words = WordSpans(pc.ascii_lower(column))
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
        self.bounds = lengths_to_offsets(words.counts + 1)
        self.positions = concat_aranges(words.counts + 1)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1, the n-gram that ends with each token, as the key of its context and 32 bits of its word."""
        contexts = self.hashes
        words = np.zeros(len(self.hashes), np.uint32)
        for _ in range(order):
            yield contexts, words
            contexts = np.roll(_compute_ngram_keys(contexts, words), 1)
            words = (self.hashes >> 32).astype(np.uint32) | 1

    def distinct_keys(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys of all n-grams, and by token and n the place of its key among them."""
        return np.unique(
            np.column_stack(
                [_compute_ngram_keys(*ngrams) for ngrams in self.ngrams(order)]
            ),
            return_inverse=True,
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def _compute_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The key of each n-gram. A unigram is written with its own hash as the context and 0 as the word."""
    return np.where(words == 0, contexts, mix64(contexts * GOLDEN_GAMMA + words))


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """One position for each distinct key, by ascending key, and the sums of ``values`` for those keys."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order[starts], *(np.add.reduceat(column[order], starts) for column in values)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its tables last until the application ends.

    Attributes:
        segments: The Bloom filter, as ``segment`` and ``bits``.
        vocabulary: The exact ``count`` of each token's ``key``.
        words_by_level: How many distinct tokens have each count level.
    """

    settings: NgramModelConfig
    n_segments: int
    segments: DataFrame
    vocabulary: DataFrame
    words_by_level: np.ndarray
    train_tokens: int


def _count_ngrams(
    docs: DataFrame, n_segments: int, settings: NgramModelConfig
) -> DataFrame:
    """Exact counts of all tokens and of all longer n-grams that reach ``min_count``.

    Tasks count slice by slice and ship packed arrays, one row per segment, so a frequent n-gram weighs no more in the
    shuffle than a rare one and every segment receives the same amount.
    """

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", ARROW_BATCH_BYTES + MAX_BATCH_BYTES
        ):
            tokens = TokenizedTexts(batch["text"])
            for n, ngrams in enumerate(tokens.ngrams(settings.order)):
                contexts, words = (
                    column[tokens.positions >= n - 1] for column in ngrams
                )
                keys = _compute_ngram_keys(contexts, words)
                at, counts = _sum_by_key(keys, np.ones(len(keys), np.uint32))
                segments = get_segment_ids(keys[at], n_segments)
                starts = find_run_starts(segments)
                columns = [contexts[at], words[at], counts.astype(np.uint32)]
                packed = [
                    build_binary_array(column, np.append(starts, len(at))).cast(
                        pa.binary()
                    )
                    for column in columns
                ]
                yield pa.record_batch(
                    [segments[starts], *packed], ["segment", *_COUNT_COLUMN_DTYPES]
                )

    def count_segment(rows: pa.Table) -> pa.Table:
        contexts, words, counts = (
            get_binary_buffers(rows[name].combine_chunks())[0].view(kind)
            for name, kind in _COUNT_COLUMN_DTYPES.items()
        )
        keys = _compute_ngram_keys(contexts, words)
        at, counts = _sum_by_key(keys, counts.astype(np.int64))
        is_kept = (counts >= settings.min_count) | (words[at] == 0)
        at, counts = at[is_kept], counts[is_kept]
        levels = settings.level(counts)
        context = pa.array(contexts[at].view(np.int64), mask=words[at] == 0)
        columns = [
            keys[at].view(np.int64),
            context,
            counts,
            levels,
            settings.claim(levels).astype(float),
        ]
        return pa.table(columns, ["key", "context", "count", "level", "claim"])

    partial = docs.select("text").mapInArrow(
        count_slices, "segment long, contexts binary, words binary, counts binary"
    )
    schema = "key long, context long, count long, level long, claim double"
    return partial.groupBy("segment").applyInArrow(count_segment, schema)


def _build_filter(
    ngrams: DataFrame, n_segments: int, settings: NgramModelConfig
) -> DataFrame:
    def build(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy().view(np.uint64)
        at, counts, claimed = _sum_by_key(
            keys, rows["count"].to_numpy(), rows["claimed"].to_numpy()
        )
        bits = build_segment(keys[at], counts, claimed, settings).tobytes()
        return pa.table({"segment": rows["segment"][:1], "bits": [bits]})

    claims = (
        ngrams.filter("context IS NOT NULL")
        .groupBy("context")
        .agg(F.lit(0), F.sum("claim"))
    )
    entries = ngrams.select("key", "count", F.lit(0.0).alias("claimed")).union(claims)
    segment = F.shiftright(F.shiftrightunsigned("key", 32) * n_segments, 32)
    return (
        entries.withColumn("segment", segment)
        .groupBy("segment")
        .applyInArrow(build, "segment long, bits binary")
    )


def fit_language_model(
    docs: DataFrame, settings: NgramModelConfig = NgramModelConfig()
) -> LanguageModel:
    """Count the n-grams in every row of ``docs``, repeated rows too, and enter them into a filter sized to fit."""
    docs = limit_arrow_batch_size(texts(docs))
    text_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_segments = max(
        MIN_SEGMENTS, text_bytes * max(settings.order - 1, 1) // TEXT_BYTES_PER_SEGMENT
    )
    ngrams = materialize_small(
        _count_ngrams(docs, n_segments, settings), "ngram-counts"
    )
    segments = materialize_small(
        _build_filter(ngrams, n_segments, settings), "ngram-filter"
    )

    vocabulary = ngrams.filter("context IS NULL").select("key", "count", "level")
    words_by_level = np.zeros(len(settings.floors), np.int64)
    train_tokens = 0
    for level, n_words, n_tokens in (
        vocabulary.groupBy("level").agg(F.count("*"), F.sum("count")).collect()
    ):
        words_by_level[level] = n_words
        train_tokens += n_tokens
    return LanguageModel(
        settings, n_segments, segments, vocabulary, words_by_level, train_tokens
    )
