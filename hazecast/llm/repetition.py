"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    mix64,
    find_run_starts,
    split_batches_by_bytes,
)
from hazecast.llm.frames import doc_id, limit_arrow_batch_size, text_or_empty

SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".!?"
REPEAT_WINDOW = 3

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021), table A1.
MAX_DUPLICATE_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for dropping texts that are too short or too repetitive. A value exactly at a threshold passes.

    Attributes:
        free_chars: Good prose may repeat its title or a sentence, which is already a large fraction of a short text.
            A text is therefore exempt from the line and n-gram thresholds if its only repetition is a single line or
            sentence, repeated once, of at most this many characters.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_DUPLICATE_NGRAM_FRACTIONS.copy
    )
    free_chars: int = 200

    def share_limits(self) -> dict[str, float]:
        ngram_limits = {
            f"dup_{n}gram_share": limit
            for n, limit in sorted(self.max_ngram_shares.items())
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of all keys that occur more than once, and the indices of non-first occurrences."""
    order = np.argsort(keys)
    group_starts = find_run_starts(keys[order])
    group_sizes = np.diff(group_starts, append=len(keys))
    first_indices = np.repeat(np.minimum.reduceat(order, group_starts), group_sizes)
    return (
        np.sort(order[np.repeat(group_sizes > 1, group_sizes)]),
        order[order != first_indices],
    )


def _find_repeated_ngrams(
    words: WordSpans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions of n-grams repeated within a text: all occurrences, then non-first ones.

    A rolling hash extends each n-gram by one word. Only a repeated n-gram can extend to a longer repeated one,
    so unique n-grams are pruned at every length.
    """
    hashes = words.hashes()
    text_indices = words.owners()
    text_ends = words.bounds[text_indices + 1]
    starts = np.arange(len(hashes))
    rolling_hashes = text_indices.astype(np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = mix64(
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + hashes[starts + n - 1]
        )
        repeated, non_first = _find_duplicate_keys(rolling_hashes)
        yield n, starts[repeated], starts[non_first]
        starts = starts[repeated]
        rolling_hashes = rolling_hashes[repeated]


def _get_covered_positions(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _find_duplicate_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Find lines that duplicate an earlier line of their text. Return the indices of their first words and all words."""
    starts, ends = words.runs_between(words.data == ord("\n"))
    first_words = np.searchsorted(words.starts, starts)
    n_words = np.diff(first_words, append=len(words.starts))
    line_codes = words.substrings(starts, ends).dictionary_encode().indices.to_numpy()
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[
        _find_duplicate_keys(
            np.searchsorted(words.text_offsets, starts, "right") * len(starts)
            + line_codes
        )[1]
    ] = True
    return first_words[is_duplicate & (n_words > 0)], np.flatnonzero(
        np.repeat(is_duplicate, n_words)
    )


def _is_single_sentence_repeat(words: WordSpans, is_repeat: np.ndarray) -> np.ndarray:
    """For each text, check whether its repeated words form a single run that is one complete line or sentence.

    The run may include fewer than ``REPEAT_WINDOW`` extra words, because adjacent words can match by chance.
    """
    text_indices = words.owners()
    n_repeats = words.per_text(is_repeat)
    is_text_start = np.diff(text_indices, prepend=-1) > 0
    line_indices = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    is_line_start = is_text_start | (np.diff(line_indices, prepend=-1) > 0)
    is_sentence_start = is_line_start | np.roll(
        np.isin(words.data[words.ends - 1], list(SENTENCE_TERMINATORS)), 1
    )
    has_full_repeat = np.zeros(len(words.counts), bool)
    for starts in map(np.flatnonzero, (is_line_start, is_sentence_start)):
        lengths = np.diff(starts, append=len(text_indices))
        is_full_repeat = np.logical_and.reduceat(is_repeat, starts) & (
            n_repeats[text_indices[starts]] - lengths < REPEAT_WINDOW
        )
        has_full_repeat[text_indices[starts[is_full_repeat]]] = True
    return has_full_repeat & (
        words.per_text(is_repeat & (is_text_start | ~np.roll(is_repeat, 1))) == 1
    )


def _compute_metrics(
    texts: pa.Array, rules: RepetitionThresholds
) -> dict[str, np.ndarray]:
    words = WordSpans(texts)
    continuation_byte_words = np.searchsorted(
        words.ends, np.flatnonzero(words.data & 0xC0 == 0x80), "right"
    )
    word_lengths = (
        words.ends
        - words.starts
        - np.bincount(continuation_byte_words, minlength=len(words.starts))
    )
    word_chars = words.per_text(word_lengths)

    def count_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            np.searchsorted(words.bounds, word_indices, "right") - 1,
            weights,
            len(texts),
        )

    def compute_char_fraction(word_indices: np.ndarray) -> np.ndarray:
        return count_per_text(word_indices, word_lengths[word_indices]) / np.maximum(
            word_chars, 1
        )

    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    dup_line_starts, dup_line_words = _find_duplicate_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": count_per_text(dup_line_starts),
        "dup_line_share": compute_char_fraction(dup_line_words),
    }
    is_repeat = np.zeros(len(word_lengths), bool)
    is_repeat[dup_line_words] = True
    for n, repeated, non_first in _find_repeated_ngrams(
        words, max([REPEAT_WINDOW, *rules.max_ngram_shares])
    ):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = count_per_text(
                _get_covered_positions(repeated, n, len(word_lengths))
            )
        if n in rules.max_ngram_shares:
            ngram_words = _get_covered_positions(non_first, n, len(word_lengths))
            is_repeat[ngram_words] = True
            metrics[f"dup_{n}gram_share"] = compute_char_fraction(ngram_words)
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * words.counts
    )
    base_failed = (words.counts < rules.min_words) | too_repetitive
    within_limits = np.logical_and.reduce(
        [metrics[name] <= limit for name, limit in rules.share_limits().items()]
    )
    is_minor_repeat = (words.per_text(word_lengths * is_repeat) <= rules.free_chars) & (
        metrics["n_dup_lines"] <= 1
    )
    is_exempt = is_minor_repeat & _is_single_sentence_repeat(words, is_repeat)
    return {
        **metrics,
        "base_failed": base_failed,
        "kept": ~base_failed & (within_limits | is_exempt),
    }


def _build_metrics_column(rules: RepetitionThresholds) -> Column:
    field_types = {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            "long",
        ),
        **dict.fromkeys(["base_failed", "kept"], "boolean"),
        **dict.fromkeys(rules.share_limits(), "double"),
    }

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in field_types.items()))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        batch_metrics = [
            _compute_metrics(batch["text"], rules)
            for batch in split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text"
            )
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([metrics[name] for metrics in batch_metrics])
                for name in field_types
            ],
            [*field_types],
        )

    return measure_repetition(text_or_empty())


def build_repetition_report(
    docs: DataFrame, rules: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each row of ``docs``, including duplicate rows, without a shuffle.

    Extra columns are ignored and texts are never truncated. A text that is null or has no words gets 0 for every
    metric and fails the minimum length check.

    Returns:
        A DataFrame with ``doc_id``, ``n_words``, and

        - ``word_chars``: the number of code points in words; ``n_symbols``: the number of characters in ``SYMBOLS``;
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: the number of words in repeated three-word windows, including first occurrences;
        - ``base_failed``: whether the text is too short or has too many such words;
        - ``kept``: whether it passes the base checks and is within, or exempt from, the line and n-gram thresholds;
        - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of ``word_chars`` in lines or n-grams that
          occurred earlier in the text. Characters in overlapping n-grams are counted once.
    """
    metrics_df = limit_arrow_batch_size(docs).select(
        doc_id().alias("doc_id"), _build_metrics_column(rules).alias("verdict")
    )
    return metrics_df.select("doc_id", "verdict.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that pass the filter, with all their columns. Duplicate rows are evaluated independently."""
    return limit_arrow_batch_size(docs).filter(_build_metrics_column(rules)["kept"])
