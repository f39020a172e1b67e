"""Text alignment: verify that two candidate spans contain the same passage and find its boundaries."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hazecast.llm.arrays import lengths_to_offsets, compute_rolling_hashes
from hazecast.llm.runs import MatchRuns, find_match_runs


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for duplicate passage matching and candidate generation.

    Attributes:
        min_words: Minimum passage length in words.
        min_similarity: Minimum Jaccard similarity between the shingle sets of a passage and its source.
        n_hashes, min_agreeing: A subsequence is a candidate if ``min_agreeing`` of its ``n_hashes`` MinHash values
            match the same document. The defaults give 99.8% recall for subsequences exactly at the similarity threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 6
    min_agreeing: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.min_words < 2**15
            and 1 <= self.min_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "A passage needs two shingles and under 32,768 words, and one to all hashes must agree"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def similarity_ratio(self) -> tuple[int, int]:
        """``min_similarity`` as an integer ratio over 1000, so that sums over long texts compare exactly."""
        return round(self.min_similarity * 1000), 1000

    @property
    def max_gap(self) -> int:
        """Maximum number of consecutive mismatched shingles in a passage; a longer gap counts as original text."""
        return self.min_shingles // 2


class PassageMatch(NamedTuple):
    """Word ranges of a matched passage and its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def _find_last_similar_runs(runs: MatchRuns, rules: PassageMatchConfig) -> np.ndarray:
    """For each run, return the last run in its chain such that the span they cover meets the similarity threshold."""
    numerator, denominator = rules.similarity_ratio
    gaps = runs.start[1:] - runs.end[:-1]
    source_gaps = runs.source_start[1:] - runs.source_end[:-1]
    is_chained = (
        (np.diff(runs.pair) == 0)
        & (np.maximum(gaps, source_gaps) <= rules.max_gap)
        & (source_gaps >= 0)
    )
    # A span meets the threshold if the cumulative deficit after its last run is no larger than before its first.
    # The penalty for a chain break exceeds the total match score, so no span can cross one.
    match_scores = (denominator - numerator) * runs.length
    gap_penalties = np.where(
        is_chained, numerator * (gaps + source_gaps), match_scores.sum() + 1
    )
    deficits = lengths_to_offsets(gap_penalties) - np.cumsum(match_scores)
    suffix_min = np.minimum.accumulate(deficits[::-1])[::-1]
    return np.searchsorted(suffix_min, deficits + match_scores, "right") - 1


def _find_similar_spans(
    shingles: np.ndarray,
    runs: MatchRuns,
    cum_uncut: np.ndarray,
    rules: PassageMatchConfig,
) -> Iterator[tuple[int, PassageMatch]]:
    """Yield ``(pair index, match)`` for the longest similar passage starting at each run.

    Skips passages that are contained in an earlier match or whose words are all cut already.

    Args:
        cum_uncut: Prefix sum giving the number of uncut words before each position.
    """
    last_runs = _find_last_similar_runs(runs, rules)
    cum_matched = lengths_to_offsets(runs.length)
    tail_words = rules.shingle_words - 1
    ends = runs.end[last_runs]
    source_ends = runs.source_end[last_runs]
    n_matched = cum_matched[last_runs + 1] - cum_matched[:-1]
    similarities = n_matched / (
        ends - runs.start + source_ends - runs.source_start - n_matched
    )
    # Counting matched shingles gives the set-based Jaccard similarity only if no shingle is counted twice.
    needs_set_jaccard = runs.among_repeats & (n_matched > runs.length)
    is_candidate = (ends - runs.start >= rules.min_shingles) & (
        cum_uncut[ends + tail_words] > cum_uncut[runs.start]
    )
    columns = (
        runs.pair,
        last_runs,
        needs_set_jaccard,
        runs.start,
        ends,
        runs.source_start,
        source_ends,
        similarities,
    )
    next_run = 0
    for row in zip(*(column[is_candidate].tolist() for column in columns)):
        (
            pair_idx,
            last_run,
            use_set_jaccard,
            start,
            end,
            source_start,
            source_end,
            similarity,
        ) = row
        if last_run < next_run:
            continue
        if use_set_jaccard:
            text_set = set(shingles[start:end].tolist())
            source_set = set(shingles[source_start:source_end].tolist())
            n_common = len(text_set & source_set)
            similarity = n_common / (len(text_set) + len(source_set) - n_common)
        if similarity >= rules.min_similarity:
            yield pair_idx, PassageMatch(
                start,
                end + tail_words,
                source_start,
                source_end + tail_words,
                similarity,
            )
            next_run = last_run + 1


def _find_ambiguous_pairs(
    runs: MatchRuns,
    matches: dict[int, list[PassageMatch]],
    cum_uncut: np.ndarray,
    rules: PassageMatchConfig,
) -> set[int]:
    """Return the pairs with repeated shingles where gapless runs cover a passage-length span that no match contains."""
    first_runs = np.flatnonzero(
        np.append(True, (np.diff(runs.pair) > 0) | (runs.start[1:] > runs.end[:-1]))
    )
    starts = runs.start[first_runs]
    ends = np.maximum.reduceat(runs.end, first_runs) + rules.shingle_words - 1
    is_ambiguous = (
        runs.among_repeats[first_runs]
        & (ends - starts >= rules.min_words)
        & (cum_uncut[ends] > cum_uncut[starts])
    )
    return {
        pair_idx
        for pair_idx, start, end in np.column_stack(
            [runs.pair[first_runs], starts, ends]
        )[is_ambiguous].tolist()
        if not any(
            match.start <= start and end <= match.end
            for match in matches.get(pair_idx, ())
        )
    }


def _find_missed_exact_matches(
    shingles: np.ndarray,
    pair: np.ndarray,
    matches: list[PassageMatch],
    cum_uncut: np.ndarray,
    rules: PassageMatchConfig,
) -> list[PassageMatch]:
    """Return the exact matches for one pair that are not covered by ``matches``.

    A run can align to the wrong occurrence of a repeated shingle; matching whole subsequences avoids this.
    """
    text_offset, text_end, source_offset, source_end = pair.tolist()
    text_hashes = compute_rolling_hashes(
        shingles[text_offset:text_end], rules.min_shingles
    )
    all_hashes = np.append(
        text_hashes,
        compute_rolling_hashes(shingles[source_offset:source_end], rules.min_shingles),
    )
    starts = text_offset + np.arange(len(text_hashes))
    is_uncovered = cum_uncut[starts + rules.min_words] > cum_uncut[starts]
    missed_matches = []
    for match in matches:
        is_uncovered[
            match.start - text_offset : match.end - text_offset - rules.min_words + 1
        ] = False
    for runs in find_match_runs(
        all_hashes, np.array([[0, len(text_hashes), len(text_hashes), len(all_hashes)]])
    ):
        for pos, source_pos, length in np.column_stack(
            [runs.start, runs.source_start - len(text_hashes), runs.length]
        ).tolist():
            if is_uncovered[pos : pos + length].any():
                start = text_offset + pos
                source_start = source_offset + source_pos
                n_words = length + rules.min_words - 1
                missed_matches.append(
                    PassageMatch(
                        start,
                        start + n_words,
                        source_start,
                        source_start + n_words,
                        1.0,
                    )
                )
    return missed_matches


def find_matching_passages(
    shingles: np.ndarray,
    pairs: np.ndarray,
    is_cut: np.ndarray,
    rules: PassageMatchConfig,
) -> dict[int, list[PassageMatch]]:
    """Return, by pair index, the passages of each text that match its source and contain at least one uncut word.

    Runs of matching shingles that are close together in both texts form a chain, and a passage spans from one run of
    a chain to another. Passages may overlap. Every exact match of ``min_words`` words that is not fully cut is
    contained in a returned passage.

    Args:
        shingles: Concatenated shingle hashes of all texts and sources. All positions index into this array.
        pairs: See ``find_match_runs``.
        is_cut: Boolean mask of the words that belong to a known duplicate passage.
    """
    matches = defaultdict(list)
    cum_uncut = lengths_to_offsets(~is_cut)
    for runs in find_match_runs(shingles, pairs):
        for pair_idx, match in _find_similar_spans(shingles, runs, cum_uncut, rules):
            matches[pair_idx].append(match)
        for pair_idx in _find_ambiguous_pairs(runs, matches, cum_uncut, rules):
            matches[pair_idx] += _find_missed_exact_matches(
                shingles, pairs[pair_idx], matches[pair_idx], cum_uncut, rules
            )
    return matches
