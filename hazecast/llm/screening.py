"""Prefilter a text's candidate sources in bulk before alignment. Runs on executors.

A near-duplicate that falls just below the similarity threshold has its whole group as candidates. The positions of the
text's shingles in each candidate are enough to rule out almost all of them.
"""

from itertools import batched

import numpy as np

from hazecast.llm.alignment import PassageMatchConfig
from hazecast.llm.arrays import find_run_starts, concat_aranges

_LEAST_SOURCES = 16
_TEXTS_PER_TABLE = 32
_MAX_TABLE_CELLS = 2**20
_MAX_SENTINEL = 2**40


def _may_match(
    first_positions: np.ndarray,
    last_positions: np.ndarray,
    is_cut: np.ndarray,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """For each source, check whether a passage of the text could match it and remove another word.

    This uses an upper bound on similarity. Between two of its shingles, a passage can match at most those that occur
    anywhere in the source, and the source span must reach at least from the last occurrence of the starting shingle to
    the first occurrence of the ending one.

    Args:
        first_positions, last_positions: Per text shingle and source, the shingle's first and last position in that
            source, or ``_MAX_SENTINEL`` and ``-_MAX_SENTINEL`` if it is absent.
        is_cut: Per word of the text, whether it has already been removed.
    """
    (numerator, denominator), positions = rules.similarity_ratio, np.arange(
        len(first_positions)
    )
    retained = np.append(np.flatnonzero(~is_cut), _MAX_SENTINEL)
    next_retained = retained[np.searchsorted(retained, positions)]
    min_ends = np.maximum(
        positions + rules.min_shingles - 1, next_retained - rules.shingle_words + 1
    )
    min_ends = min_ends[min_ends < len(positions)]

    scores = ((last_positions >= 0) * (denominator + numerator) - numerator).cumsum(
        axis=0
    )
    suffix_max = np.maximum.accumulate((scores - numerator * first_positions)[::-1])[
        ::-1
    ]
    start_scores = (scores - numerator * last_positions)[: len(min_ends)]
    return (suffix_max[min_ends] - start_scores >= numerator - denominator).any(axis=0)


def prefilter_pairs(
    shingle_ids: np.ndarray,
    pairs: np.ndarray,
    is_cut: np.ndarray,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Return a boolean mask of the pairs that still need alignment.

    A pair is excluded only if ``find_matching_passages`` would find no match in its source or in any slice of it.

    Args:
        shingle_ids: The shingles of all texts and sources, dictionary-encoded with ids starting at 0.
        pairs: As in ``find_match_runs``. Texts with the same start offset must be identical, and likewise for sources.
    """
    is_candidate = np.ones(len(pairs), bool)
    order = np.argsort(pairs[:, 0], kind="stable")
    large_groups = [
        group
        for group in np.split(order, find_run_starts(pairs[order, 0]))
        if len(group) >= _LEAST_SOURCES
    ]
    # Sort by minimum source offset so that texts with mostly the same sources share a lookup table.
    for batch in batched(
        sorted(large_groups, key=lambda group: pairs[group, 2].min()), _TEXTS_PER_TABLE
    ):
        batch_pairs = pairs[np.concatenate(batch)]
        source_starts, source_ends = batch_pairs[
            np.unique(batch_pairs[:, 2], return_index=True)[1], 2:
        ].T
        text_shingles = np.unique(
            np.concatenate(
                [shingle_ids[slice(*pairs[group[0], :2])] for group in batch]
            )
        )
        positions = concat_aranges(source_ends - source_starts)
        columns = np.repeat(np.arange(len(source_starts)), source_ends - source_starts)
        source_shingles = shingle_ids[source_starts[columns] + positions]
        # The table's last row is a placeholder for shingles that occur in no source.
        shared_shingles, is_shared = text_shingles[
            np.isin(text_shingles, source_shingles, kind="table")
        ], np.isin(source_shingles, text_shingles, kind="table")
        if (
            max(len(shared_shingles), (batch_pairs[:, 1] - batch_pairs[:, 0]).max())
            * len(source_starts)
            > _MAX_TABLE_CELLS
        ):
            continue
        rows = np.full(len(shingle_ids), len(shared_shingles))
        rows[shared_shingles] = np.arange(len(shared_shingles))
        flat_indices = (
            rows[source_shingles[is_shared]] * len(source_starts) + columns[is_shared]
        )
        first_positions, last_positions = (
            np.full((len(shared_shingles) + 1, len(source_starts)), sentinel)
            for sentinel in (_MAX_SENTINEL, -_MAX_SENTINEL)
        )
        np.minimum.at(first_positions.reshape(-1), flat_indices, positions[is_shared])
        np.maximum.at(last_positions.reshape(-1), flat_indices, positions[is_shared])
        for group in batch:
            (start, end), source_columns = pairs[group[0], :2], np.searchsorted(
                source_starts, pairs[group, 2]
            )
            tables = (
                table.take(rows[shingle_ids[start:end]], axis=0).take(
                    source_columns, axis=1
                )
                for table in (first_positions, last_positions)
            )
            is_candidate[group] = _may_match(
                *tables, is_cut[start : end + rules.shingle_words - 1], rules
            )
    return is_candidate
