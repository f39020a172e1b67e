"""Select a few rare probe keys that retrieve every source that could remove more words from a text. Runs on executors.

Single shingles make poor keys: where two common lines happen to be adjacent, every text containing one of them would
be a candidate. The keys are therefore *links*. A shared shingle's *class* is the small block of positions in which it
first occurs, and a link is a pair of classes that occur close together in a text. A passage can cross from one run of
a class to another only through a link that its source also contains, and links between coincidentally adjacent lines
are rare.
"""

import numpy as np

from hazecast.llm.alignment import PassageMatchConfig
from hazecast.llm.arrays import GOLDEN_GAMMA, mix64, concat_aranges


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge intervals sorted by start into disjoint intervals, one per row."""
    group_starts = np.flatnonzero(
        starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    )
    return np.column_stack(
        [starts[group_starts], np.maximum.reduceat(ends, group_starts)]
    )


def build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true at positions covered by any interval."""
    order = np.argsort(starts, kind="stable")
    run_lengths = np.diff(
        np.minimum(_merge_intervals(starts[order], ends[order]).ravel(), length),
        prepend=0,
        append=length,
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def _find_max_span_ends(
    shared_positions: np.ndarray, is_break: np.ndarray, rules: PassageMatchConfig
) -> np.ndarray:
    """For each shared shingle, return the end of the longest span starting there that meets the similarity threshold."""
    # A span between two shared shingles meets the threshold if the cumulative score does not decrease over it. The
    # penalty for a break or a long gap exceeds any possible gain.
    (numerator, denominator), deltas = rules.similarity_ratio, np.diff(
        shared_positions, prepend=0
    )
    is_break = is_break | (deltas > rules.max_gap + 1)
    scores = np.where(
        is_break,
        -denominator * (len(shared_positions) + 1),
        denominator - numerator * deltas,
    ).cumsum()
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1] + denominator - numerator
    return shared_positions[np.searchsorted(-suffix_max, -scores, "right") - 1] + 1


def _find_next_retained(positions: np.ndarray, is_removed: np.ndarray) -> np.ndarray:
    removed_ends = np.append(
        np.flatnonzero(is_removed[:-1] & ~is_removed[1:]) + 1, len(is_removed)
    )
    return np.where(
        is_removed[positions],
        removed_ends[np.searchsorted(removed_ends, positions, "right")],
        positions,
    )


def find_unresolved_spans(
    shared_positions: np.ndarray,
    is_break: np.ndarray,
    is_removed: np.ndarray,
    min_shingles: int,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Return disjoint shingle spans, one per row, that cover every passage that could still remove another word.

    Args:
        shared_positions: The sorted positions of the shingles that a source may contain. A source containing all of
            them is an upper bound on how well any single source can match.
        is_break: Per shared shingle, true if no passage can extend to it from an earlier one.
        is_removed: Per word, whether it has already been removed.
        min_shingles: The minimum passage length in shingles.
    """
    ends = _find_max_span_ends(shared_positions, is_break, rules)
    can_remove_more = (ends - shared_positions >= min_shingles) & (
        _find_next_retained(shared_positions, is_removed)
        < ends + rules.shingle_words - 1
    )
    return _merge_intervals(shared_positions[can_remove_more], ends[can_remove_more])


def find_span_indices(spans: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the span containing each position, or -1 if none does. Spans must be sorted and disjoint."""
    edge_indices = np.searchsorted(spans.ravel(), positions, "right")
    return np.where(edge_indices % 2 == 1, edge_indices // 2, -1)


def build_shingle_links(
    positions: np.ndarray, first_occurrences: np.ndarray, rules: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build the links between shingles at sorted ``positions``, given the first occurrence of each shingle.

    Each run also links to itself.

    Returns:
        The link keys, and an array with four rows: the start and end of the first run, then those of the second.
    """
    block_size = rules.max_gap
    classes = first_occurrences // block_size
    run_offsets = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | (np.diff(classes, prepend=0) != 0)
    )
    run_offsets = np.flatnonzero(
        concat_aranges(np.diff(run_offsets, append=len(positions))) % block_size == 0
    )
    starts = positions[run_offsets]
    classes = classes[run_offsets].astype(np.uint64)
    ends = starts + np.diff(run_offsets, append=len(positions))

    n_neighbors = np.searchsorted(starts, ends + rules.max_gap, "right") - np.arange(
        len(starts)
    )
    left = np.repeat(np.arange(len(starts)), n_neighbors)
    right = left + concat_aranges(n_neighbors)
    return mix64(classes[left]) * GOLDEN_GAMMA + classes[right], np.stack(
        [starts[left], ends[left], starts[right], ends[right]]
    )


def select_probes(
    links: np.ndarray,
    counts: np.ndarray,
    is_removed: np.ndarray,
    rules: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Select probes from the ``links`` shared with earlier texts, so that a source with none can remove no more words.

    Unresolved spans are split greedily where the sum of ``counts`` over the crossing links is lowest, until none remain.

    Returns:
        The indices of the links that cross a break, and for each the shingle span that a source containing it may match.
    """
    crossing_indices = np.flatnonzero(links[1] <= links[2])
    starts, ends, next_starts, _ = links = links[:, crossing_indices]
    shared_positions = np.flatnonzero(
        build_coverage_mask(links[::2].ravel(), links[1::2].ravel(), len(is_removed))
    )
    gap_bounds = np.searchsorted(shared_positions, [ends, next_starts + 1])
    start_counts, end_counts = (
        np.bincount(bound, counts[crossing_indices], len(shared_positions) + 1)
        for bound in gap_bounds
    )
    costs = np.where(
        np.isin(shared_positions, [starts, next_starts]),
        np.cumsum(start_counts - end_counts)[:-1],
        np.inf,
    )

    is_break = costs == 0
    active = np.arange(len(shared_positions))
    max_breaks = 1
    spans = unresolved = find_unresolved_spans(
        shared_positions, is_break, is_removed, rules.min_shingles, rules
    )
    while len(unresolved):
        active = active[find_span_indices(unresolved, shared_positions[active]) >= 0]
        span_indices = find_span_indices(unresolved, shared_positions[active])
        is_candidate = np.isfinite(costs[active]) & (
            shared_positions[active] > unresolved[span_indices, 0]
        )
        candidates = active[is_candidate]
        span_indices = span_indices[is_candidate]
        candidates = candidates[np.lexsort((costs[candidates], span_indices))]
        group_starts = np.searchsorted(span_indices, span_indices)
        is_selected = (costs[candidates] <= 2 * costs[candidates[group_starts]]) & (
            np.arange(len(candidates)) < group_starts + max_breaks
        )
        is_break[candidates[is_selected]], max_breaks = True, min(
            2 * max_breaks, len(shared_positions)
        )
        unresolved = find_unresolved_spans(
            shared_positions[active],
            is_break[active],
            is_removed,
            rules.min_shingles,
            rules,
        )

    breaks = shared_positions[is_break]
    span_indices = find_span_indices(spans, next_starts)
    is_probe = np.searchsorted(breaks, next_starts, "right") > np.searchsorted(
        breaks, ends
    )
    is_probe &= (span_indices >= 0) & (
        span_indices == find_span_indices(spans, ends - 1)
    )
    return crossing_indices[is_probe], spans[span_indices[is_probe]]
