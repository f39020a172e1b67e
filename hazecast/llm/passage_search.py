"""Executor-side steps of the duplicate passage search. Each processes one block of documents (a ``Sheet``).

Offsets are relative to the block, while positions are global. A block's ``cuts`` are its removal ranges: the duplicate
passages found in it so far.
"""

import numpy as np

from hazecast.llm.alignment import PassageMatchConfig
from hazecast.llm.arrays import lengths_to_offsets, compute_rolling_hashes
from hazecast.llm.compact_windows import generate_compact_windows
from hazecast.llm.probes import (
    select_probes,
    build_coverage_mask,
    build_shingle_links,
    find_unresolved_spans,
    find_span_indices,
)
from hazecast.llm.shared_keys import KeyOccurrences, build_structured_array
from hazecast.llm.sheets import OFFSET_BITS, Sheet

# Two position ranges that may contain the same passage, each with an anchor position that identifies its document.
CANDIDATE_COLUMNS = (
    "anchor",
    "start",
    "end",
    "source_anchor",
    "source_start",
    "source_end",
)
# A shingle link at ``anchor`` whose postings before ``limit`` are compared with the words from ``start`` to ``end``.
# ``family`` is the bucketed position of its first occurrence; ``n_earlier`` counts its occurrences before ``anchor``.
PROBE_COLUMNS = ("key", "anchor", "start", "end", "limit", "family", "n_earlier")
# An occurrence of a probed link: its position, its document's start position and the number of earlier occurrences.
POSTING_COLUMNS = ("key", "source_anchor", "source_document", "rank")

_FAMILY_WORDS = 1_024

POSITION_DTYPE = np.dtype([("at", "u4")])
# The two shingle runs of a link, with bounds relative to the start of the first run.
LINK_DTYPE = np.dtype(
    [("at", "u4"), ("end", "u2"), ("next_start", "u2"), ("next_end", "u2")]
)
# A window's subsequences start at ``width`` consecutive offsets, beginning ``lead`` before its min-hash.
WINDOW_DTYPE = np.dtype([("at", "u4"), ("lead", "u2"), ("width", "u2")])


def _read_array(row: dict, name: str, dtype: np.dtype | type = np.int64) -> np.ndarray:
    return np.frombuffer(row[name], dtype)


def _hash_shingles(row: dict, rules: PassageMatchConfig) -> np.ndarray:
    return compute_rolling_hashes(
        _read_array(row, "words", np.uint32).astype(np.uint64), rules.shingle_words
    )


def _windows_to_intervals(windows: np.ndarray) -> np.ndarray:
    starts = windows["at"].astype(np.int64) - windows["lead"]
    return np.stack([starts, starts + windows["width"]])


def _occurs_in_earlier_document(
    sheet: Sheet, offsets: np.ndarray, earliest: np.ndarray
) -> np.ndarray:
    """Return whether the key at each offset occurs in an earlier document."""
    return earliest < sheet.origin + sheet.around(offsets)[0]


def _is_within_removed_range(
    starts: np.ndarray, ends: np.ndarray, removal_ranges: np.ndarray
) -> np.ndarray:
    """Return whether each range is contained in a single removal range. ``removal_ranges`` must be sorted."""
    return (
        np.append(0, np.maximum.accumulate(removal_ranges[1]))[
            np.searchsorted(removal_ranges[0], starts, "right")
        ]
        >= ends
    )


def find_overlapping_intervals(intervals: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the intervals containing a point where at least ``min_count`` overlap (the interval join)."""
    starts, ends = np.sort(intervals)
    overlap_points = starts[
        np.arange(1, len(starts) + 1) - np.searchsorted(ends, starts, "right")
        >= min_count
    ]
    return np.searchsorted(overlap_points, intervals[1]) > np.searchsorted(
        overlap_points, intervals[0]
    )


def min_hashes(rules: PassageMatchConfig, sheet: Sheet, row: dict) -> KeyOccurrences:
    shingles = _hash_shingles(row, rules)
    lengths = sheet.bounds[1] - sheet.bounds[0] - rules.shingle_words + 1
    bounds = np.append(sheet.bounds[0], len(row["words"]) // 4)
    keys, *fields = np.hstack(
        [
            *generate_compact_windows(
                shingles, bounds, lengths, rules.min_shingles, rules.n_hashes
            )
        ]
    )
    order = np.argsort(fields[0])
    pivots, starts, widths = (values[order] for values in fields)
    return KeyOccurrences(
        keys[order],
        build_structured_array(WINDOW_DTYPE, pivots, pivots - starts, widths),
    )


def agreeing_windows(
    rules: PassageMatchConfig, sheet: Sheet, shared: np.ndarray
) -> dict:
    """Keep the shared windows that belong to an overlap of at least ``rules.min_agreeing`` windows."""
    shared = shared.compress(
        find_overlapping_intervals(
            _windows_to_intervals(shared["detail"]), rules.min_agreeing
        )
    )
    return sheet.row(windows=shared["detail"], earliest=shared["earliest"])


def first_candidates(rules: PassageMatchConfig, sheet: Sheet, row: dict) -> dict:
    """Return candidate ranges in which enough windows point to the same region of an earlier document."""
    windows = _read_array(row, "windows", WINDOW_DTYPE)
    earliest = _read_array(row, "earliest")
    order = np.flatnonzero(_occurs_in_earlier_document(sheet, windows["at"], earliest))
    doc_indices = sheet.owners(windows["at"])
    order = order[np.lexsort((earliest[order], doc_indices[order]))]
    windows, sources, doc_indices, margin = (
        windows[order],
        earliest[order],
        doc_indices[order],
        2 * rules.min_words,
    )

    # Group each document's windows by source proximity, and shift the groups far apart so that they cannot overlap.
    group_shifts = (
        np.cumsum(
            (np.diff(doc_indices, prepend=-1) > 0)
            | (np.diff(sources, prepend=0) > margin)
        )
        << OFFSET_BITS + 1
    )
    intervals = group_shifts + _windows_to_intervals(windows)
    order = np.flatnonzero(find_overlapping_intervals(intervals, rules.min_agreeing))
    order = order[np.argsort(intervals[0, order])]
    (starts, ends), sources, group_shifts = (
        intervals[:, order],
        sources[order],
        group_shifts[order],
    )

    first_indices = np.flatnonzero(
        starts - np.append(0, np.maximum.accumulate(ends))[:-1] > rules.min_shingles
    )
    starts, ends = sheet.origin + np.stack(
        [
            (starts - group_shifts)[first_indices],
            np.maximum.reduceat(ends - group_shifts, first_indices),
        ]
    )
    source_min, source_max = (
        ufunc.reduceat(sources, first_indices) for ufunc in (np.minimum, np.maximum)
    )
    target = (starts, starts - rules.min_words, ends + margin)
    source = (source_min, source_min - margin, source_max + margin)
    return dict(zip(CANDIDATE_COLUMNS, (*target, *source)))


def _get_context_ranges(
    rules: PassageMatchConfig, sheet: Sheet, offsets: np.ndarray
) -> np.ndarray:
    """Return start and end rows spanning all subsequences that contain each offset, padded by the maximum gap."""
    radius = rules.min_shingles + rules.max_gap
    return np.clip(
        offsets + np.array([[-radius], [radius + rules.shingle_words]]),
        *sheet.around(offsets),
    )


def open_windows(rules: PassageMatchConfig, sheet: Sheet, row: dict) -> KeyOccurrences:
    """Return the windows' min-hash occurrences, flagging those of unresolved windows for lookup.

    A window is unresolved if its min-hash occurs in an earlier document, no known passage covers it, and it overlaps
    enough other such windows. Windows whose context is an exact duplicate are dropped, as their source represents them.
    """
    windows = _read_array(row, "windows", WINDOW_DTYPE)
    earliest = _read_array(row, "earliest")
    removal_ranges = sheet.cuts(row)
    offsets = windows["at"]
    intervals = _windows_to_intervals(windows)
    is_covered = _is_within_removed_range(
        intervals[0], intervals[1] + rules.min_words - 1, removal_ranges
    )
    is_unresolved = _occurs_in_earlier_document(sheet, offsets, earliest) & ~is_covered
    is_unresolved[is_unresolved] = find_overlapping_intervals(
        intervals[:, is_unresolved], rules.min_agreeing
    )
    keep = ~_is_within_removed_range(
        *_get_context_ranges(rules, sheet, offsets),
        removal_ranges[:, removal_ranges[2] > 0],
    )
    return KeyOccurrences(
        earliest[keep],
        build_structured_array(POSITION_DTYPE, offsets[keep]),
        is_unresolved[keep],
    )


def surrounding_shingles(
    rules: PassageMatchConfig, sheet: Sheet, row: dict
) -> KeyOccurrences:
    starts, ends = _get_context_ranges(
        rules, sheet, _read_array(row, "offsets", np.uint32)
    )
    offsets = np.flatnonzero(
        build_coverage_mask(starts, ends - rules.shingle_words + 1, sheet.length)
    )
    return KeyOccurrences(
        _hash_shingles(row, rules)[offsets],
        build_structured_array(POSITION_DTYPE, offsets),
    )


def dense_shingles(rules: PassageMatchConfig, sheet: Sheet, shared: np.ndarray) -> dict:
    """Keep the shared shingles that are close enough together to be part of a passage or its source."""
    offsets = shared["detail"]["at"].astype(np.int64)
    min_source_length = int(rules.min_similarity * rules.min_shingles)
    spans = find_unresolved_spans(
        offsets,
        np.zeros(len(offsets), bool),
        np.zeros(sheet.length, bool),
        min_source_length,
        rules,
    )
    dense = np.stack([offsets, shared["earliest"]])[
        :, find_span_indices(spans, offsets) >= 0
    ]
    # Delta-encode: both values usually increase by one, so the differences compress well.
    return sheet.row(steps=np.diff(dense, prepend=0))


def links(rules: PassageMatchConfig, sheet: Sheet, row: dict) -> KeyOccurrences:
    keys, (starts, *other_bounds) = build_shingle_links(
        *_read_array(row, "steps").reshape(2, -1).cumsum(axis=1), rules
    )
    return KeyOccurrences(
        keys, build_structured_array(LINK_DTYPE, starts, *(other_bounds - starts))
    )


def shared_links(sheet: Sheet, shared: np.ndarray) -> dict:
    return sheet.row(
        keys=shared["key"],
        links=shared["detail"],
        ranks=shared["rank"],
        earliest=shared["earliest"],
    )


def with_probes(rules: PassageMatchConfig, sheet: Sheet, row: dict) -> dict:
    """Return the shared links and ``probes``: enough rare links that any source removing more words contains one."""
    keys = _read_array(row, "keys")
    link_records = _read_array(row, "links", LINK_DTYPE)
    earliest = _read_array(row, "earliest")
    seen_indices = np.flatnonzero(
        _occurs_in_earlier_document(sheet, link_records["at"], earliest)
    )
    ranks = _read_array(row, "ranks")
    starts = link_records["at"][seen_indices].astype(np.int64)
    runs = np.stack(
        [
            starts,
            *[
                starts + link_records[name][seen_indices]
                for name in LINK_DTYPE.names[1:]
            ],
        ]
    )
    selected, spans = select_probes(runs, ranks[seen_indices], sheet.is_cut(row), rules)
    anchors = starts[selected]
    word_ranges = spans.T + [[0], [rules.shingle_words - 1]]
    selected = seen_indices[selected]
    positions = sheet.origin + np.stack(
        [anchors, *word_ranges, sheet.around(anchors)[0]]
    )
    probes = np.vstack(
        [
            keys[selected],
            positions,
            earliest[selected] // _FAMILY_WORDS,
            ranks[selected],
        ]
    )
    return sheet.row(keys=keys, offsets=link_records["at"], probes=probes)


def probed_links(sheet: Sheet, row: dict) -> KeyOccurrences:
    """Return the shared link occurrences, flagging the probe keys for lookup."""
    keys = _read_array(row, "keys")
    probes = _read_array(row, "probes").reshape(len(PROBE_COLUMNS), -1)
    return KeyOccurrences(
        keys, _read_array(row, "offsets", POSITION_DTYPE), np.isin(keys, probes[0])
    )


def holders(sheet: Sheet, shared: np.ndarray) -> dict:
    offsets = shared["detail"]["at"].astype(np.int64)
    positions = sheet.origin + np.stack([offsets, sheet.around(offsets)[0]])
    return dict(
        zip(
            POSTING_COLUMNS,
            [shared["key"].astype(np.int64), *positions, shared["rank"].copy()],
        )
    )


def open_probes(sheet: Sheet, row: dict) -> dict:
    """Return the probes whose span still has at least one word not marked for removal."""
    probes = _read_array(row, "probes").reshape(len(PROBE_COLUMNS), -1)
    n_kept_before = lengths_to_offsets(~sheet.is_cut(row))[probes[2:4] - sheet.origin]
    return dict(zip(PROBE_COLUMNS, probes[:, n_kept_before[1] > n_kept_before[0]]))
