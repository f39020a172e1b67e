"""Verify batches of candidate matches against the words of their source documents. Runs on the executors."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazecast.llm.alignment import PassageMatchConfig, find_matching_passages
from hazecast.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    find_run_starts,
    concat_aranges,
    compute_rolling_hashes,
)
from hazecast.llm.frames import DOC_KEY_COLUMNS
from hazecast.llm.passage_search import CANDIDATE_COLUMNS
from hazecast.llm.screening import prefilter_pairs

PASSAGE_COLUMNS = (
    *DOC_KEY_COLUMNS,
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "similarity",
)
MATCH_SCHEMA = pa.schema(
    [
        (name, pa.float64() if name == "similarity" else pa.int64())
        for name in (*PASSAGE_COLUMNS, "place")
    ]
)

_MEETINGS_AT_ONCE = 2**18


def _group_min(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group by ``keys`` and return each row's group id and the per-group minimum of each column."""
    encoded = pa.array(keys).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    minimums = [np.full(len(encoded.dictionary), 2**63 - 1) for _ in columns]
    for column_min, column in zip(minimums, columns):
        np.minimum.at(column_min, group_ids, column)
    return group_ids, minimums


class _ExcerptBuffer:
    """The excerpts of one batch, concatenated into contiguous arrays."""

    def __init__(self, table: pa.Table, rules: PassageMatchConfig):
        (words, _), (is_cut, self.bounds) = (
            get_binary_buffers(table[name].combine_chunks())
            for name in ("words", "is_cut")
        )
        self.table = table
        self.rules = rules
        self.is_cut = is_cut.view(bool)
        self.shingles = compute_rolling_hashes(
            words.view(np.uint32).astype(np.uint64), rules.shingle_words
        )
        self.anchors, self.firsts, self.places = (
            table[name].to_numpy() for name in ("anchor", "first", "place")
        )

    def _locate(
        self, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpt index and the shingle start and end offsets for each candidate's text and source."""
        anchors, *endpoints = (candidates[:, column::3] for column in range(3))
        anchor_order = np.argsort(self.anchors)
        excerpt_idx = anchor_order[np.searchsorted(self.anchors[anchor_order], anchors)]
        starts, ends = (
            np.clip(
                endpoint - self.places[excerpt_idx],
                0,
                np.diff(self.bounds)[excerpt_idx],
            )
            for endpoint in endpoints
        )
        ends = np.maximum(starts, ends - self.rules.shingle_words + 1)
        return (
            excerpt_idx,
            self.bounds[excerpt_idx] + starts,
            self.bounds[excerpt_idx] + ends,
        )

    @cached_property
    def _numbers(self) -> np.ndarray:
        return _group_min(self.shingles)[0].astype(np.intp)

    def screened(self, candidates: np.ndarray) -> np.ndarray:
        """Prefilter a ``CANDIDATE_COLUMNS`` matrix, dropping most rows that contain no matching passage."""
        excerpt_idx, starts, ends = self._locate(candidates)
        pairs = np.column_stack(
            [
                starts[:, 0],
                ends[:, 0],
                self.bounds[excerpt_idx[:, 1]],
                self.bounds[excerpt_idx[:, 1] + 1],
            ]
        )
        return candidates[
            prefilter_pairs(
                self._numbers,
                np.minimum(pairs, len(self.shingles)),
                self.is_cut,
                self.rules,
            )
        ]

    def passages(self, candidates: np.ndarray) -> pa.Table:
        """Return the matching passages for a ``CANDIDATE_COLUMNS`` matrix as a ``MATCH_SCHEMA`` table."""
        excerpt_idx, starts, ends = self._locate(candidates)
        matches = find_matching_passages(
            self.shingles,
            np.dstack([starts, ends]).reshape(-1, 4),
            self.is_cut,
            self.rules,
        )
        if not (
            rows := [
                (pair_idx, *match)
                for pair_idx, pair_matches in matches.items()
                for match in pair_matches
            ]
        ):
            return MATCH_SCHEMA.empty_table()
        pair_idx, start, end, source_start, source_end, similarity = map(
            np.array, zip(*rows)
        )
        (text_idx, source_idx), word_offsets = (
            excerpt_idx[pair_idx].T,
            self.firsts - self.bounds[:-1],
        )
        passage_columns = (
            *(self.table[name].take(text_idx) for name in DOC_KEY_COLUMNS),
            start + word_offsets[text_idx],
            end + word_offsets[text_idx],
        )
        source_columns = (
            self.table["doc_id"].take(source_idx),
            source_start + word_offsets[source_idx],
            source_end + word_offsets[source_idx],
        )
        return pa.table(
            [
                *passage_columns,
                *source_columns,
                similarity,
                start - self.bounds[text_idx] + self.places[text_idx],
            ],
            MATCH_SCHEMA,
        )


def passages_of_lot(
    candidates: pa.Table, excerpts: pa.Table, rules: PassageMatchConfig
) -> pa.Table:
    """Return the passages in a batch of candidates that remove at least one word not already cut.

    The ``place`` column holds the position of each passage's first word.
    """
    return _ExcerptBuffer(excerpts, rules).passages(
        np.column_stack([candidates[name].to_numpy() for name in CANDIDATE_COLUMNS])
    )


def _flatten_links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explode the ``links`` column into arrays of row index, ``key`` and ``place``."""
    links = rows["links"].combine_chunks()
    row_idx = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
    return row_idx, *(
        links.flatten().field(name).to_numpy() for name in ("key", "place")
    )


def _iter_candidates(spans: pa.Table, parts: pa.Table) -> Iterator[np.ndarray]:
    """Yield candidates in batches, one for each span and part of an earlier document that share a link key."""
    starts, ends, limits, slack = (
        spans[name].to_numpy() for name in ("start", "end", "limit", "slack")
    )
    (span_idx, span_keys, span_positions), (part_idx, part_keys, part_positions) = (
        _flatten_links(spans),
        _flatten_links(parts),
    )
    key_prefixes = (
        np.unique(np.append(span_keys, part_keys), return_inverse=True)[1] << 32
    )
    position_ranks = np.searchsorted(
        np.sort(part_positions), np.append(limits[span_idx], part_positions)
    )
    probe_keys, build_keys = np.split(key_prefixes | position_ranks, [len(span_keys)])
    order = np.argsort(build_keys)
    lows, highs = np.searchsorted(
        build_keys[order], [key_prefixes[: len(span_keys)], probe_keys]
    )
    counts = highs - lows
    anchors = parts["anchor"].to_numpy()[part_idx]

    batch_ids = (
        lengths_to_offsets(counts)[np.searchsorted(span_idx, span_idx)]
        // _MEETINGS_AT_ONCE
    )
    for batch_start, batch_end in pairwise(
        [*find_run_starts(batch_ids), len(span_idx)]
    ):
        probe_idx = np.repeat(
            np.arange(batch_start, batch_end), counts[batch_start:batch_end]
        )
        build_idx = order[
            lows[probe_idx] + concat_aranges(counts[batch_start:batch_end])
        ]
        pair_keys = span_idx[probe_idx] * len(parts) + part_idx[build_idx]
        shifts = part_positions[build_idx] - span_positions[probe_idx]
        _, (matched_spans, source_anchors, min_shift, neg_max_shift) = _group_min(
            pair_keys, span_idx[probe_idx], anchors[build_idx], shifts, -shifts
        )
        source_range = (
            starts[matched_spans] + min_shift - slack[matched_spans],
            ends[matched_spans] - neg_max_shift + slack[matched_spans],
        )
        yield np.column_stack(
            [
                starts[matched_spans],
                starts[matched_spans],
                ends[matched_spans],
                source_anchors,
                *source_range,
            ]
        )


def passages_of_tile(
    sides: pa.Table, excerpts: pa.Table, rules: PassageMatchConfig
) -> pa.Table:
    """Like ``passages_of_lot``, but generate the candidates by joining the spans and document parts of one tile."""
    spans = sides.filter(sides["limit"].is_valid())
    parts = sides.filter(sides["limit"].is_null())
    if not len(parts):
        return MATCH_SCHEMA.empty_table()
    buffer = _ExcerptBuffer(excerpts, rules)
    return pa.concat_tables(
        buffer.passages(buffer.screened(candidates))
        for candidates in _iter_candidates(spans, parts)
    )
