from collections import Counter, defaultdict
from itertools import combinations, pairwise
from os.path import commonprefix
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import frames, passages, screening, shared_keys, sheets, verification
from hazecast.llm.alignment import PassageMatchConfig, find_matching_passages
from hazecast.llm.arrays import (
    WordSpans,
    mix64,
    lengths_to_offsets,
    compute_rolling_hashes,
)
from hazecast.llm.compact_windows import generate_compact_windows, find_wide_nodes
from hazecast.llm.passage_search import find_overlapping_intervals
from hazecast.llm.passages import cut_repeated_passages, find_duplicate_passages
from hazecast.llm.probes import select_probes, build_coverage_mask, build_shingle_links
from hazecast.llm.queries import texts_without_duplicate_passages
from hazecast.llm.runs import find_match_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows_by,
    make_documents_df,
    make_unique_text,
    words_of,
)

FIFTY = make_unique_text(50, "fifty")
HUNDRED = make_unique_text(100, "hundred")
COMMON = make_unique_text(60, "common")
HIDDEN = make_unique_text(52, "hidden")


def replace_words(text: str, positions: range) -> str:
    return " ".join(
        make_unique_text(1, positions) if i in positions else word
        for i, word in enumerate(text.split())
    )


def around(doc_id: int, passage: str) -> tuple[int, str]:
    return (
        doc_id,
        f"{make_unique_text(30, ('before', doc_id))}\n{passage}  {make_unique_text(30, ('after', doc_id))}",
    )


def shingles(words: list, width: int = 5) -> set[tuple]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def bigram_hashes(words: list[int]) -> np.ndarray:
    return compute_rolling_hashes(mix64(np.array(words, np.uint64)), 2)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def matches_by_source(
    target: np.ndarray,
    sources: list[np.ndarray],
    rules: PassageMatchConfig,
    cut_range: range = range(0),
):
    """Yield each source's matching passages in ``target``, with offsets relative to the start of each text."""
    bounds = lengths_to_offsets([len(text) for text in (target, *sources)])
    pairs = np.array(
        [(0, len(target), *source) for source in pairwise(bounds[1:])], int
    ).reshape(-1, 4)
    is_cut = np.isin(np.arange(bounds[-1] + rules.shingle_words), cut_range)
    matches = find_matching_passages(
        np.concatenate([target, *sources]), pairs, is_cut, rules
    )
    for i, offset in enumerate(bounds[1:-1]):
        yield [
            m._replace(
                source_start=m.source_start - offset, source_end=m.source_end - offset
            )
            for m in matches[i]
        ]


ROWS = [
    *EDGE_CASE_ROWS,
    around(1, FIFTY),
    around(2, FIFTY.replace(" ", "\n")),
    around(3, FIFTY.rpartition(" ")[0]),
    around(4, HUNDRED),
    around(5, replace_words(HUNDRED, range(33, 90, 33))),
    around(6, replace_words(HUNDRED, range(5, 100, 12))),
    (7, f" {FIFTY} own {HUNDRED}\n"),
    (8, f"{make_unique_text(60, 8)} {make_unique_text(60, 8)}"),
    (9, " ".join(EDGE_CASE_ROWS[-1][1].split()[140_000:140_060])),
    *[(doc_id, "again " * 30_000) for doc_id in (10, 11)],
    # Together, earlier documents cover this whole passage, but none contains 50 words of it.
    *[
        around(20 + start, " ".join(HIDDEN.split()[start : start + 49]))
        for start in range(4)
    ],
    *[around(doc_id, HIDDEN) for doc_id in (30, 31)],
    *[around(doc_id, COMMON) for doc_id in range(100, 500)],
    around(499, COMMON),
    around(600, make_unique_text(55, "no id")),
]


@pytest.fixture(scope="module")
def results(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = cut_repeated_passages(docs)
    assert deduped_df.columns == [*docs.columns, "n_cut_words", "passages"]
    return deduped_df.collect()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 999), max_size=25, unique=True), min_size=1, max_size=4
    ),
    st.integers(1, 6),
)
def test_wide_nodes_match_cartesian_tree(sequences, min_width):
    def reference_nodes(seq_idx, left, right):
        if right - left >= min_width:
            pivot = min(range(left, right), key=sequences[seq_idx].__getitem__)
            yield from [
                (seq_idx, left, pivot, right),
                *reference_nodes(seq_idx, left, pivot),
                *reference_nodes(seq_idx, pivot + 1, right),
            ]

    lengths = np.array([len(sequence) for sequence in sequences])
    hashes = np.array(
        [value << 32 for sequence in sequences for value in sequence], np.uint64
    )
    expected = [
        node
        for seq_idx, length in enumerate(lengths)
        for node in reference_nodes(seq_idx, 0, length)
    ]
    assert sorted(
        map(
            tuple,
            find_wide_nodes(hashes, lengths_to_offsets(lengths), lengths, min_width).T,
        )
    ) == sorted(expected)


def test_compact_windows_cover_each_subsequence_once_with_few_windows():
    words = WordSpans(
        pa.array([make_unique_text(5000, 0), make_unique_text(49, 1), "same " * 5000])
    )
    for *_, starts, widths in generate_compact_windows(
        compute_rolling_hashes(words.hashes(), 5), words.bounds, words.counts - 4, 46, 3
    ):
        covered = Counter(
            start + offset
            for start, width in zip(starts, widths)
            for offset in range(width)
        )
        assert covered == Counter(
            words.bounds[doc_idx] + start for doc_idx in (0, 2) for start in range(4951)
        )
        assert len(starts) < 500


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))), st.integers(1, 3))
def test_interval_join_finds_intervals_meeting_overlap_threshold(windows, min_overlaps):
    intervals = [range(start, start + width) for start, width in windows]
    expected = [
        any(
            sum(point in other for other in intervals) >= min_overlaps
            for point in interval
        )
        for interval in intervals
    ]
    assert (
        list(
            find_overlapping_intervals(
                np.array(
                    [(interval.start, interval.stop) for interval in intervals], int
                )
                .reshape(-1, 2)
                .T,
                min_overlaps,
            )
        )
        == expected
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=60)] * 2)
def test_verified_passages_meet_threshold_and_cover_all_exact_duplicates(
    target, source
):
    rules = PassageMatchConfig(min_words=6, shingle_words=2)
    [matches] = matches_by_source(bigram_hashes(target), [bigram_hashes(source)], rules)
    for start, end, source_start, source_end, similarity in matches:
        target_words = target[start:end]
        source_words = source[source_start:source_end]
        assert len(target_words) >= 6 and 0.8 <= similarity == jaccard(
            shingles(target_words, 2), shingles(source_words, 2)
        )
    for start in range(len(target)):
        if tuple(target[start : start + 6]) in shingles(source, 6):
            assert any(
                match.start <= start and start + 6 <= match.end for match in matches
            )


def reference_runs(target: list[int], source: list[int]) -> list[tuple[int, int, int]]:
    runs, target_pos, source_end = [], 0, 0
    while target_pos < len(target):
        positions, length = [
            pos for pos, value in enumerate(source) if value == target[target_pos]
        ], 1
        if positions:
            source_pos = next(
                (pos for pos in positions if pos >= source_end), positions[0]
            )
            length = len(commonprefix([target[target_pos:], source[source_pos:]]))
            runs.append((target_pos, source_pos, length))
            source_end = source_pos + length
        target_pos += length
    return runs


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=20), min_size=1, max_size=4),
    st.integers(1, 200),
)
def test_runs_match_reference_for_any_batch_size(texts, batch_size):
    ranges = list(pairwise(lengths_to_offsets(list(map(len, texts))).tolist()))
    values = sum(texts, [])
    pairs = [(*target, *source) for target in ranges for source in ranges]
    with patch("hazecast.llm.runs.BATCH_SHINGLES", batch_size):
        actual = [
            run[:4]
            for runs in find_match_runs(np.array(values, np.uint64), np.array(pairs))
            for run in zip(*runs)
        ]
    assert actual == [
        (pair_idx, start + target_pos, source_start + source_pos, length)
        for pair_idx, (start, end, source_start, source_end) in enumerate(pairs)
        for target_pos, source_pos, length in reference_runs(
            values[start:end], values[source_start:source_end]
        )
    ]


@settings(deadline=None)
@given(
    *[st.lists(st.integers(1, 3), max_size=60)] * 2,
    st.integers(0, 40),
    st.integers(0, 40),
)
def test_existing_cuts_skip_only_redundant_passages(target, source, cut_start, n_cut):
    rules = PassageMatchConfig(min_words=6, shingle_words=2)
    cut_range = range(cut_start, cut_start + n_cut)
    texts = bigram_hashes(target), [bigram_hashes(source)]
    unpruned, pruned = (
        [
            set(range(match.start, match.end)) - set(cut_range)
            for match in next(matches_by_source(*texts, rules, existing_cut))
        ]
        for existing_cut in (range(0), cut_range)
    )
    assert all(pruned) and set().union(*pruned) == set().union(*unpruned)


def test_removes_exactly_the_injected_duplicate_passages(results):
    expected = {
        2: 50,
        5: 100,
        7: 150,
        11: 30_000,
        31: 52,
        600: 55,
        2**63 - 1: 60,
        **dict.fromkeys(range(101, 500), 60),
    }
    actual = Counter((row.doc_id, row.n_cut_words) for row in results)
    assert actual == Counter((doc_id, expected.get(doc_id, 0)) for doc_id, _ in ROWS)


def test_preserves_text_outside_removed_passages(results):
    texts = {row.doc_id: row.text for row in results}
    assert (
        texts[2]
        == f"{make_unique_text(30, ('before', 2))}\n{make_unique_text(30, ('after', 2))}"
    )
    assert (texts[7], texts[11]) == (" own\n", " ")
    assert {(row.doc_id, row.text) for row in results if not row.passages} <= set(ROWS)


def test_passages_reference_earliest_source(results):
    actual = {
        row.doc_id: [tuple(passage) for passage in row.passages] for row in results
    }
    assert actual[5] == [(30, 130, 4, 30, 130, 86 / 106)]
    assert actual[7] == [(0, 50, 1, 30, 80, 1), (51, 151, 4, 30, 130, 1)]
    assert actual[2**63 - 1] == [(140_000, 140_060, 9, 0, 60, 1)]
    assert (actual[31], actual[600]) == (
        [(30, 82, 30, 30, 82, 1)],
        [(30, 85, None, 0, 55, 1)],
    )
    assert {tuple(actual[doc_id]) for doc_id in range(101, 500)} == {
        ((30, 90, 100, 30, 90, 1),)
    }


def test_result_is_independent_of_salting_and_partitioning(
    spark, results, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(sheets, "WORDS_PER_COPY", 5000)
    monkeypatch.setattr("hazecast.sources.scratch.BROADCAST_BYTES", -1)
    rerun_df = cut_repeated_passages(make_documents_df(spark, ROWS[::-1], partitions=5))
    assert count_rows_by(rerun_df, "doc_id", "text") == Counter(
        (row.doc_id, row.text) for row in results
    )


@pytest.mark.parametrize("n_variants", [1, 12])
def test_finds_near_duplicate_when_earlier_documents_share_its_minhashes(
    spark, n_variants
):
    rows, expected = [], {}
    for base_id in range(0, 1000, 100):
        passage = make_unique_text(100, ("behind", base_id))
        # Synthetic data: overlapping fragments in reverse order contain all the passage's shingles but are not similar to it.
        fragments = [
            " ".join(passage.split()[start : start + 30])
            for start in range(75, -1, -25)
        ]
        for doc_id in range(base_id, base_id + n_variants):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        f"{fragment} {make_unique_text(40, (doc_id, fragment))}"
                        for fragment in fragments * 3
                    ),
                )
            )
        rows += [
            around(base_id + 50, passage),
            around(base_id + 51, replace_words(passage, range(33, 90, 33))),
        ]
        expected[base_id + 51] = [(30, 130, base_id + 50, 30, 130, 86 / 106)]
    modified_rows = (
        cut_repeated_passages(make_documents_df(spark, rows))
        .filter("n_cut_words > 0")
        .collect()
    )
    assert {
        row.doc_id: list(map(tuple, row.passages)) for row in modified_rows
    } == expected


@settings(deadline=None)
@given(
    *[st.lists(st.integers(1, 3), min_size=2, max_size=60)] * 3,
    st.integers(0, 60),
    st.integers(0, 30),
)
def test_probes_cover_every_match_that_removes_additional_words(
    target, source, other, cut_start, n_cut
):
    rules = PassageMatchConfig(min_words=6, shingle_words=2)
    texts = [bigram_hashes(words) for words in (other, source, target)]
    first_positions = {
        shingle: pos
        for pos, shingle in reversed(list(enumerate(np.concatenate(texts))))
    }
    links = [
        build_shingle_links(
            np.arange(len(text)), np.array([first_positions[s] for s in text]), rules
        )
        for text in texts
    ]
    (other_keys, _), (source_keys, _), (keys, runs) = links
    is_shared = np.isin(keys, np.append(other_keys, source_keys))
    is_cut = build_coverage_mask(
        np.array([cut_start]), np.array([cut_start + n_cut]), len(target)
    )
    selected, spans = select_probes(
        runs[:, is_shared], keys[is_shared] % 11 + 2.0, is_cut, rules
    )
    matched_spans = spans[np.isin(keys[is_shared][selected], source_keys)]
    for match in next(matches_by_source(texts[2], [texts[1]], rules)):
        is_probed = any(
            start <= match.start and match.end - 1 <= end
            for start, end in matched_spans
        )
        assert is_probed or is_cut[match.start : match.end].all()


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 29), st.lists(st.integers(1, 3), max_size=1)),
        min_size=2,
        max_size=4,
    )
)
def test_near_duplicate_matches_cover_every_word_in_similar_ranges(edits):
    rules = PassageMatchConfig(min_words=14, shingle_words=2)
    target, *sources = [
        [(old, new) for old in range(30) for new in doc_edits.get(old, [0])]
        for doc_edits in edits
    ]
    hashes = [
        bigram_hashes([1 + old + 30 * new for old, new in words])
        for words in (target, *sources)
    ]
    for source, matches in zip(
        sources, matches_by_source(hashes[0], hashes[1:], rules)
    ):
        source_bigrams = list(pairwise(source))
        shared_positions = [
            (i, source_bigrams.index(bigram))
            for i, bigram in enumerate(pairwise(target))
            if bigram in source_bigrams
        ]
        ranges = [
            (slice(a, b + 2), slice(c, d + 2))
            for (a, c), (b, d) in combinations(shared_positions, 2)
            if b + 2 - a >= 14
        ]
        similar_passages = [
            target[a]
            for a, b in ranges
            if jaccard(shingles(target[a], 2), shingles(source[b], 2)) >= 0.8
        ]
        assert {
            word for match in matches for word in target[match.start : match.end]
        } == set().union(*similar_passages)


def test_adjacent_frequent_lines_are_probed_only_at_their_boundary():
    _, runs = build_shingle_links(
        np.arange(60), np.r_[0:30, 2300:2330], PassageMatchConfig()
    )
    crosses_boundary = (runs[0] < 30) & (runs[2] >= 30)
    counts = np.where(crosses_boundary, 2, 9999)
    selected, _ = select_probes(runs, counts, np.zeros(64, bool), PassageMatchConfig())
    assert list(selected) == list(np.flatnonzero(crosses_boundary))
    assert not select_probes(runs, counts, np.ones(64, bool), PassageMatchConfig())[
        0
    ].size
    assert not select_probes(
        runs[:, counts > 2],
        counts[counts > 2],
        np.zeros(64, bool),
        PassageMatchConfig(),
    )[0].size


def test_finds_duplicate_preceded_by_variant_in_same_source(spark):
    rows, expected = [], {}
    for source_id in range(0, 40, 2):
        passage = make_unique_text(50, ("twice", source_id))
        # Synthetic data: changing the first word makes the variant too short to match but usually keeps all six MinHashes.
        variant = replace_words(passage, range(1))
        rows += [
            (
                source_id,
                f"{variant} {make_unique_text(400, ('between', source_id))} {passage}",
            ),
            (source_id + 1, passage),
        ]
        expected[source_id + 1] = [(0, 50, source_id, 450, 500, 1)]
    modified_rows = (
        cut_repeated_passages(make_documents_df(spark, rows))
        .filter("n_cut_words > 0")
        .collect()
    )
    assert {
        row.doc_id: list(map(tuple, row.passages)) for row in modified_rows
    } == expected


def test_high_recall_and_no_false_positives_against_all_pairs_baseline(spark):
    rng, texts = Random(0), []
    # Synthetic data: each text copies a random earlier text in its cluster and replaces or inserts words, so many
    # barely meet the similarity threshold, and often not against the cluster's original.
    for cluster_id in range(30):
        variants = [
            make_unique_text(rng.randrange(52, 130), ("family", cluster_id)).split()
        ]
        for variant_idx in range(9):
            words = list(rng.choice(variants))
            for pos in rng.sample(range(len(words)), len(words) // 40):
                words[pos : pos + rng.randrange(2)] = [
                    make_unique_text(1, (cluster_id, variant_idx, pos))
                ] * rng.randrange(1, 3)
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rows = [around(doc_id, text) for doc_id, text in enumerate(texts)]
    expected = set()
    hashes = [
        compute_rolling_hashes(WordSpans(pa.array([text])).hashes(), 5)
        for _, text in rows
    ]
    for target_id, target in enumerate(hashes):
        for matches in matches_by_source(
            target, hashes[:target_id], PassageMatchConfig()
        ):
            expected |= {
                (target_id, pos)
                for match in matches
                for pos in range(match.start, match.end)
            }
    duplicates = find_duplicate_passages(make_documents_df(spark, rows)).collect()
    actual = {
        (row.doc_id, pos) for row in duplicates for pos in range(row.start, row.end)
    }
    assert actual <= expected and len(actual) >= 0.995 * len(expected) > 15_000


def test_handles_empty_input(spark):
    assert cut_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_leaves_no_shared_50_grams_and_removes_only_near_duplicates(
    spark, small_dir
):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    words_by_doc = dict(zip(table["doc_id"], map(words_of, table["text"])))
    doc_ids_by_shingle = defaultdict(set)
    rows = texts_without_duplicate_passages(spark, small_dir).collect()
    for row in rows:
        masked_words = list(words_by_doc[row.doc_id])
        for start, end, source_id, source_start, source_end, similarity in row.passages:
            target = words_by_doc[row.doc_id][start:end]
            source = words_by_doc[source_id][source_start:source_end]
            assert source_id < row.doc_id and len(target) >= 50
            assert 0.8 <= similarity == jaccard(shingles(target), shingles(source))
            masked_words[start:end] = [row.doc_id] * len(target)
        assert words_of(row.text) == [
            word for word in masked_words if word != row.doc_id
        ]
        for shingle in shingles(masked_words, 50):
            doc_ids_by_shingle[hash(shingle)].add(row.doc_id)
    assert len(rows) == len(words_by_doc) and any(row.passages for row in rows)
    assert max(map(len, doc_ids_by_shingle.values())) == 1


def test_bucket_count_scales_with_text_size_not_partition_count(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "fan_out", lambda _: 800)
    with sheets.stored_sheets(
        make_documents_df(spark, [(n, make_unique_text(96, n)) for n in range(30)]),
        spacing=4,
    ) as stored:
        assert (
            shared_keys.estimate_bucket_count(stored)
            == spark.sparkContext.defaultParallelism
        )
        for positions_per_bucket, expected in [(10, 300), (1, 800)]:
            monkeypatch.setattr(shared_keys, "PLACES_PER_BUCKET", positions_per_bucket)
            assert shared_keys.estimate_bucket_count(stored) == expected


def test_probe_join_uses_few_salts_and_matches_all_earlier_postings(spark, monkeypatch):
    salt_counts = []

    def salted_join_spy(rows, table, key, spread):
        salt_counts.append(
            rows.select(frames.deterministic_salt(rows, *spread)).distinct().count()
        )
        return frames.salted_join(rows, table, key, spread)

    monkeypatch.setattr(passages, "salted_join", salted_join_spy)
    probes_df = spark.range(600).selectExpr(
        "7L AS key", "id AS start", "id AS `limit`", "id AS n_earlier"
    )
    joined_df = passages._join_earlier_postings(
        probes_df, spark.range(40).selectExpr("7L AS key", "id AS source_anchor")
    )
    assert count_rows_by(joined_df, "start", "source_anchor") == Counter(
        (start, anchor) for start in range(600) for anchor in range(min(start, 40))
    )
    assert salt_counts in ([2], [3])


def screened(
    target: np.ndarray,
    sources: list[np.ndarray],
    rules: PassageMatchConfig,
    cut_range: range = range(0),
) -> list[bool]:
    bounds = lengths_to_offsets([len(text) for text in (target, *sources)])
    pairs = np.array([(0, len(target), *source) for source in pairwise(bounds[1:])])
    shingle_ids = np.unique(np.concatenate([target, *sources]), return_inverse=True)[1]
    with patch.object(screening, "_LEAST_SOURCES", 1):
        return screening.prefilter_pairs(
            shingle_ids, pairs, np.isin(np.arange(bounds[-1] + 5), cut_range), rules
        ).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 9), min_size=12, max_size=40),
    st.lists(
        st.dictionaries(st.integers(2, 39), st.lists(st.integers(1, 12), max_size=2)),
        min_size=2,
        max_size=5,
    ),
    st.integers(0, 30),
    st.integers(0, 30),
)
def test_prefilter_keeps_every_source_that_removes_additional_words(
    original, edits, cut_start, n_cut
):
    rules = PassageMatchConfig(min_words=8, shingle_words=2)
    cut_range = range(cut_start, cut_start + n_cut)
    target, *sources = [
        bigram_hashes(
            [new for i, old in enumerate(original) for new in doc_edits.get(i, [old])]
        )
        for doc_edits in edits
    ]
    for is_candidate, matches in zip(
        screened(target, sources, rules, cut_range),
        matches_by_source(target, sources, rules, cut_range),
    ):
        assert is_candidate or not matches


def test_prefilter_rejects_near_duplicates_just_below_threshold():
    target = replace_words(HUNDRED, range(12, 100, 24))
    texts = [
        target,
        *[replace_words(HUNDRED, range(i, i + 1)) for i in range(100)],
        replace_words(target, range(50, 51)),
    ]
    target_hashes, *source_hashes = [
        compute_rolling_hashes(WordSpans(pa.array([text])).hashes(), 5)
        for text in texts
    ]
    assert screened(target_hashes, source_hashes, PassageMatchConfig()) == [
        False
    ] * 100 + [True]


@pytest.mark.parametrize(
    ("tile_words", "most_rows"), [(passages.TILE_WORDS, 400), (8000, 1600)]
)
def test_join_tiles_yield_each_pair_once_without_materializing_pairs(
    spark, monkeypatch, tile_words, most_rows
):
    monkeypatch.setattr(passages, "TILE_WORDS", tile_words)
    monkeypatch.setattr(verification, "_MEETINGS_AT_ONCE", 1000)
    positions_df = spark.range(400).selectExpr(
        "id % 2 AS key", "id DIV 2 AS rank", "id DIV 2 * 1000 AS source_document"
    )
    postings_df = positions_df.selectExpr(
        "*", "source_document + 10 + key * (30 + rank % 3) AS source_anchor"
    )
    span_exprs = ("source_document", "source_document + 100", "source_document")
    probes_df = postings_df.selectExpr(
        "key", "source_anchor", *span_exprs, "0L", "rank"
    ).toDF(*passages.search.PROBE_COLUMNS)
    with passages._build_join_tiles(
        passages._group_probes_by_span(probes_df, PassageMatchConfig()),
        20_000,
        postings_df,
    ) as tiles_df:
        rows = tiles_df.toArrow()
    assert len(rows) <= most_rows

    candidate_counts = Counter()
    for group_id in rows["lot"].unique().to_pylist():
        group = rows.filter(rows["lot"].to_numpy() == group_id)
        for batch in verification._iter_candidates(
            group.filter(group["limit"].is_valid()),
            group.filter(group["limit"].is_null()),
        ):
            candidate_counts.update(map(tuple, batch.tolist()))
    anchor_shifts = {
        (1000 * later, 1000 * earlier): earlier % 3 - later % 3
        for earlier, later in combinations(range(200), 2)
    }
    assert candidate_counts == Counter(
        (
            start,
            start,
            start + 100,
            source,
            source + min(shift, 0) - 48,
            source + 100 + max(shift, 0) + 48,
        )
        for (start, source), shift in anchor_shifts.items()
    )
