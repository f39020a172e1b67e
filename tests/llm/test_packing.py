import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import bpe
from hazecast.llm.pack_plan import (
    enumerate_size_combinations,
    build_packing_plan,
    solve_repeat_counts,
)
from hazecast.llm.packing import (
    build_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from hazecast.llm.queries import TOKENIZER_FILE, packed_chunks
from hazecast.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="module")
def closed_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def n_sequences(runs) -> int:
    return max(
        (run.first_sequence + run.n_pieces // run.per_sequence for run in runs),
        default=0,
    )


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_enumerates_all_combinations_that_fill_context_window(depth):
    expected = [
        sizes[::-1]
        for sizes in combinations_with_replacement(range(12), depth)
        if sum(sizes) == 11
    ]
    assert sorted(map(tuple, enumerate_size_combinations(11, depth))) == sorted(
        expected
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=24))
def test_repeat_counts_satisfy_least_squares_optimality_conditions(counts):
    histogram = np.array([0, *counts])
    combos = enumerate_size_combinations(len(counts), 3)
    matrix = (combos[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    repeats = solve_repeat_counts(combos, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-2).all()
        and (abs(neg_gradient[repeats > 0]) < 1e-2).all()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_plan_assigns_each_chunk_once_without_overflow(counts, depth, n_sizes):
    chunk_counts = Counter()
    sequence_lengths = Counter()
    for run in build_packing_plan(np.array([0, *counts]), depth, n_sizes):
        for i in range(run.n_pieces):
            chunk_counts[run.length, run.first_rank + i] += 1
            sequence_lengths[run.first_sequence + i // run.per_sequence] += run.length
    assert chunk_counts == Counter(
        (length, rank)
        for length, count in enumerate(counts, 1)
        for rank in range(count)
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= len(counts)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_plan_is_within_one_sequence_of_optimal(lengths):
    packings = {()}
    for length in lengths:
        candidates = (
            (*packing[:i], sum(packing[i : i + 1]) + length, *packing[i + 1 :])
            for packing in packings
            for i in range(9)
        )
        packings = {
            tuple(sorted(packing)) for packing in candidates if max(packing) <= 20
        }
    assert n_sequences(
        build_packing_plan(np.bincount(lengths, minlength=21), 3, 20)
    ) - min(map(len, packings)) in (0, 1)


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([8] * 600 + [6] * 1200, minlength=21)
    assert n_sequences(build_packing_plan(histogram, 3, 20)) == 600
    assert n_sequences(build_packing_plan(histogram, 1, 20)) == 700


def test_plan_for_100_billion_chunks_has_few_runs_and_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1.1, 10**6).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 10**5
    runs = build_packing_plan(histogram, 3, 256)
    assert len(runs) < 30_000
    assert histogram @ np.arange(2049) > 0.995 * 2048 * n_sequences(runs)


def test_sequences_preserve_all_token_ids_of_edge_case_rows(
    spark, vocabulary, closed_ids
):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 63), (2, "a " * 64)]
    chunks_df = split_into_chunks(
        bpe.encode(make_documents_df(spark, rows), vocabulary), 64, end_id=1
    )
    assigned_df = assign_chunks_to_sequences(
        chunks_df.selectExpr("*", "'stale' AS offset", "'extra' AS rank"), 64
    )
    actual_chunks = Counter()
    for sequence in build_sequences(assigned_df, 64, pad_id=7).collect():
        ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == end
            end += chunk.length
            actual_chunks[
                chunk.doc_id, chunk.start, tuple(ids[chunk.offset : end])
            ] += 1
        assert ids[end:] == [7] * (64 - end)
    encoded_docs = [(doc_id, closed_ids(text)) for doc_id, text in rows]
    assert actual_chunks == Counter(
        (doc_id, start, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    )


def test_handles_empty_table_and_rejects_invalid_chunk_lengths(spark, vocabulary):
    assert (
        assign_chunks_to_sequences(
            split_into_chunks(
                bpe.encode(make_documents_df(spark, []), vocabulary), 8, 1
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            spark.createDataFrame([(8,), (9,), (None,)], "length int"), 8
        )


def test_query_packs_every_token_with_little_padding(spark, small_dir, closed_ids):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    token_ids_by_doc = {
        doc_id: np.array(closed_ids(text), "<u4")
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    chunks = (
        packed_chunks(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    for chunk in chunks.itertuples():
        assert chunk.doc_tokens == len(token_ids_by_doc[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert dict(chunks.groupby("doc_id").length.sum()) == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        chunks.offset + chunks.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    assert chunks.length.sum() > 0.99 * 2048 * (chunks.sequence_id.max() + 1)
