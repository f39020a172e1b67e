import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import bloom
from hazecast.llm.arrays import (
    WordSpans,
    mix64,
    split_batches_by_bytes,
    compute_rolling_hashes,
)
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(st.lists(st.text("ab é\x00\n\t\xa0", max_size=30), max_size=6))
def test_word_spans_respect_text_boundaries_and_hash_without_collisions(texts):
    words = WordSpans(pa.array(["cut off", *texts, "too"], pa.string())[1:-1])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        word.decode() for word in words.substrings(words.starts, words.ends).to_pylist()
    ] == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    assert hashes == WordSpans(pa.array(expected, pa.string())).hashes().tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 11))
def test_rolling_hashes_match_only_for_equal_windows(values, window_size):
    hashes = compute_rolling_hashes(
        mix64(np.array(values, np.uint64)), window_size
    ).tolist()
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_split_batches_preserves_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["ab", "", "cd", "longer", "e"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_bytes([batch], "text", 4)
    ]
    assert chunks == [["ab", "", "cd"], ["longer"], ["e"]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.split(mix64(np.arange(1, 100_001, dtype=np.uint64)), 2)
    bloom_filter = bloom.build_bloom_filter(members, bits_per_entry=12)
    assert bloom.might_contain(bloom_filter, members, 0, len(bloom_filter)).all()
    assert (
        bloom.might_contain(bloom_filter, non_members, 0, len(bloom_filter)).mean()
        < 0.015
    )
