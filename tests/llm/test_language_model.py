import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm.arrays import mix64
from hazecast.llm.count_filter import FilterPart, NgramModelConfig, build_segment
from hazecast.llm.language_model import fit_language_model
from hazecast.llm.queries import language_model_scores
from hazecast.llm.text_scores import score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_repetitive_text,
    count_rows_by,
    make_documents_df,
    lower_ascii,
    make_unique_text,
    words_of,
)

END_TOKEN = ""


def reference_tokenize(text: str | None) -> list[str]:
    return [*words_of(lower_ascii(text)), END_TOKEN]


def reference_baseline(counts: Counter, total: int, text: str | None) -> tuple:
    tokens = reference_tokenize(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, score


class ReferenceModel:
    """Reference n-gram language model backed by in-memory count dictionaries."""

    def __init__(self, texts: list[str | None], settings: NgramModelConfig):
        self.settings = settings
        self.counts = Counter()
        self.claimed = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.ngrams(text)
                for start in range(len(ngram))
            )
        for ngram in self.counts:
            self.claimed[ngram[:-1]] += self.claim(ngram)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.floor((word,)) + 1 for word in self.words) + 1

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *reference_tokenize(text))
        return [
            tokens[max(end - self.settings.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def floor(self, ngram: tuple) -> int:
        return max(
            floor for floor in self.settings.floors[:30] if floor <= self.counts[ngram]
        )

    def claim(self, ngram: tuple) -> float:
        return (
            self.floor(ngram) - self.settings.discount
            if self.counts[ngram] >= self.settings.min_count
            else 0
        )

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.floor(ngram) + 1) / self.total
        max_context_count = max(
            min(
                floor
                for floor in self.settings.floors[:30]
                if floor > self.counts[ngram[:-1]]
            )
            - 1,
            1,
        )
        allocated_mass = (
            math.ceil(63 * (self.claimed[ngram[:-1]] / max_context_count)) / 64
        )
        return self.claim(ngram) / max_context_count * 63 / 64 + (
            1 - allocated_mass
        ) * self.chance(ngram[1:])

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.ngrams(text))


def test_counts_are_never_underestimated_and_rarely_overestimated():
    settings = NgramModelConfig()
    keys = mix64(np.arange(1, 40_001, dtype=np.uint64))
    counts = np.append(
        np.random.default_rng(0).zipf(1.5, 20_000), np.zeros(20_000, int)
    )
    segment = build_segment(keys, counts, np.zeros(len(keys)), settings)
    levels = FilterPart.of(1, range(1), [(0, segment.tobytes())]).read(keys, settings)[
        :, 0
    ]
    errors = levels - settings.level(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )
    assert (counts <= settings.growth * settings.floors[settings.level(counts)]).all()


@pytest.mark.parametrize(("order", "min_count"), [(2, 2), (3, 1)])
def test_large_filter_matches_reference_and_probabilities_are_valid(
    spark, order, min_count
):
    settings = NgramModelConfig(order, min_count, bits_per_entry=4096)
    train_texts = [
        None,
        "",
        "a",
        "a",
        *[make_repetitive_text(seed, seed) for seed in range(40)],
    ]
    eval_texts = [
        *train_texts[:12],
        "unseen words a b",
        *[make_repetitive_text(30, seed) for seed in range(100, 110)],
    ]
    reference = ReferenceModel(train_texts, settings)
    model = fit_language_model(
        make_documents_df(spark, enumerate(train_texts)), settings
    )
    rows = (
        score_texts(make_documents_df(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in eval_texts]
    )
    for context in {ngram[:-1] for ngram in reference.counts}:
        assert (
            0.96
            < sum(
                reference.chance((*context, word))
                for word in [*reference.words, "unseen"]
            )
            < 1 + 1e-9
        )


def test_edge_case_scores_are_independent_of_broadcast_limits(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(seed, make_repetitive_text(50, seed)) for seed in range(20)],
    ]
    docs_df = make_documents_df(spark, rows)
    counts = Counter(
        token for _, text in rows[4:] for token in reference_tokenize(text)
    )
    model = fit_language_model(make_documents_df(spark, rows[4:]))
    broadcast_rows = score_texts(docs_df, model).orderBy("doc_id", "score").collect()
    shuffle_rows = (
        score_texts(docs_df, model, filter_bytes=0, max_words=5)
        .orderBy("doc_id", "score")
        .collect()
    )
    assert [row.doc_id for row in shuffle_rows] == [
        row.doc_id for row in broadcast_rows
    ]
    assert np.array([row[1:] for row in shuffle_rows]) == pytest.approx(
        np.array([row[1:] for row in broadcast_rows])
    )
    assert Counter(row.doc_id for row in broadcast_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(
        reference_baseline(counts, counts.total(), text) for _, text in rows
    )
    assert np.array(sorted(row[1:5] for row in broadcast_rows)) == pytest.approx(
        np.array(expected)
    )


def test_word_order_affects_model_score_but_not_baseline(spark):
    sentences = [
        "the cat sat on the mat",
        "a dog ran in the park",
        "the dog sat in a box",
    ]
    model = fit_language_model(
        make_documents_df(spark, enumerate(Random(0).choices(sentences, k=60)))
    )
    eval_df = make_documents_df(
        spark, enumerate(["the cat sat in the park", "park the in sat cat the"])
    )
    fluent_row, reversed_row = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert fluent_row.score > fluent_row.base_score > reversed_row.score


def test_singleton_bigrams_are_counted_by_default(spark):
    words = make_unique_text(40, "seen once").split()
    model = fit_language_model(make_documents_df(spark, [(0, " ".join(words))]))
    eval_df = make_documents_df(
        spark, enumerate([" ".join(words), " ".join(reversed(words))])
    )
    seen, unseen = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert seen.score - unseen.score > len(words) / 2


def test_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert count_rows_by(
        score_texts(make_documents_df(spark, [(1, "a b")]), model), "*"
    ) == {(1, 3, 0, 0, 0, 0): 1}
    assert score_texts(make_documents_df(spark, []), model).count() == 0


def test_query_baseline_matches_reference_and_model_outperforms_it_on_held_out_documents(
    spark, small_dir
):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    rows = language_model_scores(spark, small_dir).collect()
    total = counts.total()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        assert row[2:6] == pytest.approx(
            reference_baseline(counts, total, texts[row.doc_id]), rel=1e-12
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.85
