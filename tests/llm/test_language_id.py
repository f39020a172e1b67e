from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.llm import spectrum
from hazecast.llm.language_id import (
    KernelConfig,
    fit_language_classifier,
    identify_languages,
)
from hazecast.llm.queries import predicted_languages
from hazecast.llm.spectrum import NgramSpectra
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_repetitive_text,
    count_rows_by,
    make_documents_df,
)

# Synthetic data: each language's texts are sampled at random from a small vocabulary.
WORDS_BY_LANGUAGE = {
    "de": "der die und nicht Straße",
    "el": "και το δεν ΟΔΟΣ",
    "en": "the and not street of",
    "ja": "の に 道 ない",
}
LANGUAGES = sorted(WORDS_BY_LANGUAGE)
LABELLED_ROWS = [
    (n, make_repetitive_text(3 + n, n, WORDS_BY_LANGUAGE[LANGUAGES[n % 4]]))
    for n in range(24)
]


def grams_of(text: str) -> set[str]:
    padded = f" {' '.join(text.lower().split())} "
    return {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }


def cosine_kernel(left: list[str], right: list[str]) -> np.ndarray:
    left_ngrams = list(map(grams_of, left))
    right_ngrams = list(map(grams_of, right))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def labelled(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "lang", F.get(F.lit(LANGUAGES), (F.col("doc_id") % 4).cast("int"))
    )


def test_chunked_spectrum_product_matches_reference_kernel(monkeypatch):
    monkeypatch.setattr(spectrum, "_CHARS_AT_ONCE", 50)
    monkeypatch.setattr(spectrum, "_COLUMNS_AT_ONCE", 64)
    texts = [
        "",
        "a",
        "\x00\x00 \U0001f469",
        *[make_repetitive_text(n * 20, n) for n in range(6)],
    ]
    spectra = NgramSpectra(pa.array(texts), 4)
    vocabulary, ngram_indices = np.unique(spectra.grams, return_inverse=True)
    normalized = np.zeros((len(vocabulary), len(texts)))
    normalized[ngram_indices, spectra.owners] = spectra.sizes[spectra.owners] ** -0.5
    assert spectra.times(vocabulary, normalized.__getitem__) == pytest.approx(
        cosine_kernel(texts, texts)
    )


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    train = [text for _, text in LABELLED_ROWS]
    test = [
        make_repetitive_text(4, n, " ".join(WORDS_BY_LANGUAGE.values()))
        for n in range(100)
    ]
    targets = np.where(np.arange(24)[:, None] % 4 == np.arange(4), 1, -1)
    decision_values = cosine_kernel(test, train) @ np.linalg.solve(
        cosine_kernel(train, train) + 0.01 * np.eye(24), targets
    )

    invalid_rows = [(None, "no language"), (1, None), (2, "12 + 3")]
    model = fit_language_classifier(
        labelled(spark, [*LABELLED_ROWS, *LABELLED_ROWS[:5], *invalid_rows])
    )
    rows = (
        identify_languages(
            make_documents_df(spark, enumerate(test), partitions=1), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [
        LANGUAGES[index] for index in decision_values.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(
        np.clip((decision_values.max(axis=1) + 1) / 2, 0, 1), abs=1e-5
    )


def test_size_limited_model_classifies_edge_cases_unless_text_has_no_letters(spark):
    config = KernelConfig(max_rows=12, landmarks=8, landmark_grams=20)
    model = fit_language_classifier(
        labelled(spark, [*LABELLED_ROWS, *EDGE_CASE_ROWS]), config
    )
    assert model.languages == LANGUAGES and len(model.vocabulary) <= 160
    rows = identify_languages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "42 -- ½ \U0001f469")]), model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, *[doc_id for doc_id, _ in EDGE_CASE_ROWS]]
    )
    assert Counter(row.doc_id for row in rows if row[1:] == ("und", 0)) == Counter(
        [900, 901, 902, None, 1]
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_language_classifier(labelled(spark, LABELLED_ROWS[:1]))
    undetermined_df = identify_languages(
        make_documents_df(spark, [(1, "word")]),
        fit_language_classifier(labelled(spark, [])),
    )
    assert count_rows_by(undetermined_df, "lang_pred", "score") == {("und", 0): 1}
    assert (
        identify_languages(empty_df, model).dtypes == undetermined_df.dtypes
        and identify_languages(empty_df, model).isEmpty()
    )


def test_held_out_accuracy_exceeds_threshold(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    labels_by_id = dict(zip(table["doc_id"], table["lang"]))
    rows = predicted_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == labels_by_id[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(labels_by_id)
        and len(is_correct) > 150
        and np.mean(is_correct) > 0.97
    )
