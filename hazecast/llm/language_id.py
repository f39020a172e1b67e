"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

The full kernel matrix is never materialized. Under the Nystrom approximation (Williams and Seeger, 2001), each text is
compared with only a few landmark texts. Tasks accumulate the normal equations over their rows, and the driver solves
the resulting small system. Because the kernel is a dot product of n-gram presence vectors, the landmarks and their
coefficients reduce to one weight per n-gram and language. Scoring a batch of texts is therefore a single matrix
product and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import (
    limit_arrow_batch_size,
    text_or_empty,
    texts,
    hash_to_unit_interval,
)
from hazecast.llm.spectrum import NgramSpectra, split_spectrum_batches
from hazecast.sources.scratch import staged

UNDETERMINED_LANGUAGE = "und"

# Extra texts to sample beyond each language's quota, so that sampling variance does not leave a language with none.
_OVERSAMPLE_MARGIN = 50


@dataclass(frozen=True)
class KernelConfig:
    """Classifier training parameters. The model has at most ``landmarks * landmark_grams`` weights per language.

    Attributes:
        longest_gram: Maximum n-gram length in characters. The kernel combines all lengths from 1 up to this value.
        max_rows: Maximum number of distinct labelled texts to sample, split equally among the languages.
        landmarks: Number of sampled texts used as landmarks. Each language needs at least one, so the rarest
            languages are excluded if there are more languages than landmarks.
        landmark_grams: Maximum n-grams per landmark. Larger landmarks are randomly subsampled to this size.
    """

    longest_gram: int = 4
    max_rows: int = 8_000
    landmarks: int = 256
    landmark_grams: int = 4_096
    penalty: float = 0.01

    def __post_init__(self):
        if (
            min(self.longest_gram, self.landmarks, self.landmark_grams) < 1
            or self.max_rows < self.landmarks
        ):
            raise ValueError(
                f"There must be n-grams and landmarks, and a sample that can hold the landmarks: {self}"
            )


class LanguageClassifier(NamedTuple):
    """A fitted classifier. ``weights`` has one row per n-gram in the sorted ``vocabulary`` and one column per language."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    longest_gram: int


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_texts(
    labelled: DataFrame, language_counts: dict[str, int], config: KernelConfig
) -> DataFrame:
    """Sample distinct texts by hash, adding the language index ``label`` and the ``rank`` within that language."""
    quota = config.max_rows // len(language_counts)
    sample_key = hash_to_unit_interval("text")
    label = (F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    is_sampled = (
        sample_key * F.get(F.lit(list(map(float, language_counts.values()))), "label")
        < quota + _OVERSAMPLE_MARGIN
    )
    sampled = (
        labelled.select(label.alias("label"), "text").filter(is_sampled).distinct()
    )
    ranked = sampled.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("label").orderBy(sample_key, "text")),
    )
    return ranked.filter(F.col("rank") <= quota).repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )


def _collect_landmark_ngrams(
    landmarks: DataFrame, config: KernelConfig
) -> list[np.ndarray]:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_spectrum_batches(batches):
            spectra = NgramSpectra(batch["text"], config.longest_gram)
            ngrams_by_row = [
                spectra.grams[spectra.owners == row][: config.landmark_grams]
                for row in range(batch.num_rows)
            ]
            yield pa.record_batch(
                {"grams": [ngrams.tobytes() for ngrams in ngrams_by_row]}
            )

    serialized_ngrams = (
        landmarks.mapInArrow(extract_ngrams, "grams binary")
        .toArrow()["grams"]
        .to_pylist()
    )
    return [np.frombuffer(buffer, np.uint64) for buffer in sorted(serialized_ngrams)]


def _compute_normal_equations(
    sample: DataFrame,
    vocabulary: np.ndarray,
    landmark_ngram_ids: list[np.ndarray],
    n_languages: int,
    max_ngram_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``K'K``, ``K'Y`` and the landmark-landmark kernel, where ``K`` is the sample-landmark kernel.

    Args:
        landmark_ngram_ids: Each landmark's n-grams, as indices into the vocabulary.
    """
    n_landmarks = len(landmark_ngram_ids)
    norms = np.sqrt(list(map(len, landmark_ngram_ids)))
    presence_bits = np.zeros((len(vocabulary), -(-n_landmarks // 8)), np.uint8)
    for landmark, ngram_ids in enumerate(landmark_ngram_ids):
        presence_bits[ngram_ids, landmark // 8] |= 128 >> landmark % 8

    def unpack_presence(indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(presence_bits[indices], axis=1, count=n_landmarks).astype(
            np.float32
        )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + n_languages))
        for batch in split_spectrum_batches(batches):
            kernel = (
                NgramSpectra(batch["text"], max_ngram_length).times(
                    vocabulary, unpack_presence
                )
                / norms
            )
            targets = np.where(
                batch["label"].to_numpy()[:, None] == np.arange(n_languages), 1, -1
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    matrix_entries = (
        sample.mapInArrow(sum_batches, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram_matrix, moments = np.hsplit(
        matrix_entries.sort_by("cell")[1].to_numpy().reshape(n_landmarks, -1),
        [n_landmarks],
    )
    return (
        gram_matrix,
        moments,
        np.stack(
            [unpack_presence(ngram_ids).sum(axis=0) for ngram_ids in landmark_ngram_ids]
        )
        / np.outer(norms, norms),
    )


def _solve_ridge(
    gram_matrix: np.ndarray,
    moments: np.ndarray,
    landmark_kernel: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve ridge regression in the span of the landmarks, returning one coefficient per landmark and language."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    return basis @ np.linalg.solve(
        basis.T @ gram_matrix @ basis + penalty * np.eye(above_tolerance.sum()),
        basis.T @ moments,
    )


def fit_language_classifier(
    docs: DataFrame, config: KernelConfig = KernelConfig()
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring duplicates and rows with no language or no letters."""
    labelled = limit_arrow_batch_size(docs).select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(F.isnotnull("lang") & _has_letter())
    counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("size")
    )
    language_counts = dict(
        sorted(counts_df.orderBy(F.desc("size"), "lang").take(config.landmarks))
    )
    if not language_counts:
        return LanguageClassifier(
            [],
            np.zeros(0, np.uint64),
            np.zeros((0, 0), np.float32),
            config.longest_gram,
        )

    with staged(
        _sample_training_texts(labelled, language_counts, config), "labelled-sample"
    ) as sample:
        landmark_ngrams = _collect_landmark_ngrams(
            sample.filter(F.col("rank") <= config.landmarks // len(language_counts)),
            config,
        )
        vocabulary = np.unique(np.concatenate(landmark_ngrams))
        landmark_ngram_ids = [
            np.searchsorted(vocabulary, ngrams) for ngrams in landmark_ngrams
        ]
        equations = _compute_normal_equations(
            sample,
            vocabulary,
            landmark_ngram_ids,
            len(language_counts),
            config.longest_gram,
        )
    weights = np.zeros((len(vocabulary), len(language_counts)), np.float32)
    for ngram_ids, coefficients in zip(
        landmark_ngram_ids, _solve_ridge(*equations, config.penalty)
    ):
        weights[ngram_ids] += coefficients / np.sqrt(len(ngram_ids))
    return LanguageClassifier(
        list(language_counts), vocabulary, weights, config.longest_gram
    )


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Predict the language of each row's full text, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    The score is the highest regression output, rescaled from [-1, 1] and clipped. Ties are broken alphabetically.
    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all texts if the model
    has no languages.
    """
    text_df = limit_arrow_batch_size(texts(docs))
    if not model.languages:
        return text_df.select(
            "doc_id",
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vocabulary, weights, max_ngram_length = broadcast_model.value
        for batch in (batch for batch in batches if batch.num_rows):
            chunk_spectra = (
                NgramSpectra(chunk["text"], max_ngram_length)
                for chunk in split_spectrum_batches([batch])
            )
            raw_scores = np.vstack(
                [
                    spectra.times(
                        vocabulary, lambda indices: weights[indices].astype(float)
                    )
                    for spectra in chunk_spectra
                ]
            )
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
                np.where(has_letter, raw_scores.argmax(1), len(languages))
            )
            scores = np.clip((raw_scores.max(axis=1) + 1) / 2, 0, 1) * has_letter
            yield pa.record_batch(
                [batch["doc_id"], predictions, scores], ["doc_id", "lang_pred", "score"]
            )

    schema = "doc_id long, lang_pred string, score double"
    return text_df.withColumn("has_letter", _has_letter()).mapInArrow(
        predict_batches, schema
    )
