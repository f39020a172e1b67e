"""Queries that apply each corpus operator, with its production settings, to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import bpe
from hazecast.llm.exact_copies import find_exact_duplicates
from hazecast.llm.frames import text_or_empty
from hazecast.llm.language_id import fit_language_classifier, identify_languages
from hazecast.llm.language_model import fit_language_model
from hazecast.llm.line_templates import drop_template_lines
from hazecast.llm.main_text import extract_main_text, fit_content_model
from hazecast.llm.packing import split_into_chunks, assign_chunks_to_sequences
from hazecast.llm.passages import cut_repeated_passages
from hazecast.llm.repetition import build_repetition_report
from hazecast.llm.sharding import assign_shards
from hazecast.llm.simhash import find_near_duplicates
from hazecast.llm.starter_pages import generate_synthetic_pages
from hazecast.llm.text_scores import score_texts
from hazecast.llm.vocabulary import Vocabulary, get_tokenizer_path
from hazecast.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
N_SHARDS = 40
N_FOLDS, HELD_OUT_FOLD = 7, 2
N_LANGUAGE_FOLDS = 5

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def texts_without_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage, and report what was removed."""
    return cut_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def texts_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents."""
    return drop_template_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(TOKENIZER_FILE))
    return bpe.encode(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed training sequences, with a checksum in place of its token ids."""
    chunks_df = split_into_chunks(
        bpe.encode(docs, Vocabulary(get_tokenizer_path(TOKENIZER_FILE))),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    metadata_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(metadata_df, SEQUENCE_LENGTH)


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(read_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model fitted on synthetic pages."""
    pages_df = spark.read.parquet(table_path(data_dir, "pages"))
    extracted_df = extract_main_text(
        pages_df, fit_content_model(generate_synthetic_pages(spark))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, stratified by source."""
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "source",
    )
    return assign_shards(
        metadata_df, N_SHARDS, key=["doc_id", "text_crc32"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds.

    Documents with a null id are included in the training set.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores_df = score_texts(docs, fit_language_model(docs.filter(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept among all documents with identical text."""
    groups_df = find_exact_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a Hamming distance of up to two."""
    groups_df = find_near_duplicates(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repetition_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return build_repetition_report(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a classifier trained on four of five folds.

    Documents with a null id are never held out.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string")) % N_LANGUAGE_FOLDS
    ).eqNullSafe(0)
    predictions_df = identify_languages(
        docs, fit_language_classifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
