"""Corpus preprocessing pipeline: quality filtering; exact, near and substring deduplication; sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``docs``. See ``hazecast.llm`` for how nulls, duplicate rows and extra columns are handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.exact_copies import drop_exact_copies
from hazecast.llm.frames import flatten_row_struct
from hazecast.llm.passages import cut_repeated_passages
from hazecast.llm.queries import packing_manifest, read_documents
from hazecast.llm.repetition import drop_repetitive
from hazecast.llm.simhash import drop_near_copies
from hazecast.sources.scratch import materialize, staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than 50 words, including those with null text."""
    return drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of SimHash near-duplicates, keeping the row with the smallest id."""
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents left blank as a result."""
    deduped_df = cut_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_cut_words") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return flatten_row_struct(filtered_df, "text")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
        F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    return flatten_row_struct(
        filtered_df.withColumn("n_chars", n_chars), "text", "n_chars"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return a manifest of each chunk's position in the packed training sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (final_name, final_stage) = STAGES
    with ExitStack() as stack:
        docs = read_documents(spark, sf_dir)
        for name, stage in cleaning_stages:
            # Delete the previous stage's output as soon as this stage's output is written.
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir), name))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
