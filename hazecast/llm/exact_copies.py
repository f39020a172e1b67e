"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages, each of which compares full texts rather than just digests:

1. each task pre-aggregates its rows into the distinct texts per digest and salt;
2. the shuffle merges those partial aggregates by digest and salt, spreading the duplicates of a text over many tasks;
3. the per-salt aggregates, a bounded number per digest, are combined.

An initial digest-only pass finds candidate duplicates. All other texts skip the final stage, and skip the shuffles
entirely if the table of repeated digests is small enough to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import (
    filter_kept_documents,
    deterministic_salt,
    text_or_empty,
    texts,
)
from hazecast.sources.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_small,
)

_SALTED_KEY_COLUMNS = ["digest", "salt"]
# Adjacent ids tend to be in the same partition. Giving them the same salt enables map-side aggregation of duplicates.
_IDS_PER_SALT = 1024


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _aggregate_by_digest(salted_docs: DataFrame, repeated_keys: DataFrame) -> DataFrame:
    """Return the max id, the row count, and whether all texts are identical for each digest in ``repeated_keys``."""
    partial_aggregates = salted_docs.groupBy(*_SALTED_KEY_COLUMNS).agg(
        F.collect_set("text").alias("contents"),
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return (
        partial_aggregates.join(repeated_keys, _SALTED_KEY_COLUMNS, "left_semi")
        .groupBy("digest")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            (F.size(F.array_distinct(F.flatten(F.collect_set("contents")))) == 1).alias(
                "is_one_text"
            ),
        )
    )


def _build_dedup_results(joined: DataFrame, join_keys: list[str]) -> DataFrame:
    """Build the deduplication results for rows already joined to their duplicate group, if any, on ``join_keys``."""
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(F.desc("doc_id")))
        == 1
    )
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_first & keep_id.eqNullSafe(F.col("doc_id"))).alias("kept"),
        "digest",
    )


def _resolve_hash_collisions(salted_docs: DataFrame) -> DataFrame:
    """Deduplicate different texts that share a digest by repeating the aggregation with the text in the key."""
    partial_aggregates = salted_docs.groupBy(*_SALTED_KEY_COLUMNS, "text").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")
    )
    text_window = Window.partitionBy("digest", "text")
    groups = partial_aggregates.select(
        *_SALTED_KEY_COLUMNS,
        "text",
        F.max("largest").over(text_window).alias("keep_id"),
        F.sum("size").over(text_window).alias("group_size"),
    )
    return _build_dedup_results(
        salted_docs.join(groups, [*_SALTED_KEY_COLUMNS, "text"]),
        [*_SALTED_KEY_COLUMNS, "text"],
    )


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Assign each row of ``docs`` to a group of identical texts. Extra columns are ignored.

    Full texts are compared byte for byte. Null and empty texts form one group, and a null id sorts lowest.

    Args:
        digest: Any function of the text. It does not affect the groups; collisions only increase the run time.

    Returns:
        ``doc_id``, ``keep_id`` (the group's max id), ``group_size`` (its row count), ``kept`` and ``digest``.
        Exactly one row per group is kept, even if several rows share the max id.
    """
    id_bucket = F.expr(f"doc_id DIV {_IDS_PER_SALT}")
    salted_docs = texts(docs).withColumns(
        {"digest": digest(F.col("text")), "salt": deterministic_salt(docs, id_bucket)}
    )
    digest_index = materialize(salted_docs.drop("text"), "digests")
    key_counts = (
        digest_index.groupBy(*_SALTED_KEY_COLUMNS)
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("digest")))
    )
    repeated_keys = materialize_lookup_table(
        key_counts.filter("total > 1").select(*_SALTED_KEY_COLUMNS), "repeated-digests"
    )
    groups = materialize_small(
        _aggregate_by_digest(salted_docs, repeated_keys).join(repeated_keys, "digest"),
        "copy-groups",
    )

    dedup_results = _build_dedup_results(
        digest_index.join(groups, _SALTED_KEY_COLUMNS, "left").filter(
            "is_one_text IS NOT FALSE"
        ),
        _SALTED_KEY_COLUMNS,
    )
    collisions = groups.filter("NOT is_one_text")
    if collisions.isEmpty():
        return dedup_results
    return dedup_results.union(
        _resolve_hash_collisions(
            salted_docs.join(collisions, _SALTED_KEY_COLUMNS, "left_semi")
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and preserving all columns."""
    dedup_results = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .withColumnRenamed("digest", "text_key")
    )
    return filter_kept_documents(docs, dedup_results, key=sha256(text_or_empty()))
