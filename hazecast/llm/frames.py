"""DataFrame helpers shared by the corpus operators. None of them sends all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.sources.scratch import materialize_lookup_table

# Composite key (id and text hash) that identifies a document even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc_id", "text_key")

ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def hash_text() -> Column:
    return F.xxhash64(text_or_empty())


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        doc_id().alias("doc_id"),
        hash_text().alias("text_key"),
        text_or_empty().alias("text"),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit, unless it is already set, and return ``df`` unchanged.

    Call this before sending texts to Python workers. By default Spark sends batches of up to 64 MB, and the JVM and
    the worker each hold several off-heap copies of a batch. The limit does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    return df


def fan_out(df: DataFrame) -> int:
    """Return the number of buckets to split a hot key into, a small multiple of the shuffle partition count."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_salt(df: DataFrame, *columns: str | Column) -> Column:
    """Derive a salt from column values only, so that a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*columns), F.lit(fan_out(df))).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup`` table with one row per key.

    Rows are salted by ``salt_columns``, and each lookup row is replicated for every salt that occurs with its key.
    """
    salted = df.withColumn("_salt", deterministic_salt(df, *salt_columns))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_group_rank(
    df: DataFrame,
    group_columns: Sequence[str],
    fraction_column: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the ``group_size``. Reads ``df`` twice.

    Rows are ordered by ``fraction_column``, which must be uniform over [0, 1], and then by ``tiebreakers``. Each group
    is range-bucketed on the fraction. Buckets are ranked independently and offset by the size of all earlier buckets.
    """
    bucket_keys = [*group_columns, "_range"]
    df = df.withColumn("_range", F.floor(F.col(fraction_column) * fan_out(df)))
    group_window = Window.partitionBy(*group_columns)
    bucket_sizes = df.groupBy(*bucket_keys).count()
    bucket_offsets = bucket_sizes.select(
        *[F.col(name).alias(f"_of_{name}") for name in bucket_keys],
        (F.sum("count").over(group_window.orderBy("_range")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    with_offsets = df.join(
        bucket_offsets,
        [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in bucket_keys],
    )
    rank = (
        F.col("_before")
        + F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(fraction_column, *tiebreakers)
        )
        - 1
    )
    return with_offsets.select(
        *df.drop("_range").columns, rank.alias("rank"), "group_size"
    )


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash the columns to a number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    key: Column | None = None,
) -> DataFrame:
    """Pack each row of ``docs`` into a ``row`` struct and join it to its annotation, if any.

    Args:
        annotations: At most one row per ``DOC_KEY_COLUMNS`` key, with the annotation in a ``note`` column.
        key: The expression used to compute ``text_key``. Defaults to ``hash_text()``.
    """
    key = hash_text() if key is None else key
    keyed_docs = docs.select(
        F.struct("*").alias("row"), doc_id().alias("row_id"), key.alias("row_key")
    )
    return keyed_docs.join(
        annotations,
        F.col("row_id").eqNullSafe(F.col("doc_id"))
        & (F.col("row_key") == F.col("text_key")),
        how,
    )


def flatten_row_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding ``columns`` or overwriting fields of the same name."""
    row = F.col("row")
    for name in columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that are not flagged for removal, preserving all columns.

    Args:
        keep_flags: ``DOC_KEY_COLUMNS`` and ``kept`` for rows of ``docs``. A document with both kept and dropped rows
            is deduplicated to one row. If its rows differ in other columns, the first in JSON sort order is kept.
        key: The expression used to compute ``text_key``. Defaults to ``hash_text()``.
    """
    doc_flags = keep_flags.groupBy(*DOC_KEY_COLUMNS).agg(
        F.bool_or("kept").alias("note"), F.bool_and("kept").alias("all_kept")
    )
    keys_with_drops = materialize_lookup_table(
        doc_flags.filter(~F.col("all_kept")).drop("all_kept"), "losers"
    )
    unaffected = join_annotations(docs, keys_with_drops, "left_anti", key)
    duplicates = join_annotations(
        docs, keys_with_drops.filter("note"), "left_semi", key
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_id", "row_key").orderBy(F.to_json("row"))
    )
    return flatten_row_struct(unaffected).union(
        flatten_row_struct(
            duplicates.withColumn("place", row_number).filter("place = 1")
        )
    )
