"""Stratified sharding of training data, so that any contiguous range of rows matches the corpus's source mix.

Rows are shuffled within each source by a seeded hash and ranked. Row ``r`` of a source with ``n`` rows gets the
fractional rank ``(r + u) / n``, which spreads every source evenly over [0, 1). Sorting by fractional rank interleaves
the sources proportionally, and the sorted rows are split into equal-sized shards. The random offset ``u`` is drawn
per source, which prevents the many small sources from clustering in the middle shard.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import (
    with_group_rank,
    salted_join,
    hash_to_unit_interval,
    flatten_row_struct,
)
from hazecast.sources.scratch import materialize, materialize_small


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns, replacing any with those names.

    Shard sizes differ by at most one row, so a small input leaves some shards empty. The result is deterministic for
    a given input and seed. A null source is treated as a separate source. Rows with a duplicate ``key``, including
    null, get distinct slots, with ties broken by their other columns. All columns are shuffled twice, so pass narrow
    rows or use ``write_shards``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        hash_to_unit_interval(F.lit(seed), *key).alias("draw"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("tie"),
    )
    source_ranked_df = with_group_rank(
        materialize(hashed_df, "shard-draws"), ["source"], "draw", ["tie"]
    )
    fraction = (F.col("rank") + hash_to_unit_interval(F.lit(seed), "source")) / F.col(
        "group_size"
    )
    fractions_df = materialize_small(
        source_ranked_df.select("row", "source", fraction.alias("fraction")),
        "shard-fractions",
    )
    ranked_df = with_group_rank(fractions_df, [], "fraction", ["source"])
    shard = F.expr(f"rank * {n_shards} DIV group_size").cast("int")
    slot = F.expr(f"rank - (shard * group_size + {n_shards - 1}) DIV {n_shards}")
    return flatten_row_struct(
        ranked_df.withColumn("shard", shard).withColumn("slot", slot), "shard", "slot"
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int, source_col: str = "source", seed: int = 42
) -> None:
    """Write ``df`` as Parquet to ``<path>/shard=<n>``; ``path`` must not already exist.

    Reading a shard's files in name order yields its rows in slot order. Only row digests are ranked; the full rows
    are joined to their shard assignments at the end.
    """
    digest = F.unhex(
        F.sha2(
            F.to_json(
                F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
            ),
            256,
        )
    )
    keyed_df = df.select(
        digest.alias("digest"),
        F.col(source_col).alias("source"),
        F.struct("*").alias("row"),
    )
    assignments_df = materialize(
        assign_shards(keyed_df.drop("row"), n_shards, key=["digest"], seed=seed),
        "shard-places",
    )
    payloads_df = keyed_df.drop("source").dropDuplicates(["digest"])
    sharded_df = flatten_row_struct(
        salted_join(assignments_df, payloads_df, "digest", ["shard", "slot"]),
        "shard",
        "slot",
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
