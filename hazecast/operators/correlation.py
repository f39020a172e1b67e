"""Pairwise-complete Pearson correlations between the stored measures."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.stats import pearson_corr
from hazecast.models import pair_moments
from hazecast.schema import MEASURE_COLUMNS, SERIES_KEY


def _numbers(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'nanvl(double({name}), NULL)' for name in columns)})"


def _names_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, columns))})"


def correlation_matrix(
    features: DataFrame,
    columns: Sequence[str] = MEASURE_COLUMNS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per series for every ordered pair of ``columns``.

    Each task pre-aggregates its rows by series, so only the partial aggregates are shuffled and merged.
    """
    sorted_df = features.selectExpr(
        *keys, *[f"double({name}) AS {name}" for name in columns]
    ).sortWithinPartitions(*keys)
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sorted_df.select(*keys).dtypes
    )
    partials = sorted_df.mapInArrow(
        partial(pair_moments.summarise, keys, columns),
        f"{key_schema}, {pair_moments.SUMMARY_SCHEMA}",
    )
    matrices = (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            partial(pair_moments.correlate, keys, len(columns)),
            f"{key_schema}, {pair_moments.MATRIX_SCHEMA}",
        )
    )
    column_a, column_b = (
        f"{_names_array_sql(columns)}[int(cell {operator} {len(columns)})]"
        for operator in ("DIV", "%")
    )
    cells = matrices.selectExpr(
        *keys, "posexplode(arrays_zip(n_pairs, correlation)) AS (cell, pair)"
    )
    correlation = "nanvl(pair.correlation, NULL) AS correlation"
    return cells.selectExpr(
        *keys,
        f"{column_a} AS column_a",
        f"{column_b} AS column_b",
        "pair.n_pairs",
        correlation,
    )


def correlation_ranking(
    features: DataFrame, target: str = "aqi", columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Rank ``columns`` by their signed correlation with ``target``, pooled across all series."""
    unpivot_expr = f"posexplode({_numbers(columns)}) AS (a, value)"
    # Append an all-null row so that every column appears even for empty input. It does not affect the pair counts.
    padded_df = features.unionByName(
        features.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    # An unpartitioned window is safe here because there is only one row per column.
    rank_window = Window.orderBy(F.desc_nulls_last("correlation"), "column_name")
    return (
        padded_df.selectExpr(f"nanvl(double({target}), NULL) AS target", unpivot_expr)
        .groupBy("a")
        .agg(pearson_corr("value", "target").alias("pair"))
        .selectExpr(f"{_names_array_sql(columns)}[a] AS column_name", "pair.*")
        .withColumn("correlation_rank", F.row_number().over(rank_window))
    )
