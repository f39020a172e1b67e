"""Batch inference with stored forests: predictions and SHAP attributions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from hazecast.models.batches import (
    pack_columns_sql,
    batches_to_tables,
    unpack_column_matrix,
)
from hazecast.models.trees import Trees, leaf_sums, link_trees, shapley_sums
from hazecast.operators.features import FEATURES

# Maximum number of nodes to broadcast (about 60 MB).
BROADCAST_NODES = 1_000_000

ATTRIBUTION_COLUMNS = tuple(f"shap_{name}" for name in FEATURES)

_Kernel = Callable[[Trees, np.ndarray], np.ndarray]
_Evaluate = Callable[[pa.Table, pa.Table], pa.Table]
_ROWS_PER_SHARD = 100_000


class Forests:
    """Multiple forests in one node table. The integer column ``by`` assigns each node and input row to a forest.

    Tables of up to ``node_limit`` nodes are broadcast, which avoids shuffling the input rows. Larger tables
    are split into slices of about that size and cogrouped with the rows.
    """

    def __init__(
        self,
        nodes: DataFrame,
        node_limit: int = BROADCAST_NODES,
        by: str = "horizon_hours",
        features: Sequence[str] = FEATURES,
    ):
        self._nodes = nodes
        self._by = by
        self._features = features
        self._slices = -(-nodes.count() // node_limit)
        self._shared = (
            nodes.sparkSession.sparkContext.broadcast(nodes.toArrow())
            if self._slices <= 1
            else None
        )

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, which must uniquely identify a row, and ``predicted_aqi`` (null if no forest matches)."""
        return self._apply(df, keys, leaf_sums, ["predicted_aqi"])

    def explain(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, ``base_value``, ``predicted_aqi`` and ``shap_<feature>`` for rows with a matching forest."""
        shap_columns = [f"shap_{name}" for name in self._features]
        explained_df = self._apply(
            df, keys, shapley_sums, ["base_value", "predicted_aqi", *shap_columns]
        )
        return explained_df.where("base_value IS NOT NULL")

    def _apply(
        self,
        df: DataFrame,
        keys: Sequence[str],
        kernel: _Kernel,
        output_columns: Sequence[str],
    ) -> DataFrame:
        sum_columns = ["n_trees", *output_columns]
        by = self._by
        features = self._features
        input_df = df.select(
            *dict.fromkeys([*keys, by]),
            F.expr(pack_columns_sql([f"`{name}`" for name in features])),
        )
        schema = StructType(
            [
                *[input_df.schema[name] for name in keys],
                *[StructField(c, DoubleType()) for c in sum_columns],
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def evaluate(batch: pa.Table, nodes: pa.Table) -> pa.Table:
            columns = unpack_column_matrix(batch, len(features))
            forest_ids = batch[by].to_numpy()
            totals = np.zeros((len(sum_columns), batch.num_rows))
            for forest_id in np.unique(forest_ids):
                trees = link_trees(
                    nodes.filter(pc.equal(nodes[by], forest_id)), features
                )
                mask = forest_ids == forest_id
                totals[0, mask] = len(trees.roots)
                totals[1:, mask] = kernel(trees, columns.compress(mask, axis=1))
            return pa.table([*batch.select(keys).columns, *totals], schema=arrow_schema)

        if self._shared is not None:
            totals_df = self._in_place(input_df, evaluate, schema)
        else:
            partials_df = self._in_slices(input_df, keys, evaluate, schema)
            totals_df = partials_df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in sum_columns]
            )
        return totals_df.selectExpr(
            *keys,
            *[f"try_divide({name}, n_trees) AS {name}" for name in output_columns],
        )

    def _in_place(
        self, df: DataFrame, evaluate: _Evaluate, schema: StructType
    ) -> DataFrame:
        broadcast_nodes = self._shared

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in batches_to_tables(batches):
                yield from evaluate(table, broadcast_nodes.value).to_batches()

        return df.mapInArrow(evaluate_batches, schema)

    def _in_slices(
        self,
        df: DataFrame,
        keys: Sequence[str],
        evaluate: _Evaluate,
        schema: StructType,
    ) -> DataFrame:
        n_shards = df.count() // _ROWS_PER_SHARD + 1
        replicated_rows = df.selectExpr(
            "*",
            f"int(pmod(xxhash64({', '.join(keys)}), {n_shards})) AS shard",
            f"explode(sequence(0, {self._slices - 1})) AS slice",
        )
        replicated_nodes = self._nodes.selectExpr(
            "*",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
            f"pmod(tree_no, {self._slices}) AS slice",
        )
        cogrouped = replicated_rows.groupBy("shard", "slice").cogroup(
            replicated_nodes.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(evaluate, schema)


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value. The query fails if any row violates SHAP additivity."""
    additivity_error = (
        f"predicted_aqi - base_value - ({' + '.join(ATTRIBUTION_COLUMNS)})"
    )
    is_additive = F.expr(
        f"bool_and(abs({additivity_error}) <= 1e-6 * (1 + abs(predicted_aqi) + abs(base_value))) IS NOT FALSE"
    )
    means = ", ".join(
        f"'{name}', avg(abs({column}))"
        for name, column in zip(FEATURES, ATTRIBUTION_COLUMNS)
    )
    validated_means = F.when(is_additive, F.expr(f"map({means})")).otherwise(
        F.raise_error("Attributions do not add up")
    )
    return (
        attributions.agg(F.count("*").alias("n_rows"), validated_means.alias("means"))
        .where("n_rows > 0")
        .selectExpr("explode_outer(means) AS (feature, mean_abs_shap)", "n_rows")
        .withColumn(
            "importance_rank",
            F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature")),
        )
        .select("feature", "n_rows", "mean_abs_shap", "importance_rank")
    )
