"""Ridge regression on standardized features, solved from sufficient statistics.

The closed-form solution needs only the count, means and co-moments of the training rows. Tasks compute
these for all trials in a single scan and Spark merges them, so a backtest with dozens of fits reads the
data once to fit and once to predict.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hazecast.models.batches import (
    pack_columns_sql,
    to_column_matrix,
    unpack_column_matrix,
)
from hazecast.models.trials import (
    HELD_OUT_COLUMNS,
    Trial,
    held_out,
    lookup_by_trial,
    persistence,
)
from hazecast.operators.features import DELTA, target_column
from hazecast.operators.splits import MIN_STDDEV

L2_PENALTY = 10.0

# Maximum number of partial aggregates per trial merged by any one task or by the driver.
_FAN_IN = 32
_BITS_PER_MASK = 63
_PARTIALS_SCHEMA = (
    "trial bigint, part bigint, n bigint, mean array<double>, comoment array<double>"
)


class Moments(NamedTuple):
    """Count, means and centered sums of products. Centering preserves precision for large, low-variance values."""

    n: int
    mean: np.ndarray
    comoment: np.ndarray


class RidgeFit(NamedTuple):
    intercept: float
    weights: dict[str, float]


def compute_moments(columns: np.ndarray) -> Moments:
    # Shift by the first row so that a constant column is exactly zero, regardless of rounding in its mean.
    shifted = columns - columns[:, :1]
    offset = shifted.mean(axis=1)
    shifted -= offset[:, None]
    return Moments(columns.shape[1], columns[:, 0] + offset, shifted @ shifted.T)


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    mean_diff = right.mean - left.mean
    correction = np.outer(mean_diff, mean_diff) * (left.n * right.n / n)
    return Moments(
        n,
        left.mean + mean_diff * (right.n / n),
        left.comoment + right.comoment + correction,
    )


def solve_ridge(
    moments: Moments, feature_indices: Sequence[int], label_index: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights in the original feature units. The penalty applies to standardized weights."""
    feature_indices = list(feature_indices)
    stddev = np.sqrt(moments.comoment[feature_indices, feature_indices] / moments.n)
    scale = np.where(stddev < MIN_STDDEV, 1.0, stddev)
    gram = moments.comoment[np.ix_(feature_indices, feature_indices)] / np.outer(
        scale, scale
    )
    weights = (
        np.linalg.solve(
            gram + penalty * np.eye(len(feature_indices)),
            moments.comoment[feature_indices, label_index] / scale,
        )
        / scale
    )
    return moments.mean[label_index] - weights @ moments.mean[feature_indices], weights


def _moments_to_row(trial: int, partition_id: int, moments: Moments) -> dict:
    return {
        "trial": trial,
        "part": partition_id,
        "n": moments.n,
        "mean": moments.mean,
        "comoment": moments.comoment.ravel(),
    }


def _merge_table(partials: pa.Table) -> Moments:
    counts = partials["n"].to_pylist()
    means, comoments = (partials[name].to_numpy() for name in ("mean", "comoment"))
    unpacked = [
        Moments(n, mean, flat.reshape(len(mean), -1))
        for n, mean, flat in zip(counts, means, comoments)
    ]
    return reduce(merge_moments, unpacked)


def _merge_group(group: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [
            _moments_to_row(
                group["trial"][0].as_py(), group["part"][0].as_py(), _merge_table(group)
            )
        ]
    )


def _train_bitmask_sql(trials: Sequence[Trial]) -> str:
    """Build SQL for a bitmask with one bit set for each trial that trains on the row.

    Each distinct condition appears only once, because the JVM does not compile oversized generated methods.
    """
    period_masks, label_masks = Counter(), Counter()
    for index, trial in enumerate(trials):
        period_masks[trial.train] |= 1 << index
        label_masks[f"{target_column(trial.horizon)} IS NOT NULL"] |= 1 << index
    operands = [
        " | ".join(f"IF({condition}, {bits}L, 0L)" for condition, bits in masks.items())
        for masks in (period_masks, label_masks)
    ]
    return f"({operands[0]}) & ({operands[1]})"


def _compute_train_moments(
    rows: DataFrame, trials: Sequence[Trial], exprs: Sequence[str]
) -> list[Moments]:
    """Compute the moments of the SQL expressions ``exprs`` over each trial's training rows."""
    # Encode each row's training set membership as one bit per trial.
    mask_exprs = {
        f"trials_{start}": _train_bitmask_sql(trials[start : start + _BITS_PER_MASK])
        for start in range(0, len(trials), _BITS_PER_MASK)
    }
    mask_columns = list(mask_exprs)
    trial_indices = range(len(trials))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            columns = unpack_column_matrix(batch, len(exprs))
            masks = to_column_matrix(batch, mask_columns)
            # Aggregate rows with the same bitmask once and reuse the result for all of their trials.
            remaining = masks.any(axis=0)
            while remaining.any():
                group_mask = masks[:, remaining.argmax()]
                in_group = (masks == group_mask[:, None]).all(axis=0)
                moments = compute_moments(columns.compress(in_group, axis=1))
                for trial in (
                    index
                    for index in trial_indices
                    if group_mask[index // _BITS_PER_MASK] >> index % _BITS_PER_MASK & 1
                ):
                    totals[trial] = (
                        merge_moments(totals[trial], moments)
                        if trial in totals
                        else moments
                    )
                remaining &= ~in_group
        if totals:
            partition_id = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [
                    _moments_to_row(trial, partition_id, moments)
                    for trial, moments in totals.items()
                ]
            )

    # Filling nulls with 0 is safe: a label is null only in rows excluded from the trials that use it.
    train_df = rows.filter(
        " OR ".join(dict.fromkeys(f"({trial.train})" for trial in trials))
    ).selectExpr(
        pack_columns_sql([f"coalesce({expr}, 0D)" for expr in exprs]),
        *[f"{mask_expr} AS {name}" for name, mask_expr in mask_exprs.items()],
    )
    partials = train_df.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA)
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        groups = partials.withColumn("part", partials.part % n_partitions).groupBy(
            "trial", "part"
        )
        partials = groups.applyInArrow(_merge_group, _PARTIALS_SCHEMA)
    merged = partials.toArrow()
    return [
        _merge_table(merged.filter(merged["trial"].to_numpy() == trial))
        for trial in range(len(trials))
    ]


def fit_ridge(
    rows: DataFrame, trials: Sequence[Trial], penalty: float = L2_PENALTY
) -> list[RidgeFit]:
    """Fit one ridge regression per trial. Every trial must have training rows."""
    exprs = list(
        dict.fromkeys(
            expr for trial in trials for expr in (*trial.features, trial.label_value)
        )
    )
    fits = []
    for trial, moments in zip(
        trials, _compute_train_moments(rows, trials, exprs) if trials else []
    ):
        feature_indices = [exprs.index(name) for name in trial.features]
        intercept, weights = solve_ridge(
            moments, feature_indices, exprs.index(trial.label_value), penalty
        )
        fits.append(
            RidgeFit(float(intercept), dict(zip(trial.features, weights.tolist())))
        )
    return fits


def ridge(
    rows: DataFrame, trials: Sequence[Trial], penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit one ridge regression per trial and predict its test rows."""
    if not trials:
        return persistence(rows, trials)
    feature_names = list(
        dict.fromkeys(name for trial in trials for name in trial.features)
    )
    coefficients = [
        {
            "intercept": fit.intercept,
            "anchor": float(trial.label == DELTA),
            **dict.fromkeys(feature_names, 0.0),
            **fit.weights,
        }
        for trial, fit in zip(trials, fit_ridge(rows, trials, penalty))
    ]
    model = lookup_by_trial(coefficients, dict.fromkeys(coefficients[0], "double"))
    terms = [
        "model.intercept",
        "model.anchor * aqi",
        *[f"model.{name} * {name}" for name in feature_names],
    ]
    # Use aggregate() because one long sum would generate a method too large for the JVM to compile.
    prediction = (
        f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
    )
    return (
        held_out(rows, trials)
        .withColumn("model", model)
        .selectExpr(*HELD_OUT_COLUMNS, f"{prediction} AS predicted_aqi")
    )
