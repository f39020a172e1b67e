"""Brute-force reference implementations used to validate the distributed models."""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from hazecast.operators.features import DELTA, FEATURES, LEVEL
from tests.compare import sql_result, to_pandas


def load_split_frames(
    data_dir: str, query_name: str = "pooled_splits"
) -> dict[int, pd.DataFrame]:
    """Return each horizon's training data with split assignments, computed in DuckDB."""
    return dict(
        iter(to_pandas(sql_result(query_name, data_dir)).groupby("horizon_hours"))
    )


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def ridge_predictions(
    train: pd.DataFrame, test: pd.DataFrame, label: str = LEVEL, features=FEATURES
) -> np.ndarray:
    """Fit ridge regression as least squares augmented with L2 penalty rows, and predict on ``test``."""
    x_train = train[list(features)].to_numpy()
    n_features = len(features)
    mean = x_train.mean(axis=0)
    scale = np.where(x_train.std(axis=0) < 1e-9, 1, x_train.std(axis=0))
    design_matrix = np.vstack(
        [(x_train - mean) / scale, math.sqrt(10) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        design_matrix,
        np.append(train[label] - train[label].mean(), np.zeros(n_features)),
    )[0]
    predictions = (
        train[label].mean() + (test[list(features)].to_numpy() - mean) / scale @ weights
    )
    return predictions + test.aqi.to_numpy() if label == DELTA else predictions


def compute_metrics(labels: pd.Series, predictions) -> dict[str, float]:
    errors = np.asarray(predictions) - labels.to_numpy()
    if labels.nunique() > 1:
        r2 = 1 - np.mean(errors**2) / labels.var(ddof=0)
    else:
        r2 = float(not errors.any()) if len(labels) > 1 else math.nan
    return {
        "rmse": math.sqrt(np.mean(errors**2)),
        "mae": np.mean(np.abs(errors)),
        "r2": r2,
    }


def compute_ridge_metrics(
    train: pd.DataFrame, test: pd.DataFrame, **options
) -> dict[str, float]:
    sizes = {"n_train": len(train), "n_test": len(test)}
    return {
        **sizes,
        **compute_metrics(test[LEVEL], ridge_predictions(train, test, **options)),
    }


def expected_forest_value(
    nodes: Sequence[Mapping], row: Mapping, known_features: Sequence[str]
) -> float:
    """Return the forest's expected prediction given ``known_features``, marginalizing over the others."""
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def evaluate_node(node: Mapping) -> float:
        if node.get("feature") is None:
            return node["leaf_value"]
        left, right = (
            nodes_by_id[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] in known_features:
            return evaluate_node(
                left if row[node["feature"]] <= node["threshold"] else right
            )
        return (
            evaluate_node(left) * left["cover"] + evaluate_node(right) * right["cover"]
        ) / node["cover"]

    return float(
        np.mean([evaluate_node(node) for node in nodes if node["node_no"] == 0])
    )


def shapley_values(nodes: Sequence[Mapping], row: Mapping) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of the features the forest uses."""
    used_features = sorted({node.get("feature") for node in nodes} - {None})
    subsets = [
        frozenset(combo)
        for size in range(len(used_features) + 1)
        for combo in itertools.combinations(used_features, size)
    ]
    subset_values = {
        subset: expected_forest_value(nodes, row, subset) for subset in subsets
    }
    contributions = dict.fromkeys(FEATURES, 0.0)
    for subset, name in itertools.product(subsets, used_features):
        if name not in subset:
            contributions[name] += (
                (subset_values[subset | {name}] - subset_values[subset])
                / len(used_features)
                / math.comb(len(used_features) - 1, len(subset))
            )
    return contributions
