"""Small synthetic training sets and brute-force reference helpers for validating the distributed tree learners."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

from hazecast.models.trials import Trial

INPUT_FEATURES = ("a", "b", "c")


def make_noisy_rows(n_rows: int, levels: int = 12, seed: int = 0) -> pd.DataFrame:
    """Generate three low-cardinality features (so each value gets its own bin) and a noisy label based on all three."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.integers(levels, size=(n_rows, 3)).astype(float), columns=INPUT_FEATURES
    )
    label = 100 + 5 * pdf.a - 40 * (pdf.b > 6) * (pdf.c < 5) + rng.normal(0, 15, n_rows)
    return pdf.assign(city_name="A", slot=np.arange(n_rows), target_24=label)


def make_trial(n_rows: int, **overrides) -> Trial:
    return Trial(
        24,
        f"slot < {n_rows}",
        "false",
        **{"features": INPUT_FEATURES, "n_train": n_rows, **overrides},
    )


def iter_candidate_splits(pdf: pd.DataFrame, min_rows: int) -> Iterator[np.ndarray]:
    """Yield the left-child row mask for every split with at least `min_rows` rows on each side."""
    for column in pdf[list(INPUT_FEATURES)].to_numpy().T:
        for threshold in np.unique(column):
            if min_rows <= (column <= threshold).sum() <= len(pdf) - min_rows:
                yield column <= threshold


def score(
    values: np.ndarray, weights: np.ndarray, *masks: np.ndarray, l2: float = 0.0
) -> float:
    return sum(
        (weights * values)[mask].sum() ** 2 / (weights[mask].sum() + l2)
        for mask in masks
    )


def walk_nodes(
    nodes: Sequence[Mapping], pdf: pd.DataFrame
) -> Iterator[tuple[Mapping, np.ndarray, int]]:
    """Traverse a node table, yielding each node, the positional indices of the rows that reach it, and its depth."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    columns = dict(pdf.items())
    stack = [(node, np.arange(len(pdf)), 0) for node in nodes if node["node_no"] == 0]
    while stack:
        node, row_indices, depth = entry = stack.pop()
        yield entry
        if node["feature"] is not None:
            left_mask = (
                columns[node["feature"]].to_numpy()[row_indices] <= node["threshold"]
            )
            for child_field, mask in (("left_no", left_mask), ("right_no", ~left_mask)):
                stack.append(
                    (
                        nodes_by_key[node["tree_no"], node[child_field]],
                        row_indices[mask],
                        depth + 1,
                    )
                )


def predict_per_tree(nodes: Sequence[Mapping], pdf: pd.DataFrame) -> np.ndarray:
    """Return each tree's leaf value for each row, as an array of shape (n_trees, n_rows)."""
    predictions = np.zeros((1 + max(node["tree_no"] for node in nodes), len(pdf)))
    for node, row_indices, _ in walk_nodes(nodes, pdf):
        predictions[node["tree_no"], row_indices] += node["leaf_value"] or 0
    return predictions
