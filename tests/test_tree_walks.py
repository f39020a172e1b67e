import numpy as np
import pandas as pd
import pyarrow as pa

from hazecast.models.trees import leaf_sums, link_trees
from tests.tree_tables import INPUT_FEATURES, predict_per_tree


def make_full_tree(tree_no, depth):
    """Yield the nodes of a synthetic full binary tree. Leaf values vary by tree; splits depend only on the node index."""
    n_splits = 2**depth - 1
    null_fields = dict.fromkeys(
        ["feature", "threshold", "left_no", "right_no", "leaf_value"]
    )
    for n in range(2 * n_splits + 1):
        split_fields = {
            "feature": INPUT_FEATURES[n % 3],
            "threshold": n % 5 + 2.0,
            "left_no": 2 * n + 1,
            "right_no": 2 * n + 2,
        }
        node_fields = (
            split_fields if n < n_splits else {"leaf_value": float(n * (tree_no + 1))}
        )
        yield null_fields | node_fields | {"tree_no": tree_no, "node_no": n, "cover": 1}


def test_leaf_sums_match_reference_across_tree_depths():
    feature_columns = np.random.default_rng(0).choice(
        [*range(9), np.nan, np.inf, -np.inf], size=(3, 2000)
    )
    nodes = [node for depth in range(10) for node in make_full_tree(depth, depth)]
    expected = predict_per_tree(
        nodes, pd.DataFrame(feature_columns.T, columns=INPUT_FEATURES)
    ).sum(axis=0)
    assert np.array_equal(
        leaf_sums(
            link_trees(pa.Table.from_pylist(nodes), INPUT_FEATURES), feature_columns
        ),
        [expected],
    )


def test_split_shared_by_small_trees_is_evaluated_once():
    accessed_features = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, feature_index):
            accessed_features.append(feature_index)
            return np.asarray(self)[feature_index]

    nodes = pa.Table.from_pylist(
        [node for tree_no in range(20) for node in make_full_tree(tree_no, 2)]
    )
    leaf_sums(
        link_trees(nodes, INPUT_FEATURES),
        np.tile(np.arange(9.0), (3, 1)).view(AccessTrackingArray),
    )
    assert sorted(accessed_features) == [0, 1, 2]
