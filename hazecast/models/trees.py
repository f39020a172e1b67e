"""Walking regression trees with a whole batch of rows at a time, inside tasks.

``columns`` holds one matrix row per feature. Results are sums over the trees, so that the results for
parts of a forest can simply be added.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this many nodes, trying every split on all rows is quicker than handing each node its own rows.
_SMALL_TREE_NODES = 127
_COMPARISON_CACHE_SIZE = 512


class Trees(NamedTuple):
    """Nodes as parallel arrays, in the order of their ``keys``. Children are positions and a leaf has feature -1."""

    keys: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def link_trees(nodes: pa.Table, features: Sequence[str]) -> Trees:
    """Turn a node table, in any order and with any node numbers, into arrays that can be walked."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree = nodes["tree_no"].to_numpy().astype(np.int64) << 32
    own, left, right = (
        tree + nodes[name].fill_null(0).to_numpy()
        for name in ("node_no", "left_no", "right_no")
    )
    return Trees(
        keys=own,
        roots=np.flatnonzero(own == tree),
        feature=pc.index_in(nodes["feature"], pa.array(features))
        .fill_null(-1)
        .to_numpy(),
        threshold=nodes["threshold"].to_numpy(),
        left=np.searchsorted(own, left),
        right=np.searchsorted(own, right),
        value=nodes["leaf_value"].to_numpy(),
        cover=nodes["cover"].to_numpy(),
    )


def find_leaves(
    trees: Trees, columns: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """The leaf that each of ``rows`` reaches from its node. Going level by level suits trees with few rows per leaf."""
    nodes, moving = nodes.copy(), np.arange(len(nodes))
    while len(moving := moving[trees.feature[nodes[moving]] >= 0]):
        at = nodes[moving]
        goes_left = columns[trees.feature[at], rows[moving]] <= trees.threshold[at]
        nodes[moving] = np.where(goes_left, trees.left[at], trees.right[at])
    return nodes


def _predict_small_tree(
    trees: Trees, root: int, n_rows: int, passes: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    values = []
    leaves = np.zeros(n_rows, np.uint8)
    pending = [(root, np.ones(n_rows, bool))]
    while pending:
        node, reaches = pending.pop()
        if trees.feature[node] < 0:
            leaves += reaches.view(np.uint8) * len(values)
            values.append(trees.value[node])
        elif np.count_nonzero(reaches):
            goes_left = reaches & passes(trees.feature[node], trees.threshold[node])
            pending += [
                (trees.left[node], goes_left),
                (trees.right[node], reaches ^ goes_left),
            ]
    return np.array(values).take(leaves)


def leaf_sums(trees: Trees, columns: np.ndarray) -> np.ndarray:
    """One result row: the values of the leaves that each row reaches. Small trees share their comparisons."""
    total = np.zeros(columns.shape[1])
    passes = lru_cache(_COMPARISON_CACHE_SIZE)(
        lambda feature, threshold: columns[feature] <= threshold
    )
    firsts, ends = (
        trees.keys.searchsorted(trees.keys[trees.roots] + limit)
        for limit in (-(2**31), 2**31)
    )
    for root, n_nodes in zip(trees.roots, ends - firsts):
        if n_nodes <= _SMALL_TREE_NODES:
            total += _predict_small_tree(trees, root, len(total), passes)
            continue
        pending = [(root, np.arange(columns.shape[1]))]
        while pending:
            node, rows = pending.pop()
            if trees.feature[node] < 0:
                total[rows] += trees.value[node]
            elif len(rows):
                goes_left = columns[trees.feature[node]][rows] <= trees.threshold[node]
                pending += [
                    (trees.left[node], rows[goes_left]),
                    (trees.right[node], rows[~goes_left]),
                ]
    return total[None, :]


def shapley_sums(trees: Trees, columns: np.ndarray) -> np.ndarray:
    """Result rows: the base value, the prediction, and each feature's exact Shapley value.

    This is the path-dependent game of Lundberg, Erion and Lee (2018), taken leaf by leaf. All that a
    leaf needs to know of a row is on which of its path's features the row strays from the path. That
    is one bit per feature, so a leaf is solved once per bit pattern and rows look their pattern up.
    Trees that begin with the same splits are walked together, and their leaves on one path share that lookup.
    """
    n_rows = columns.shape[1]
    base, credit = 0.0, np.zeros(columns.shape)
    rules: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    pending = [([(root, {}) for root in trees.roots], np.zeros(1, dtype=np.uint8))]
    while pending:
        alike, strays = pending.pop()
        leaves, splits = [], defaultdict(list)
        for node, shares in alike:
            feature = trees.feature[node]
            (splits[feature, trees.threshold[node]] if feature >= 0 else leaves).append(
                (node, shares)
            )
        for (feature, threshold), parents in splits.items():
            bit = 1 << [*parents[0][1], feature].index(feature)
            goes_left = (columns[feature] <= threshold) * np.min_scalar_type(bit).type(
                bit
            )
            for side, leaves_path in (
                (trees.left, goes_left ^ bit),
                (trees.right, goes_left),
            ):
                children = []
                for node, shares in parents:
                    share = (
                        shares.get(feature, 1.0)
                        * trees.cover[side[node]]
                        / trees.cover[node]
                    )
                    children.append((side[node], {**shares, feature: share}))
                pending.append((children, strays | leaves_path))
        if not leaves:
            continue
        path, table = list(leaves[0][1]), 0.0
        if len(path) not in rules:
            rules[len(path)] = np.polynomial.legendre.leggauss(len(path) // 2 + 1)
        if 2 ** len(path) <= min(n_rows, 1024):
            patterns = np.arange(2 ** len(path))
            strays = strays.astype(np.intp)
        else:
            patterns, strays = np.unique(strays.astype(np.int64), return_inverse=True)
        for node, shares in leaves:
            path_shares = np.array(list(shares.values()))
            base += trees.value[node] * path_shares.prod()
            table += trees.value[node] * _unit_leaf_shap_values(
                path_shares, patterns, *rules[len(path)]
            )
        for feature, by_pattern in zip(path, table):
            credit[feature] += by_pattern.take(strays)
    return np.vstack([np.full(n_rows, base), leaf_sums(trees, columns), credit])


def _unit_leaf_shap_values(
    shares: np.ndarray, patterns: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Shapley values, per path feature and pattern, of a leaf with value 1.

    The leaf's worth is a product with one factor per feature: its share of the cover while the feature
    is unknown, and 1 or 0 once it is known. A feature's Shapley value is the change in its own factor
    times the integral of the other factors as they all move from unknown to known (Owen, 1972). That
    is a polynomial, which the Gauss-Legendre ``points`` and ``weights`` integrate exactly.
    """
    change = 1 - (patterns >> np.arange(len(shares))[:, None] & 1) - shares[:, None]
    factors = shares[:, None, None] + change[:, :, None] * ((points + 1) / 2)
    return change * ((factors.prod(axis=0) / factors) @ (weights / 2))
