"""Distributed connected components for graphs too large for a single machine (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import salted_join
from hazecast.sources.scratch import materialize, materialize_small

EDGES_PER_TASK = 500_000


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract edges into stars that connect each node to the smallest node reachable from it."""
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _relink_to_min_neighbour(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = salted_join(links, min_neighbours, "root", ["node"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    Each iteration hash-partitions the edges by their larger endpoint into groups of about ``links_per_task``,
    contracts each group into stars and shortens the paths between groups. Every iteration is materialized, so losing
    an executor does not recompute earlier iterations.

    Args:
        links: Undirected edges as two long columns, in any order.
    """
    oriented_edges = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    links = materialize_small(oriented_edges, "links")
    n_edges = links.count()
    while True:
        n_groups = n_edges // links_per_task + 1
        groups = links.withColumn(
            "group", F.pmod(F.xxhash64("node"), F.lit(n_groups))
        ).groupBy("group")
        stars = materialize(
            groups.applyInArrow(_contract_edges, "node long, root long"), "stars"
        )
        if n_groups == 1 or _has_converged(stars):
            return stars
        links = _relink_to_min_neighbour(stars)
        n_edges = stars.count()
