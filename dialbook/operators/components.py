"""Iterative graph algorithms: connected components and root finding in a forest."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.workspace import release, restage, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` that is linked to another with a representative of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each pass ranks the nodes by a
    new hash and merges every node into its leader, the first-ranked node reachable within a batch
    of edges. The graph then contracts to the edges between leaders. Even a long chain needs only
    a logarithmic number of passes, and no component is ever collected into a single task.

    :param links: undirected edges, as two non-null bigint columns.
    """
    edges = stage(_distinct_edges(links))
    leaders_by_pass: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = stage(_choose_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        relabeled = join_lookup(edges, leaders, ["node"])
        other_leaders = leaders.toDF("other", "other_leader")
        relabeled = join_lookup(relabeled, other_leaders, ["other"], keys_from=edges)
        edges = restage(
            edges, _distinct_edges(relabeled.select("leader", "other_leader"))
        )

    labels = leaders_by_pass.pop() if leaders_by_pass else edges
    for leaders in reversed(leaders_by_pass):
        propagated = join_lookup(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = restage(
            labels, propagated.selectExpr("node", "coalesce(label, leader) AS label")
        )
        release(leaders)
    return labels.toDF("node", "component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` that has a parent, with the ``root`` of its tree.

    Uses pointer jumping: each pass points nodes at their grandparents, halving every tree's depth.

    :param parents: two columns, a node and its only parent, without cycles.
    """
    pointers = stage(parents.toDF("node", "root"))
    while True:
        jumps = join_lookup(
            pointers, pointers.toDF("root", "further"), ["root"], "left"
        )
        if jumps.where(F.col("further").isNotNull()).isEmpty():
            return pointers
        pointers = restage(
            pointers, jumps.selectExpr("node", "coalesce(further, root) AS root")
        )


def _distinct_edges(links: DataFrame) -> DataFrame:
    ordered = links.toDF("a", "b").selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS other"
    )
    return ordered.where("node != other").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``leader`` that each ``node`` merges into. ``seed`` is the pass number."""
    ranked = edges.selectExpr(
        "*", f"xxhash64(node, {seed}) AS rank", f"xxhash64(other, {seed}) AS other_rank"
    )

    def find_batch_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["node"], batch["other"]])
            ranks = np.concatenate([batch["rank"], batch["other_rank"]])
            nodes = pd.Index(endpoints[np.argsort(ranks)]).unique()
            edge_indices = nodes.get_indexer(endpoints).reshape(2, -1)
            parents = np.arange(len(nodes))
            while np.diff(roots := parents[edge_indices], axis=0).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
            yield pd.DataFrame({"node": nodes, "leader": nodes[parents]})

    return (
        ranked.mapInPandas(find_batch_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader"))
    )
