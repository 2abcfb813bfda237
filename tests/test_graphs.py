"""Tests for connected components, tree roots and community detection on graphs of known structure."""

from collections import defaultdict
from itertools import pairwise

from dialbook.operators import communities
from dialbook.operators.communities import detect_bipartite_communities
from dialbook.operators.components import connected_components, find_roots
from dialbook.session import overridden
from dialbook.workspace import stage
from tests.helpers import assert_same_rows, measure_io_bytes, make_df, collect_sorted


def collect_components(labels_df):
    nodes_by_label = defaultdict(list)
    for node, label in collect_sorted(labels_df):
        nodes_by_label[label].append(node)
    return sorted(nodes_by_label.values())


def test_components_span_batches_and_tasks(spark, as_if_large):
    chain = list(range(300))
    star = list(range(1000, 1200))
    ring = [-3, -2, -1]
    edges = [
        *pairwise(chain),
        *[(leaf, 1100) for leaf in star],
        *pairwise([*ring, -3, -2]),
    ]
    edges += [(5000, 5000), (-(2**63), 2**63 - 1)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labels_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert collect_components(labels_df) == [[-(2**63), 2**63 - 1], ring, chain, star]


def test_find_roots_maps_each_node_to_its_root(spark):
    parents = [*pairwise("abcdefg"), ("x", "z"), ("y", "z")]
    expected = [*[(node, "g") for node in "abcdef"], ("x", "z"), ("y", "z")]
    assert_same_rows(
        find_roots(make_df(spark, parents, "node string, parent string")), expected
    )


def test_planted_communities_are_recovered(spark):
    blocks = [list(range(start, start + 4)) for start in (0, 10, 20)]
    edges = [(left, right, 3) for block in blocks for left in block for right in block]
    edges += [(0, 10, 1), (11, 21, 1), (22, 2, 1)]
    sides = detect_bipartite_communities(
        make_df(spark, edges, "left bigint, right bigint, weight bigint")
    )
    for side_df in sides:
        assert collect_components(side_df.drop("degree")) == blocks


def test_splitting_high_degree_nodes_across_rows_preserves_communities(
    spark, monkeypatch
):
    edges = [
        (left, (left + step) % 12, 3 - step) for left in range(12) for step in range(3)
    ]
    edges += [(99, right, 1 + right % 5) for right in range(12)]
    edges = make_df(spark, edges, "left bigint, right bigint, weight bigint")
    expected = [
        collect_sorted(side_df) for side_df in detect_bipartite_communities(edges)
    ]
    monkeypatch.setattr(communities, "_TIES_PER_ROW", 6)
    assert [
        collect_sorted(side_df) for side_df in detect_bipartite_communities(edges)
    ] == expected


def test_community_detection_io_per_edge_is_bounded(spark, as_if_large, tmp_path):
    endpoints_df = spark.range(60_000).selectExpr(
        "id % 20000 AS left", "xxhash64(id % 200, pmod(hash(id), 12)) AS right"
    )
    edges_df = stage(
        endpoints_df.groupBy("left", "right").count().toDF("left", "right", "weight")
    )
    assert (
        measure_io_bytes(
            spark, tmp_path, lambda: detect_bipartite_communities(edges_df)
        )
        < 270 * edges_df.count()
    )
