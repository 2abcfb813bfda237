"""Modularity-based community detection for weighted bipartite graphs (Barber, 2007).

With the right nodes' communities fixed, each left node can be assigned its best community
independently, using one join and one aggregation. Node moves alone converge to very small
communities, so whole communities are merged between assignment steps. Weights are integers and
tie-breaking is by label, so the result is independent of row order.

Each left node is stored with its weighted links to communities (``ties``). An iteration shuffles
these links twice: once to apply the merges and once to regroup by node. The number of links shrinks
as communities merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.workspace import release, restage, stage

# A left node above this degree is a hub, and is split into rows of about this many links each.
_TIES_PER_ROW = 2**12


def detect_bipartite_communities(
    edges: DataFrame, min_gain: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right nodes, each with its ``degree`` and ``community``.

    :param edges: a materialized DataFrame with one row per ``left`` and ``right`` pair and its
        ``weight``. Right nodes are integers, and each starts in its own community.
    :param min_gain: stop merging once an iteration improves modularity by no more than this.
    """
    total = float(edges.agg(F.sum("weight")).first()[0] or 1)
    right_nodes = stage(
        _compute_degrees(edges, "right").withColumn("community", F.col("right"))
    )
    volumes = stage(right_nodes.selectExpr("community", "degree AS volume"))
    hubs = stage(
        _compute_degrees(edges, "left").filter(F.col("degree") > _TIES_PER_ROW)
    )
    ties = join_lookup(
        edges.withColumnRenamed("right", "community"), volumes, ["community"]
    )
    ties = join_lookup(
        ties, hubs.toDF("left", "hub_degree"), ["left"], "left", keys_from=edges
    )
    parts = stage(_collect_node_links(ties, total))
    nodes, modularity = _assign_best_communities(parts, total)
    while True:
        moves = _build_moves(volumes, _find_merge_targets(nodes, volumes, total))
        merged_parts = stage(
            _collect_node_links(
                _apply_moves(_explode_links(parts, "left", "hub_degree"), moves), total
            )
        )
        merged_nodes, merged_modularity = _assign_best_communities(merged_parts, total)
        gain = merged_modularity - modularity
        if gain >= 0:
            release(parts)
            parts, nodes = merged_parts, merged_nodes
            right_nodes = restage(
                right_nodes, _apply_moves(right_nodes, moves.drop("volume"))
            )
        if gain <= min_gain:
            return (
                _distinct_left_nodes(nodes).select("left", "degree", "community"),
                right_nodes,
            )
        volumes = restage(moves, moves.filter("community = host").drop("host"))
        modularity = merged_modularity


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return _sum_weights(edges, side).withColumnRenamed("weight", "degree")


def _sum_weights(edges: DataFrame, *key: str) -> DataFrame:
    return edges.groupBy(*key).agg(F.sum("weight").alias("weight"))


def _apply_moves(members: DataFrame, moves: DataFrame) -> DataFrame:
    with_targets = join_lookup(members, moves, ["community"])
    return with_targets.withColumn("community", F.col("host")).drop("host")


def _collect_node_links(ties: DataFrame, total: float) -> DataFrame:
    """Return one row per left node or hub part, with its links (``ties``) and the ``best`` one.

    The best community maximizes ``gain``, the node's link weight minus its expected weight.
    """
    part = F.expr(f"pmod(xxhash64(community), hub_degree div {_TIES_PER_ROW} + 1)")
    node_key = ["left", "part", "hub_degree"]
    parts = (
        _sum_weights(
            ties.withColumn("part", part).repartition(*node_key),
            *node_key,
            "community",
            "volume",
        )
        .groupBy(*node_key)
        .agg(
            F.coalesce("hub_degree", F.sum("weight")).alias("degree"),
            F.collect_list(F.struct("community", "weight", "volume")).alias("ties"),
        )
    )
    gains = F.transform(
        "ties",
        lambda link: F.struct(
            (link["weight"] - link["volume"] / total * F.col("degree")).alias("gain"),
            link["community"].alias("community"),
        ),
    )
    links_without_volume = F.transform("ties", lambda link: link.dropFields("volume"))
    return parts.withColumns(
        {"best": F.array_max(gains), "ties": links_without_volume}
    ).drop("part")


def _explode_links(parts: DataFrame, *keep_cols: str) -> DataFrame:
    return parts.select(*keep_cols, F.inline("ties"))


def _distinct_left_nodes(nodes: DataFrame) -> DataFrame:
    """Return one row per left node. Only one part of a hub has ``home`` as its best community."""
    return nodes.filter("best.community = home").select("left", "degree", "best.*")


def _assign_best_communities(parts: DataFrame, total: float) -> tuple[DataFrame, float]:
    """Set ``home`` to each left node's best community, and return the nodes and the modularity."""
    non_hubs = parts.filter("hub_degree IS NULL")
    hub_parts = parts.filter("hub_degree IS NOT NULL")
    hub_communities = stage(
        hub_parts.groupBy("left").agg(F.max("best")["community"].alias("home"))
    )
    nodes = non_hubs.withColumn("home", F.col("best.community"))
    nodes = nodes.union(join_lookup(hub_parts, hub_communities, ["left"]))
    (total_gain,) = (
        _distinct_left_nodes(nodes)
        .agg(F.sum(F.col("gain").cast("decimal(38,9)")))
        .first()
    )
    return nodes, float(total_gain or 0) / total


def _find_merge_targets(
    nodes: DataFrame, volumes: DataFrame, total: float
) -> DataFrame:
    """Return the merge target (``host``) for each ``community`` being merged.

    Two communities merge if they are each other's best partner, along with any community whose
    best partner is one of the two. Merge gain is symmetric, so each pair is scored once.
    """
    pair_exprs = [
        "least(home, community) AS community",
        "greatest(home, community) AS partner",
    ]
    cross_links = (
        _explode_links(nodes, "home")
        .filter("home != community")
        .selectExpr(*pair_exprs, "weight")
    )
    links = stage(_sum_weights(cross_links, "community", "partner"))
    left_degrees = (
        _distinct_left_nodes(nodes)
        .groupBy("community")
        .agg(F.sum("degree").alias("degree"))
    )
    sizes = stage(volumes.join(left_degrees, "community", "left").fillna(0, "degree"))

    with_sizes = join_lookup(
        links, sizes.toDF("community", "own_in", "own_out"), ["community"]
    )
    with_sizes = join_lookup(
        with_sizes,
        sizes.toDF("partner", "their_in", "their_out"),
        ["partner"],
        keys_from=links,
    )
    expected_weight = (
        F.expr("double(own_out) * their_in + double(their_out) * own_in") / total
    )
    both_directions = (
        "stack(2, community, partner, partner, community) AS (community, partner)"
    )
    # Use a symmetric tie-breaker so that equal gains still produce mutual pairs.
    best_partner = F.max(F.struct("gain", F.expr("community ^ partner"), "partner"))[
        "partner"
    ]
    proposals = stage(
        with_sizes.withColumn("gain", F.col("weight") - expected_weight)
        .filter("gain > 0")
        .selectExpr(both_directions, "gain")
        .groupBy("community")
        .agg(best_partner.alias("partner"))
    )
    mutual_pairs = proposals.join(
        proposals.toDF("partner", "community"), proposals.columns, "left_semi"
    )
    targets = mutual_pairs.select(
        "partner", F.least("community", "partner").alias("host")
    )
    release(links)
    release(sizes)
    return restage(
        proposals, join_lookup(proposals, targets, ["partner"]).drop("partner")
    )


def _build_moves(volumes: DataFrame, targets: DataFrame) -> DataFrame:
    """Map each ``community`` to its ``host`` and merged ``volume``, releasing both inputs."""
    with_targets = volumes.join(targets, "community", "left")
    with_targets = restage(
        targets, with_targets.withColumn("host", F.coalesce("host", "community"))
    )
    release(volumes)
    merged_volumes = with_targets.groupBy("host").agg(F.sum("volume").alias("volume"))
    return restage(
        with_targets, join_lookup(with_targets.drop("volume"), merged_volumes, ["host"])
    )
