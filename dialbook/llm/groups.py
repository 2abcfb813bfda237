"""Group linked near-duplicates into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.components import connected_components
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage


def min_member_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's smallest member as ``first_of_group``.

    :param nodes: two columns: a unique bigint node id and the smallest member the node represents.
    :param edges: two columns of node ids.
    """
    components = stage(
        connected_components(edges).join(nodes.toDF("node", "member"), "node")
    )
    min_members = stage(
        components.groupBy("component").agg(F.min("member").alias("first_of_group"))
    )
    return join_lookup(
        components.select("node", "component"), min_members, ["component"]
    ).drop("component")
