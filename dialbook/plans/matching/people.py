"""Detection of duplicate employee records and shared households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.addresses import has_zip_code, extract_zip_code
from dialbook.functions.text import compact_key
from dialbook.operators.components import connected_components
from dialbook.operators.edit_distance import (
    find_one_edit_pairs,
    filter_one_edit_candidates,
)
from dialbook.operators.joins import join_lookup, join_many_to_many, join_summary
from dialbook.sources.tables import read_table
from dialbook.workspace import stage


def probable_duplicates(personal: DataFrame) -> DataFrame:
    """Find pairs of ids with the same zip code and names within edit distance 1.

    Case and whitespace are ignored. Names are matched once per distinct spelling, and only the
    matches are expanded to ids, which avoids generating non-matching id pairs.
    """
    normalized = (
        personal.filter(F.col("id").isNotNull() & has_zip_code(F.col("address")))
        .filter(F.col("name").rlike(r"\S"))
        .select(
            compact_key(extract_zip_code(F.col("address"))).alias("zip_code"),
            compact_key(F.col("name")).alias("name"),
            "id",
        )
    )
    candidates = stage(
        filter_one_edit_candidates(stage(normalized), "name", ["zip_code"])
    )
    spellings = stage(candidates.groupBy("zip_code", "name").count())
    exact_matches = spellings.filter("count > 1").selectExpr(
        "zip_code", "name", "name", "0"
    )
    fuzzy_matches = find_one_edit_pairs(spellings, "name", ["zip_code"]).selectExpr(
        "one.zip_code", "one.name", "other.name AS other_name", "1 AS distance"
    )
    matched = stage(
        join_lookup(
            candidates, fuzzy_matches.union(exact_matches), ["zip_code", "name"]
        )
    )
    other_candidates = candidates.toDF("zip_code", "other_name", "other_id")
    return (
        join_many_to_many(matched, other_candidates, ["zip_code", "other_name"])
        .filter("id < other_id OR (id > other_id AND distance > 0)")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "distance",
        )
        .groupBy("id", "other_id")
        .agg(F.min("distance").alias("distance"))
    )


def address_groups(residences: DataFrame) -> DataFrame:
    """Return ids that are transitively linked by shared addresses, with their group id and size.

    Each resident is linked only to the lowest id at the address. This keeps the edge count linear:
    an office with a million employees adds a million edges.

    :param residences: rows of ``id`` and ``address``; addresses without a zip code are ignored.
    """
    address = F.col("address")
    normalized = stage(
        residences.filter(F.col("id").isNotNull() & has_zip_code(address)).select(
            compact_key(address).alias("address"), "id"
        )
    )
    id_ranges = normalized.groupBy(address).agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    edges = join_summary(normalized, id_ranges.filter("lowest < highest"), ["address"])
    members = connected_components(edges.select("id", "lowest"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(members, groups, ["component"])
    return grouped.select(F.col("node").alias("id"), "group_id", "group_size")


def duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate employee ids, to prevent duplicate bonus payments.

    Returns one row per pair of ids, lower id first. ``distance`` is the name edit distance, 0 or 1.
    """
    return probable_duplicates(read_table(spark, data_dir, "employee_personal"))


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that share a current or past address, indicating a household or a duplicate.

    Uses addresses from both the personal table and the change feed, ignoring case and whitespace.
    ``group_id`` is the lowest id in the group. Ids with no shared address are excluded.
    """
    stored_addresses = read_table(spark, data_dir, "employee_personal").select(
        "id", "address"
    )
    feed_addresses = read_table(spark, data_dir, "personal_feed").select(
        "id", "address"
    )
    return address_groups(stored_addresses.union(feed_addresses))
