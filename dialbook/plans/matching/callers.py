"""Caller similarity and sales territories based on shared customers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.communities import detect_bipartite_communities
from dialbook.operators.joins import join_lookup
from dialbook.operators.set_similarity import find_similar_sets
from dialbook.sources.tables import read_table
from dialbook.workspace import stage


def _select_caller_companies(sales: DataFrame) -> DataFrame:
    return sales.filter(all_not_null(["caller_id", "company"])).select(
        "caller_id", "company"
    )


def find_similar_portfolios(
    sales: DataFrame, threshold: Fraction = Fraction(1, 2), min_companies: int = 4
) -> DataFrame:
    """Find all caller pairs whose company sets have Jaccard similarity >= ``threshold``."""
    portfolios = _select_caller_companies(sales).distinct().toDF("set", "element")
    pairs = find_similar_sets(portfolios, threshold, min_companies)
    return pairs.toDF("caller_id", "other_id", "shared_companies", "similarity")


def territories(sales: DataFrame) -> DataFrame:
    """Assign each caller and company a territory by community detection on the sales graph.

    Company names are hashed to reduce the size of the repeated shuffles.
    """
    caller_companies = _select_caller_companies(sales)
    company_hash = F.xxhash64("company").alias("right")
    edges = stage(
        caller_companies.groupBy(F.col("caller_id").alias("left"), company_hash).agg(
            F.count("*").alias("weight")
        )
    )
    caller_communities, hash_communities = detect_bipartite_communities(edges)
    company_counts = (
        caller_companies.groupBy("company").count().select("*", company_hash)
    )
    company_communities = join_lookup(company_counts, hash_communities, ["right"])
    return (
        caller_communities.selectExpr("'caller'", "string(left)", "degree", "community")
        .union(
            company_communities.selectExpr("'company'", "company", "count", "community")
        )
        .toDF("kind", "member", "sale_count", "territory")
    )


def similar_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of callers with overlapping customers, who could cover for each other.

    Returns every pair with a Jaccard ``similarity`` of at least 0.5, among callers with four or
    more companies.
    """
    return find_similar_portfolios(read_table(spark, data_dir, "employee_sales"))


def sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster callers and companies into territories so that most sales stay within a territory.

    Returns one row per caller and per company, distinguished by ``kind``. ``territory`` is an
    opaque label that is only meaningful for equality comparisons.
    """
    return territories(read_table(spark, data_dir, "employee_sales"))
