"""Market basket analysis. A company's basket is the set of all products it has bought."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.itemsets import find_frequent_itemsets, count_items
from dialbook.operators.joins import join_lookup
from dialbook.sources.tables import read_table
from dialbook.workspace import materialize


def basket_contents(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null company and product pairs as ``basket`` and ``item``."""
    valid_sales = sales.filter(all_not_null(["company", "product_sold"]))
    return valid_sales.selectExpr(
        "company AS basket", "product_sold AS item"
    ).distinct()


def pair_affinity(sales: DataFrame, min_companies: int = 5) -> DataFrame:
    """Compute confidence and lift for each frequent product pair, in both directions."""
    basket_items = materialize(basket_contents(sales))
    basket_count = basket_items.select("basket").distinct().count()
    item_counts = count_items(basket_items)
    pairs = find_frequent_itemsets(
        basket_items, item_counts, min_companies, max_size=2
    ).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (product, other_product)",
        "baskets AS companies",
    )
    pairs = join_lookup(pairs, item_counts.toDF("product", "buyers"), ["product"])
    pairs = join_lookup(
        pairs, item_counts.toDF("other_product", "other_buyers"), ["other_product"]
    )
    confidence = F.col("companies") / F.col("buyers")
    return pairs.select(
        "product",
        "other_product",
        "companies",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("other_buyers")).alias("lift"),
    )


def product_bundles(
    sales: DataFrame, min_percent: float = 2, min_companies: int = 10
) -> DataFrame:
    """Find itemsets of any size whose support meets both ``min_percent`` and ``min_companies``."""
    basket_items = materialize(basket_contents(sales))
    basket_count = basket_items.select("basket").distinct().count()
    min_support_count = max(
        min_companies, math.ceil(Fraction(str(min_percent)) * basket_count / 100)
    )
    return find_frequent_itemsets(
        basket_items, count_items(basket_items), min_support_count
    ).select(
        F.array_join("items", " | ").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("companies"),
        (F.col("baskets") / basket_count).alias("support"),
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that the same companies tend to buy, to help callers cross-sell.

    ``confidence`` is the share of a product's buyers that also bought the other product. ``lift``
    divides it by that share among all companies. Pairs need at least five buyers in common.
    """
    return pair_affinity(read_table(spark, data_dir, "employee_sales"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets to propose as product bundles.

    A set of any size qualifies if at least 2 percent of companies, and at least 10, bought it all.
    """
    return product_bundles(read_table(spark, data_dir, "employee_sales"))
