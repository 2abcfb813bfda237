"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Counting is the only operation across baskets, and it is partially aggregated before the shuffle.
Spark's FP-growth would instead build a tree of all baskets containing an item in a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.session import shuffle_partitions
from dialbook.workspace import materialize, stage


def count_items(basket_items: DataFrame) -> DataFrame:
    """Count ``baskets`` per ``item`` from distinct (basket, item) rows and stage the result."""
    return stage(basket_items.groupBy("item").agg(F.count("*").alias("baskets")))


def find_frequent_itemsets(
    basket_items: DataFrame,
    item_counts: DataFrame,
    min_baskets: int,
    max_size: int | None = None,
) -> DataFrame:
    """Return sorted sets of two or more ``items`` with support (``baskets``) >= ``min_baskets``.

    Only frequent itemsets are extended, and only by an item that forms a frequent pair with their
    last item. Each basket is collected into one row, bounded by the number of frequent items.

    :param basket_items: distinct rows of ``basket`` and ``item``.
    :param item_counts: the output of :func:`count_items`.
    :param max_size: maximum itemset size, or None for no limit.
    """
    is_frequent = F.col("baskets") >= min_baskets
    baskets = materialize(
        join_lookup(
            basket_items, item_counts.filter(is_frequent), ["item"], "left_semi"
        )
        .repartition(shuffle_partitions(basket_items.sparkSession), "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("held"))
        .drop("basket")
    )
    candidates = baskets.selectExpr(
        "held", "posexplode(held) AS (place, item)"
    ).selectExpr("held", "place", "array(item) AS items")
    levels: list[DataFrame] = []
    while True:
        candidates = _extended(candidates)
        if levels:
            with_last_pair = candidates.withColumn("pair", F.slice("items", -2, 2))
            frequent_pairs = levels[0].select(F.col("items").alias("pair"))
            candidates = join_lookup(
                with_last_pair, frequent_pairs, ["pair"], "left_semi"
            ).drop("pair")
        level = stage(
            candidates.groupBy("items")
            .agg(F.count("*").alias("baskets"))
            .filter(is_frequent)
        )
        levels.append(level)
        if len(levels) + 1 == max_size or level.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        candidates = join_lookup(candidates, level, ["items"], "left_semi")


def _extended(candidates: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for every later item in its basket."""
    later_items_expr = "posexplode(slice(held, place + 2, size(held))) AS (step, item)"
    return candidates.selectExpr("*", later_items_expr).selectExpr(
        "held", "place + 1 + step AS place", "concat(items, array(item)) AS items"
    )
