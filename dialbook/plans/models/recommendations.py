"""Next-product recommendations for each company.

The item-to-item weight measures how much more often two products share a basket than expected from
their popularity alone. Unlike raw co-occurrence, this avoids a bias towards best sellers. Weights
are stored as a sparse table and scoring is a join, regardless of catalogue size. The joined rows
(votes) far outnumber the purchases, so they are aggregated within each task and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.itemsets import find_frequent_itemsets, count_items
from dialbook.operators.joins import join_lookup, join_many_to_many
from dialbook.operators.ranking import top_n_per_group
from dialbook.operators.running import running_sum, with_running_aggregates
from dialbook.plans.insights.baskets import basket_contents
from dialbook.session import shuffle_partitions
from dialbook.sources.tables import read_table
from dialbook.workspace import restage, stage

# Approximate number of votes a task holds in memory at a time.
_VOTES_PER_BATCH = 2**20


def recommend_products(
    sales: DataFrame, top_n: int = 5, penalty: float = 100.0
) -> DataFrame:
    """Return the ``top_n`` products that each company hasn't bought, ranked by ``position``.

    Falls back to the most popular products when a company has too few scored candidates.

    :param penalty: shrinkage term that reduces the influence of products with few purchases.
    """
    raw_contents = stage(basket_contents(sales))
    catalogue = _build_product_index(count_items(raw_contents))
    products = catalogue.select("product", "item")
    counts = catalogue.select("item", "baskets")
    indexed = join_lookup(raw_contents.toDF("basket", "product"), products, ["product"])
    contents = restage(raw_contents, indexed.drop("product"))

    batches = _assign_basket_batches(
        contents, counts, _compute_item_weights(contents, counts, penalty), top_n
    )
    candidates = join_lookup(
        stage(_get_top_candidates(*batches, top_n)), products, ["item"]
    )
    order = [
        F.desc("score"),
        F.when(F.col("is_best_seller"), F.col("item")).asc_nulls_last(),
    ]
    ranked = top_n_per_group(candidates, ["basket"], [*order, "product"], top_n)
    return ranked.selectExpr("basket AS company", "position", "product AS product_sold")


def _build_product_index(counts: DataFrame) -> DataFrame:
    """Assign each ``product`` a zero-based ``item`` index, ordered by ``baskets`` descending."""
    ranked = with_running_aggregates(
        counts, [], [F.desc("baskets"), "item"], {"place": running_sum(F.lit(1))}
    )
    return stage(ranked.selectExpr("item AS product", "place AS item", "baskets"))


def _compute_item_weights(
    contents: DataFrame, counts: DataFrame, penalty: float
) -> DataFrame:
    """Compute the positive weights from ``item`` to ``other``, as integers scaled by 1e9.

    Integer sums are exact, so scores don't depend on summation order.
    """
    pairs = find_frequent_itemsets(
        contents, counts, min_baskets=1, max_size=2
    ).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (item, other)", "baskets"
    )
    totals = stage(
        pairs.groupBy("item").agg(F.sum("baskets").cast("double").alias("own"))
    )
    grand_total = totals.agg(F.sum("own")).first()[0] or 1.0
    joined = join_lookup(pairs, totals, ["item"])
    joined = join_lookup(
        joined, totals.toDF("other", "theirs"), ["other"], keys_from=pairs
    )
    excess = F.col("baskets") - F.col("own") * F.col("theirs") / grand_total
    weight = F.ceil(excess / (F.col("own") + penalty) * 1e9)
    return stage(
        joined.select("item", "other", weight.alias("weight")).filter("weight > 0")
    )


def _assign_basket_batches(
    contents: DataFrame, counts: DataFrame, weights: DataFrame, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition baskets into batches, and join each ``batch`` to the weights of its items."""
    fanout = join_lookup(counts, weights.groupBy("item").count(), ["item"], "left")
    (num_votes,) = fanout.selectExpr(
        f"sum(baskets * (zeroifnull(count) + 1 + {top_n}))"
    ).first()
    batch = F.pmod(F.xxhash64("basket"), (num_votes or 0) // _VOTES_PER_BATCH + 1)
    batch_items = stage(contents.select(batch.alias("batch"), "item").distinct())
    batch_items = batch_items.repartition(
        shuffle_partitions(batch_items.sparkSession), "batch"
    )
    return contents.withColumn("batch", batch), join_many_to_many(
        batch_items, weights, ["item"]
    )


def _get_top_candidates(
    contents: DataFrame, weights: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` unpurchased items per ``basket`` by ``score``, including ties.

    Enough best sellers are added as zero-weight fallbacks to guarantee ``top_n`` unpurchased items.
    """

    def score_batch(purchases: pa.Table, batch_weights: pa.Table) -> pa.Table:
        encoded = purchases["basket"].combine_chunks().dictionary_encode()
        purchases = pa.table(
            {"basket": encoded.indices.cast("int64"), "item": purchases["item"]}
        )
        fallback_counts = np.bincount(purchases["basket"].to_numpy()) + top_n
        basket_ids = np.repeat(np.arange(len(fallback_counts)), fallback_counts)
        ranks = (
            np.arange(len(basket_ids))
            - (fallback_counts.cumsum() - fallback_counts)[basket_ids]
        )
        best_sellers = pa.table(
            {"basket": basket_ids, "other": ranks, "weight": 0 * ranks}
        )

        votes = purchases.join(
            batch_weights.drop("batch"), "item", join_type="inner", use_threads=False
        )
        candidates = (
            pa.concat_tables([votes.select(best_sellers.column_names), best_sellers])
            .group_by(["basket", "other"], use_threads=False)
            .aggregate([("weight", "sum")])
            .rename_columns({"weight_sum": "score"})
            .join(
                purchases,
                ["basket", "other"],
                ["basket", "item"],
                "left anti",
                use_threads=False,
            )
            .sort_by([("basket", "ascending"), ("score", "descending")])
        )
        basket, item, score = (
            candidates[name].to_numpy() for name in ("basket", "other", "score")
        )
        sizes = np.bincount(basket)
        cutoff_idx = sizes.cumsum() - sizes + np.minimum(sizes, top_n) - 1
        is_top_n = score >= score[cutoff_idx[basket]]
        basket = basket[is_top_n]
        item = item[is_top_n]
        score = score[is_top_n]
        columns = [
            encoded.dictionary.take(basket),
            item,
            score,
            item < fallback_counts[basket],
        ]
        return pa.table(columns, ["basket", "item", "score", "is_best_seller"])

    schema = "basket string, item bigint, score bigint, is_best_seller boolean"
    return (
        contents.groupBy("batch")
        .cogroup(weights.groupBy("batch"))
        .applyInArrow(score_batch, schema)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per company for its caller to offer.

    The model is trained on stored sales only. ``bought_later`` flags the recommendations that
    appear as purchases in the sales feed.
    """
    later_purchases = basket_contents(
        read_table(spark, data_dir, "sales_feed")
    ).selectExpr("basket AS company", "item AS product_sold", "true AS bought_later")
    recommendations = recommend_products(read_table(spark, data_dir, "employee_sales"))
    labelled = recommendations.join(
        later_purchases, ["company", "product_sold"], "left"
    )
    return labelled.select(*recommendations.columns, "bought_later").fillna(
        {"bought_later": False}
    )
