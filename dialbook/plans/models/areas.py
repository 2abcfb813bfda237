"""Prediction of a caller's department from the products they sell."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.joins import join_lookup
from dialbook.operators.ranking import first_row_per_group
from dialbook.sources.tables import read_table
from dialbook.workspace import stage

# Callers whose id is a multiple of this are held out from training to measure accuracy.
HOLDOUT_MODULUS = 5


def predicted_areas(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Predict areas with naive Bayes for holdout callers and callers without exactly one area.

    Features are the distinct products a caller has sold, regardless of frequency, so a shared order
    desk gets no extra weight. A caller's own ``known_area`` never leaks into their prediction.
    """
    labels = calls.groupBy(F.col("id").alias("caller_id")).agg(
        F.expr("if(min(area) = max(area), min(area), null) AS known_area")
    )
    columns = ["caller_id", "product_sold"]
    caller_products = sales.select(columns).filter(all_not_null(columns))
    features = stage(
        join_lookup(caller_products, labels, ["caller_id"], "left").distinct()
    )
    is_training = F.col("known_area").isNotNull() & (
        F.col("caller_id") % HOLDOUT_MODULUS != 0
    )
    training = features.filter(is_training).withColumnRenamed("known_area", "area")

    # Each caller also gets a null-product row, which picks up the product-independent score terms.
    # Repartition by caller before the join fans each product row out across areas.
    scoring_rows = (
        features.filter(~is_training)
        .groupingSets(
            [["caller_id", "known_area"], features.columns], *features.columns
        )
        .agg(F.count("*").alias("products"))
        .repartition("caller_id")
    )
    scores = (
        join_lookup(
            scoring_rows, stage(_log_odds(training)), ["product_sold"], null_safe=True
        )
        .groupBy("caller_id", "known_area", "area")
        .agg(F.expr("sum(once + products * per_product) AS score"))
    )
    return first_row_per_group(scores, ["caller_id"], [F.desc("score"), "area"]).select(
        "caller_id", "known_area", F.col("area").alias("predicted_area")
    )


def _log_odds(training: DataFrame) -> DataFrame:
    """Compute each product's contribution to an area's log score, with add-one smoothing.

    The null-product row holds the area's prior and the smoothing denominator, so products that an
    area never sold need no row.
    """
    num_products = training.select(F.count_distinct("product_sold")).scalar()
    product_terms = training.groupBy("area", "product_sold").agg(
        F.lit(0).alias("once"), _fixed_point_log(F.count("*") + 1).alias("per_product")
    )
    area_stats = training.groupBy("area").agg(
        _fixed_point_log(F.count_distinct("caller_id")).alias("once"),
        F.count("*").alias("sold"),
    )
    log_denominator = _fixed_point_log(F.col("sold") + num_products)
    area_terms = area_stats.select(
        "area", "once", (-log_denominator).alias("per_product")
    )
    return product_terms.unionByName(area_terms, allowMissingColumns=True)


def _fixed_point_log(count: Column) -> Column:
    """Return the natural log in integer millionths, so that sums don't depend on row order."""
    return F.floor(F.log(count) * 1e6)


def predict_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for callers whose area is missing or ambiguous.

    Callers with a ``known_area`` and an id divisible by five are held out from training and also
    scored, so accuracy can be measured on every run.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return predicted_areas(sales, read_table(spark, data_dir, "employee_calls"))
