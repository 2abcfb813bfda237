"""Approximate sales amount percentiles, computed without a full sort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.plans.employees import weighted_amounts
from dialbook.sources.tables import read_employees

PERCENTS = (50, 75, 90, 99)
# Sketches have a relative rank error of 1 / _ACCURACY and are queried at _STEPS uniform quantiles.
_ACCURACY, _STEPS = 10_000, 1_000


def amount_percentiles(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Estimate amount percentiles over employee pairs, per area and overall (``is_total``).

    Spark's sketch doesn't support weights, so amounts with the same weight are sketched together.
    Each sketch is queried at evenly spaced quantiles, and only those are weighted and sorted.
    Each estimate is an actual amount, with a rank error of at most 0.06 percent of the pairs.
    """
    # A single string literal is much faster to plan than a thousand numeric literals.
    fractions = " ".join(str((step + 0.5) / _STEPS) for step in range(_STEPS))
    probabilities = F.split(F.lit(fractions), " ").cast("array<double>")
    quantiles = (
        weighted_amounts(calls, personal)
        .groupBy("area", "pairs")
        .agg(
            F.sum("pairs").alias("weight"),
            F.percentile_approx("sales_amount", probabilities, _ACCURACY).alias(
                "amounts"
            ),
        )
        .selectExpr(
            "stack(2, false, area, true, null) AS (is_total, area)", "weight", "amounts"
        )
        .selectExpr("is_total", "area", "weight", "explode(amounts) AS amount")
    )
    # A zero-weight placeholder guarantees a total row even when there are no pairs.
    total_placeholder = calls.sparkSession.sql(
        "SELECT true, string(null), 0L, double(null)"
    )

    window = Window.partitionBy("is_total", "area")
    weight_sum = F.sum("weight")
    cumulative_pct = F.try_divide(
        weight_sum.over(window.orderBy("amount")) * 100, weight_sum.over(window)
    )
    estimates = [
        F.expr(f"min(if(reached >= {p}, amount, null)) AS p{p}") for p in PERCENTS
    ]
    return (
        quantiles.union(total_placeholder)
        .withColumn("reached", cumulative_pct)
        .groupBy("is_total", "area")
        .agg(F.expr(f"sum(weight) div {_STEPS} AS employees"), *estimates)
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p75, p90 and p99 sales amounts as suggested bonus thresholds.

    Returns one row per area and one overall row.
    """
    return amount_percentiles(*read_employees(spark, data_dir))
