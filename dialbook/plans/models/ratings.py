"""Seller ratings based on order size, adjusted for product mix.

Ridge regression models the centered log quantity of a sale as a caller effect plus a product
effect. The penalty shrinks callers with few sales towards the mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.joins import join_lookup
from dialbook.sources.tables import read_table
from dialbook.workspace import restage, stage

# Convergence tolerance for the residual norm, relative to its initial value.
_TOLERANCE = 1e-10


def seller_ratings(sales: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each caller's sale count and order size multiplier relative to the baseline."""
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects aren't unique.")
    stats = stage(
        sales.filter(
            all_not_null(["caller_id", "product_sold"]) & (F.col("quantity") > 0)
        )
        .groupBy("caller_id", "product_sold")
        .agg(F.count("*").alias("n"), F.sum(F.log("quantity")).alias("y"))
    )
    mean = stats.select(F.try_divide(F.sum("y"), F.sum("n"))).first()[0] or 0.0
    stats = stats.withColumn("y", F.col("y") - F.col("n") * mean)
    caller_effects = _fit_caller_effects(
        stats, _fit_product_effects(stats, penalty), penalty
    )
    return caller_effects.selectExpr("caller_id", "sale_count", "exp(effect) AS rating")


def _fit_caller_effects(
    stats: DataFrame, product_effects: DataFrame, penalty: float
) -> DataFrame:
    """Compute each caller's ``sale_count`` and optimal ``effect`` for fixed product effects."""
    effect = F.expr("sum(y - n * effect)") / (F.sum("n") + penalty)
    joined = join_lookup(
        stats, product_effects.toDF("product_sold", "effect"), ["product_sold"]
    )
    return joined.groupBy("caller_id").agg(
        F.sum("n").alias("sale_count"), effect.alias("effect")
    )


def _with_residual(
    stats: DataFrame, state: DataFrame, effect_column: str, penalty: float
) -> DataFrame:
    """Add ``miss``, each product's normal equation residual after refitting the caller effects."""
    caller_effects = _fit_caller_effects(
        stats, state.select("product_sold", effect_column), penalty
    )
    partial_residuals = (
        join_lookup(stats, caller_effects.select("caller_id", "effect"), ["caller_id"])
        .groupBy("product_sold")
        .agg(F.expr("sum(y - n * effect) AS rest"))
    )
    residual = F.col("rest") - F.col("weight") * F.col(effect_column)
    return state.join(partial_residuals, "product_sold").select(
        *state.columns, residual.alias("miss")
    )


def _fit_product_effects(stats: DataFrame, penalty: float) -> DataFrame:
    """Fit product effects by preconditioned conjugate gradient, with caller effects eliminated.

    The system is positive definite, so this converges for any number of products and needs no
    iteration limit. The vectors stay distributed; each iteration collects four sums to the driver.
    """
    weights = stats.groupBy("product_sold").agg((F.sum("n") + penalty).alias("weight"))
    staged = stage(weights.withColumn("effect", F.lit(0.0)))
    staged = restage(staged, _with_residual(stats, staged, "effect", penalty))
    state = staged.selectExpr(
        "* EXCEPT (miss)", "miss AS residual", "miss / weight AS direction"
    )
    zero_target_stats = stats.withColumn("y", F.lit(0.0))
    threshold = None
    while True:
        staged = restage(
            staged, _with_residual(zero_target_stats, state, "direction", penalty)
        )
        norm_sq, curvature, cross_term, quadratic_term = staged.selectExpr(
            "sum(residual * residual / weight)",
            "-sum(direction * miss)",
            "sum(residual * miss / weight)",
            "sum(miss * miss / weight)",
        ).first()
        if not norm_sq:
            return staged.select("product_sold", "effect")
        step = norm_sq / curvature
        threshold = threshold or norm_sq * _TOLERANCE**2
        next_norm_sq = norm_sq + 2 * step * cross_term + step**2 * quadratic_term
        residual = F.col("residual") + step * F.col("miss")
        state = staged.withColumns(
            {
                "effect": F.col("effect") + step * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("weight")
                + next_norm_sq / norm_sq * F.col("direction"),
            }
        ).drop("miss")
        if next_norm_sq <= threshold:
            return state.select("product_sold", "effect")


def adjusted_seller_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate sellers by order size, controlling for the products they sell.

    A ``rating`` of 1.2 means orders are 20% larger than is typical for those products. Only sales
    with a positive quantity are included.
    """
    return seller_ratings(read_table(spark, data_dir, "employee_sales"))
