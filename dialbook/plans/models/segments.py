"""Employee segmentation by performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.kmeans import k_means
from dialbook.plans.employees import join_employees
from dialbook.sources.tables import read_employees
from dialbook.workspace import materialize

FEATURES = ("calls_made", "success_ratio", "sales_amount")


def plausible_pairs(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return the id and features of joined rows with valid call counts and a non-null amount."""
    counts = calls.filter(
        "calls_made > 0 AND calls_successful BETWEEN 0 AND calls_made"
    ).selectExpr("id", "calls_made", "calls_successful / calls_made AS success_ratio")
    amounts = personal.select("id", "sales_amount").filter("sales_amount IS NOT NULL")
    return join_employees(counts, amounts)


def cluster_by_performance(
    calls: DataFrame, personal: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Run k-means on the standardised features of the rows from :func:`plausible_pairs`.

    Segments are numbered from 0 in ascending order of mean sales amount.
    """
    features = materialize(plausible_pairs(calls, personal))
    stats = features.select(
        [F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = {
        f"scaled_{name}": (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    }
    points = features.withColumns(scaled)
    return points.select(
        *features.columns, k_means(points, list(scaled), num_segments).alias("segment")
    )


def employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into five segments for targeted coaching.

    The features are calls made, success ratio and sales amount. The result is deterministic
    regardless of input row order.
    """
    return cluster_by_performance(*read_employees(spark, data_dir))
