"""Top performers per department by call success ratio.

Ratios are rounded to two decimal places before ranking, so ties are common and, on large datasets,
many employees share a top rank. Ranks are therefore computed on the small set of distinct ratios
and joined back, which avoids sorting each department's rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup, join_summary
from dialbook.operators.ranking import top_scores
from dialbook.plans.employees import join_employees, success_ratio
from dialbook.plans.reports import delivery
from dialbook.session import fits_broadcast
from dialbook.sources.tables import read_employees
from dialbook.workspace import stage

SUCCESS_RATIO_COLUMN = "percentage_successful_calls"
SUCCESS_THRESHOLD = 0.75


def filter_above_threshold(
    calls: DataFrame, threshold: float = SUCCESS_THRESHOLD
) -> DataFrame:
    """Add the rounded success ratio column and keep rows strictly above ``threshold``."""
    return calls.withColumn(SUCCESS_RATIO_COLUMN, success_ratio()).filter(
        F.col(SUCCESS_RATIO_COLUMN) > threshold
    )


def top_performers(
    calls: DataFrame,
    personal: DataFrame,
    ranks: int = 3,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Return joined employee rows above ``threshold`` in each area's top ``ranks``, with ties."""
    eligible = filter_above_threshold(calls, threshold)
    personal_counts = personal.groupBy("id").agg(F.count("*").alias("pairs"))
    candidates = join_lookup(
        eligible.select("id", "area", SUCCESS_RATIO_COLUMN), personal_counts, ["id"]
    )
    top_ratios = top_scores(
        candidates, ["area"], SUCCESS_RATIO_COLUMN, ranks, F.col("pairs")
    )
    top_ranked = join_summary(eligible, top_ratios, ["area", SUCCESS_RATIO_COLUMN])
    if not fits_broadcast(personal):
        # Staging gives Spark an accurate size estimate, so the join can avoid shuffling addresses.
        top_ranked = stage(top_ranked)
    employee_columns = dict.fromkeys([*calls.columns, *personal.columns])
    return join_employees(top_ranked, personal).select(
        *employee_columns, SUCCESS_RATIO_COLUMN, "rank"
    )


def top_performers_at_low_threshold(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return the top performers above 0.75 percent, flagging those who also exceed 75 percent."""
    return top_performers(calls, personal, threshold=SUCCESS_THRESHOLD / 100).select(
        "id",
        "area",
        "name",
        "sales_amount",
        SUCCESS_RATIO_COLUMN,
        "rank",
        (F.col(SUCCESS_RATIO_COLUMN) > SUCCESS_THRESHOLD).alias("meets_75_percent"),
    )


def best_performers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: int = 3,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Write the bonus shortlist: each department's top three ranks by success ratio.

    ``best_performers`` contains joined employee rows above 75 percent. Ratios are rounded to two
    decimal places first and ties share a ``rank``, so a department may have no rows or many more
    than three.
    """
    report_df = top_performers(*read_employees(spark, data_dir), ranks, threshold)
    return delivery.BEST_PERFORMERS.write(report_df, output_dir)


def best_performers_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist that results from misreading the threshold as 0.75 percent.

    Use this to reconcile lists produced that way: ``meets_75_percent`` is false for the extra rows.
    """
    return top_performers_at_low_threshold(*read_employees(spark, data_dir))
