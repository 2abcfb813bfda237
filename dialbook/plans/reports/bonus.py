"""Bonus eligibility and recommendation reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import wilson_lower_bound
from dialbook.operators.joins import join_summary
from dialbook.operators.ranking import first_row_per_group, top_n_per_group
from dialbook.operators.spellings import canonicalize_spellings
from dialbook.plans.reports import delivery
from dialbook.plans.reports.performers import (
    SUCCESS_RATIO_COLUMN,
    SUCCESS_THRESHOLD,
    filter_above_threshold,
)
from dialbook.sources.tables import read_employees, read_table
from dialbook.workspace import materialize

# Weights of call success, sales amount and booked sales in the recommendation score.
SUCCESS_WEIGHT = 0.4
AMOUNT_WEIGHT = 0.4
BOOKINGS_WEIGHT = 0.2


def _deduplicate_per_area(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return one row per id and area by joining the top-ranked row from each table."""
    best_calls = first_row_per_group(
        calls,
        ["id", "area"],
        [
            F.desc(SUCCESS_RATIO_COLUMN),
            F.desc("calls_made"),
            F.desc("calls_successful"),
        ],
    )
    best_personal = first_row_per_group(
        personal.select("id", "name", "sales_amount"),
        ["id"],
        [F.desc_nulls_last("sales_amount"), F.asc_nulls_last("name")],
    )
    return best_calls.join(best_personal, "id")


def bonus_candidates(
    calls: DataFrame,
    personal: DataFrame,
    places: int = 3,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Return each area's top ``places`` ids above ``threshold``, by ratio and then sales amount."""
    order = [F.desc(SUCCESS_RATIO_COLUMN), F.desc_nulls_last("sales_amount"), "id"]
    candidates = _deduplicate_per_area(
        filter_above_threshold(calls, threshold), personal
    )
    return top_n_per_group(candidates, ["area"], order, places).select(
        "area", "position", "id", "name", SUCCESS_RATIO_COLUMN, "sales_amount"
    )


def bonus_advice(
    calls: DataFrame,
    personal: DataFrame,
    sales: DataFrame,
    places: int = 3,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Return the top-scoring employee above ``threshold`` in each area, plus the runners-up.

    The raw success ratio favours small samples and records with more successes than calls, so
    invalid counts are excluded and the ``score`` (0 to 1) is a weighted sum of three metrics:
    the Wilson lower bound of the success rate, the sales amount, and the number of booked sales.
    The last two are normalised by the area maximum. Bookings are log-scaled so that an outlier
    such as a shared order desk doesn't dominate.

    Area spellings are canonicalised, so an employee in 'it' is ranked within IT rather than in a
    separate department. Employees without an area are excluded.
    """
    valid_calls = canonicalize_spellings(calls, "area").filter(
        "area IS NOT NULL AND calls_successful BETWEEN 0 AND calls_made"
    )
    bookings = (
        sales.filter(F.col("quantity") > 0)
        .groupBy(F.col("caller_id").alias("id"))
        .agg(F.count("*").alias("booked_sales"))
    )
    lower_bound = wilson_lower_bound(F.col("calls_successful"), F.col("calls_made"))
    candidates = materialize(
        _deduplicate_per_area(filter_above_threshold(valid_calls, threshold), personal)
        .join(bookings, "id", "left")
        .withColumns(
            {
                "booked_sales": F.zeroifnull("booked_sales"),
                "proven_success": lower_bound,
            }
        )
    )
    area_stats = candidates.groupBy("area").agg(
        F.count("*").alias("contenders"),
        F.max("sales_amount").alias("best_amount"),
        F.max("booked_sales").alias("best_bookings"),
    )
    score = (
        F.col("proven_success") * SUCCESS_WEIGHT
        + _ratio_to_best(F.col("sales_amount"), F.col("best_amount")) * AMOUNT_WEIGHT
        + _ratio_to_best(F.log1p("booked_sales"), F.log1p("best_bookings"))
        * BOOKINGS_WEIGHT
    )
    scored = join_summary(candidates, area_stats, ["area"]).withColumn("score", score)
    return top_n_per_group(scored, ["area"], [F.desc("score"), "id"], places).select(
        "area",
        "position",
        "id",
        "name",
        "calls_made",
        SUCCESS_RATIO_COLUMN,
        "proven_success",
        "sales_amount",
        "booked_sales",
        "score",
        (F.col("position") == 1).alias("recommended"),
        _format_reason(threshold).alias("reason"),
    )


def _ratio_to_best(value: Column, max_value: Column) -> Column:
    return F.when(value > 0, value / max_value).otherwise(0.0)


def _format_reason(threshold: float) -> Column:
    return F.format_string(
        "%s, number %d of %d above %s%%: %.0f%% of %d calls succeeded (at least %.0f%% allowing"
        " for luck), the sales amount is %.0f%% of the best among them, and %d sales are booked.",
        F.when(F.col("position") == 1, "Deserves the bonus").otherwise("Runner-up"),
        "position",
        "contenders",
        F.lit(f"{threshold * 100:g}"),
        F.col(SUCCESS_RATIO_COLUMN) * 100,
        "calls_made",
        F.col("proven_success") * 100,
        _ratio_to_best(F.col("sales_amount"), F.col("best_amount")) * 100,
        "booked_sales",
    )


def top_3_bonus_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write up to three bonus candidates per department to ``top_3``.

    Unlike in :func:`best_performers`, ranks are unique: ties on ratio are broken by higher sales
    amount and then by lower id. Each employee appears at most once per area.
    """
    report = bonus_candidates(*read_employees(spark, data_dir))
    return delivery.BONUS_CANDIDATES.write(report, output_dir)


def bonus_recommendation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend one employee per department for the bonus, with a human-readable reason.

    Two runners-up follow each ``recommended`` row; see :func:`bonus_advice` for the scoring. The
    report is written to ``bonus_recommendation``.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    report = bonus_advice(*read_employees(spark, data_dir), sales)
    return delivery.BONUS_ADVICE.write(report, output_dir)
