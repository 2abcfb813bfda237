"""Top employees by sales amount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.columns import filter_by_values
from dialbook.operators.joins import join_lookup
from dialbook.operators.ranking import top_n_per_group
from dialbook.plans.employees import join_employees
from dialbook.plans.reports import delivery
from dialbook.session import fits_broadcast
from dialbook.sources import schemas
from dialbook.sources.csv_input import read_as_text
from dialbook.sources.landing import land_tables
from dialbook.sources.tables import read_employees
from dialbook.workspace import stage


def _amount_sort_order(df: DataFrame) -> list[Column]:
    """Return a deterministic sort order: amount descending, with other columns as tiebreakers."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in df.columns if name != "sales_amount"
    ]
    return [F.desc_nulls_last("sales_amount"), *tiebreakers]


def top_sellers(
    calls: DataFrame,
    personal: DataFrame,
    area: str | list[str] = "IT",
    limit: int = 100,
) -> DataFrame:
    """Return the top ``limit`` joined employee rows by sales amount across the given areas.

    Only the top ``limit`` personal rows in those areas can contribute, so only they are joined.
    This prevents a join explosion when an id is duplicated in both tables.
    """

    def select_top_n(df: DataFrame) -> DataFrame:
        return df.orderBy(_amount_sort_order(df)).limit(limit)

    area_calls = filter_by_values(calls, "area", area)
    ids = area_calls.select("id")
    if not fits_broadcast(ids):
        # Prefilter on ids and amounts to avoid shuffling names and addresses.
        amounts = join_lookup(
            personal.select("id", "sales_amount"), ids, ["id"], "left_semi"
        )
        ids = select_top_n(amounts).select("id")
    return select_top_n(
        join_employees(
            area_calls, select_top_n(join_lookup(personal, ids, ["id"], "left_semi"))
        )
    )


def top_sellers_per_area(
    calls: DataFrame, personal: DataFrame, limit: int = 100
) -> DataFrame:
    """Return :func:`top_sellers` for every non-null area, with each row's ``position`` in its area.

    The top ids are selected from their amounts alone, to avoid shuffling other names and addresses.
    """

    def join_and_rank(calls_df: DataFrame, personal_df: DataFrame) -> DataFrame:
        # Rows past the first ``limit`` per key can't reach the top N, so drop them before the join.
        calls_order = [F.asc_nulls_last(name) for name in calls_df.columns]
        top_calls = top_n_per_group(calls_df, ["id", "area"], calls_order, limit).drop(
            "position"
        )
        top_personal = top_n_per_group(
            personal_df, ["id"], _amount_sort_order(personal_df), limit
        ).drop("position")
        joined = top_calls.join(top_personal, "id")
        return top_n_per_group(joined, ["area"], _amount_sort_order(joined), limit)

    join_inputs = [calls.filter(F.col("area").isNotNull()), personal]
    if not fits_broadcast(personal):
        top_amounts = join_and_rank(
            join_inputs[0].select("id", "area"), personal.select("id", "sales_amount")
        )
        top_ids = stage(top_amounts.select("id"))
        join_inputs = [
            join_lookup(df, top_ids, ["id"], "left_semi") for df in join_inputs
        ]
    return join_and_rank(*join_inputs)


def it_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = "IT",
    limit: int = 100,
) -> DataFrame:
    """Deliver the 100 IT employees who brought in the most money.

    One row per pair, with all seven employee columns, in ``it_data``. Amounts sort as numbers and
    missing ones come last; a tie goes to the lower id.
    """
    report_df = top_sellers(*read_employees(spark, data_dir), area, limit)
    return delivery.IT_DATA.write(report_df, output_dir)


def top_100_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sellers in every department, as ``it_data`` does for one.

    Employees with a null area are excluded. ``position`` starts at 1 in each area and has no gaps.
    """
    return top_sellers_per_area(*read_employees(spark, data_dir))


def it_data_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the IT report from string columns, to reconcile reports produced that way.

    As strings, id '07' doesn't match '7', and the amount '9999.5' ranks above '100000.25'.
    """
    calls_path, personal_path = land_tables(
        spark, data_dir, "calls_csv", "personal_csv"
    )
    return top_sellers(
        read_as_text(spark.read, calls_path, schemas.CALLS.names),
        read_as_text(spark.read, personal_path, schemas.PERSONAL.names),
    )
