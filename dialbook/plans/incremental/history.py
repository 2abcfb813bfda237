"""Address history and top 100 rank changes, derived from the personal change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.columns import filter_by_values
from dialbook.operators.ranking import first_row_per_group, top_n_per_group
from dialbook.operators.running import running_last, with_running_aggregates
from dialbook.operators.skew import find_hot_keys
from dialbook.plans.incremental.personal import get_latest_changes
from dialbook.sources.tables import read_employees, read_table, write_table
from dialbook.workspace import output_root


def address_periods(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 address periods per id; an address change or departure closes a period.

    For changes with the same timestamp, the highest ``change_id`` wins. ``valid_to`` is the
    timestamp of the change that closed the period, or null for the current period.
    """
    changed_at = F.col("changed_at")
    state = F.struct("has_left", "address")
    valid_changes = changes.filter(F.col("id").isNotNull())
    is_skewed = bool(find_hot_keys(valid_changes, ["id"]))
    deduplicated = first_row_per_group(
        valid_changes, ["id", "changed_at"], [F.desc("change_id")]
    ).select("id", changed_at, "has_left", "address")
    transitions = (
        with_running_aggregates(
            deduplicated,
            ["id"],
            [changed_at],
            {"previous": running_last(state)},
            is_skewed,
        )
        .filter(~state.eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    valid_to_agg = {"valid_to": running_last(changed_at)}
    return (
        with_running_aggregates(
            transitions, ["id"], [changed_at.desc()], valid_to_agg, is_skewed
        )
        .filter("NOT has_left")
        .select("id", "address", changed_at.alias("valid_from"), "valid_to")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def top_list_moves(
    calls: DataFrame,
    personal: DataFrame,
    changes: DataFrame,
    area: str = "IT",
    limit: int = 100,
) -> DataFrame:
    """Return rank movements for ids in an area's top ``limit`` sellers before or after the changes.

    Each id is ranked once, by its highest amount. Both rankings come from one pass over the tables.
    """
    stored = personal.groupBy("id").agg(F.max("sales_amount").alias("stored_amount"))
    snapshots = (
        stored.withColumn("is_stored", F.lit(True))
        .join(get_latest_changes(changes), "id", "full")
        .join(filter_by_values(calls, "area", area).select("id").distinct(), "id")
        .selectExpr(
            "id",
            """stack(2,
                'old', is_stored, stored_amount,
                'new', has_left IS NOT TRUE, if(has_left IS NULL, stored_amount, sales_amount)
            ) AS (list, is_employed, amount)""",
        )
        .filter("is_employed")
    )
    ranked = top_n_per_group(
        snapshots, ["list"], [F.desc_nulls_last("amount"), "id"], limit
    )
    pivot_cols = [
        F.max(F.when(F.col("list") == snapshot, F.col(name))).alias(
            f"{snapshot}_{name}"
        )
        for snapshot in ("old", "new")
        for name in ("position", "amount")
    ]
    old_rank = F.col("old_position")
    new_rank = F.col("new_position")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "dropped")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return ranked.groupBy("id").agg(*pivot_cols).withColumn("movement", movement)


def address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employee's address history so that past mailings can be traced.

    The ``address_history`` table has one row per address period, derived from the personal change
    feed. Each run rebuilds it in full, so the job is idempotent.
    """
    periods = address_periods(read_table(spark, data_dir, "personal_feed"))
    return write_table(periods, f"{output_root(spark, output_dir)}/address_history")


def it_data_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the IT top 100 before and after the personal feed, to explain the new ranking.

    ``movement`` is 'entered', 'dropped', 'up', 'down' or 'same'.
    """
    changes = read_table(spark, data_dir, "personal_feed")
    return top_list_moves(*read_employees(spark, data_dir), changes)
