"""Assignment of customer companies to the employees who have sold to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.assignment import assign_greedily
from dialbook.operators.joins import join_lookup
from dialbook.sources.tables import read_table
from dialbook.workspace import stage


def call_lists(sales: DataFrame, personal: DataFrame, list_size: int = 3) -> DataFrame:
    """Return each company with its assigned caller, their sale count and its call list position."""
    sale_counts = stage(
        sales.filter("company IS NOT NULL")
        .groupBy(F.col("company").alias("item"), F.col("caller_id").alias("holder"))
        .agg(F.count("*").alias("strength"))
    )
    employees = personal.select(F.col("id").alias("holder"))
    assignments = assign_greedily(
        join_lookup(sale_counts, employees, ["holder"], "left_semi"), list_size
    )
    all_companies = (
        sale_counts.select("item").distinct().join(assignments, "item", "left")
    )
    return all_companies.toDF("company", "caller_id", "sale_count", "position")


def call_list_assignment(
    spark: SparkSession, data_dir: str, list_size: int = 3
) -> DataFrame:
    """Assign each company to one employee who has sold to it, up to ``list_size`` per employee.

    Assignment is greedy by descending sale count, with ties broken by lowest id and then by company
    name in code point order. A company is returned with nulls if none of its callers is an employee
    with remaining capacity.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("employee_sales", "employee_personal")
    ]
    return call_lists(*tables, list_size)
