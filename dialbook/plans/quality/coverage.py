"""Join key coverage: employee ids that are dropped or fan out in joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.sources.tables import read_employees, read_table


def find_problem_ids(
    calls: DataFrame, personal: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the ids that don't produce exactly one joined row, with their row count per table.

    Null ids are grouped together and never match. A single aggregation over the union of the three
    id columns avoids outer joins.
    """
    all_ids = (
        calls.selectExpr("id", "'calls' AS source")
        .union(personal.selectExpr("id", "'personal'"))
        .union(sales.selectExpr("caller_id", "'sales'"))
    )
    counts = [
        F.count_if(F.col("source") == source).alias(f"{source}_rows")
        for source in ("calls", "personal", "sales")
    ]
    return (
        all_ids.groupBy("id")
        .agg(*counts)
        .withColumn(
            "joined_rows", F.expr("if(id IS NULL, 0, calls_rows * personal_rows)")
        )
        .filter("joined_rows != 1")
        .withColumn("problem", F.expr("if(joined_rows = 0, 'lost', 'multiplied')"))
    )


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that joins drop or duplicate, to help reconcile totals.

    ``problem`` is 'lost' for an id missing from either employee table, including ids found only in
    sales, and 'multiplied' for an id with more than one joined row.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return find_problem_ids(*read_employees(spark, data_dir), sales)
