"""Exact column profiling with a single scan per table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.sources.tables import read_table

PROFILED_TABLES = ("employee_calls", "employee_personal", "employee_sales")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and top counts and the range per bigint, double or string column.

    String columns report the range of their lengths. The table is unpivoted to one row per cell,
    with one value column per data type, and the counts are partially aggregated before the shuffle.
    """
    value_cols = {"bigint": "whole", "double": "real", "string": "text"}

    def unpivot(table: DataFrame, weight: int) -> DataFrame:
        fields = [
            F.struct(
                F.lit(index).alias("column"),
                *[
                    (F.col(name) if target == value_cols[dtype] else F.lit(None))
                    .cast(target_type)
                    .alias(target)
                    for target_type, target in value_cols.items()
                ],
            )
            for index, (name, dtype) in enumerate(df.dtypes)
        ]
        return table.select(F.inline(F.array(fields)), F.lit(weight).alias("weight"))

    # A zero-weight placeholder ensures every column gets an output row, even for an empty table.
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(
        [F.lit(None).alias(c) for c in df.columns]
    )
    value_counts = (
        unpivot(df, 1)
        .union(unpivot(placeholder, 0))
        .groupBy("column", *value_cols.values())
        .agg(F.sum("weight").alias("rows"))
        .withColumn("size", F.coalesce("real", "whole", F.length("text")))
    )
    return value_counts.groupBy(
        F.lit(df.columns)[F.col("column")].alias("column_name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(size IS NULL, rows, 0)) AS null_count"),
        F.count("size").alias("distinct_count"),
        F.expr("max(if(size IS NULL, 0, rows)) AS top_count"),
        F.min("size").alias("minimum"),
        F.max("size").alias("maximum"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three datasets: nulls, cardinality, skew and range per column.

    All metrics are exact. ``top_count`` is the frequency of the most common value, which helps
    detect hot keys before they skew a join.
    """
    profiles = [
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in PROFILED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)
