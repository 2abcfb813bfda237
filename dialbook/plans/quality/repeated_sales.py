"""Deduplicate sales by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.skew import repartition_unless_skewed
from dialbook.session import run_concurrently
from dialbook.sources.tables import read_table, write_table
from dialbook.workspace import output_root


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return the most frequent row per non-null id, with counts of ``copies`` and ``versions``.

    Ties go to the greatest version, compared in column order, so the result is always a complete
    input row and is deterministic regardless of input order.
    """
    version = F.struct([name for name in df.columns if name != "id"])
    return (
        repartition_unless_skewed(df.filter(F.col("id").isNotNull()), ["id"])
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.max(F.struct("copies", version.alias("version"))).alias("chosen"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("id", "chosen.version.*", "copies", "versions")
    )


def dedupe_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales deduplicated by id, so that duplicates don't inflate totals.

    The output table is ``unique_sales``; ``versions`` above 1 marks ids with conflicting rows.
    Sales with a null id are written to ``quarantine/employee_sales``.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    output_dir = output_root(spark, output_dir)
    writes = [
        lambda: write_table(deduplicate_by_id(sales), f"{output_dir}/unique_sales"),
        lambda: write_table(
            sales.filter("id IS NULL"), f"{output_dir}/quarantine/employee_sales"
        ),
    ]
    unique_sales, _ = run_concurrently(spark, writes)
    return unique_sales
