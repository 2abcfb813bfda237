"""Erasure of departed employees from all datasets and feeds."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import overflow_amount, to_money, rounded_amount, total
from dialbook.operators.joins import join_lookup
from dialbook.session import run_concurrently
from dialbook.sources.files import Folder
from dialbook.sources.tables import read_table, table_path, write_table
from dialbook.workspace import output_root, stage


class _Source(NamedTuple):
    """A table's employee id column, its measure column, and whether it holds personal records."""

    employee: str
    figure: str
    is_personal: bool = False


_SOURCES = {
    "employee_personal": _Source("id", "sales_amount", is_personal=True),
    "personal_feed": _Source("id", "sales_amount", is_personal=True),
    "employee_calls": _Source("id", "calls_made"),
    "calls_feed": _Source("id", "calls_made"),
    "employee_sales": _Source("caller_id", "quantity"),
    "sales_feed": _Source("caller_id", "quantity"),
}


def departed_ids(changes: DataFrame) -> DataFrame:
    """Return each ``id`` whose latest change is a departure."""
    has_left = F.max_by("has_left", F.struct("changed_at", "change_id")).alias(
        "has_left"
    )
    return (
        changes.groupBy("id")
        .agg(has_left)
        .filter("has_left AND id IS NOT NULL")
        .select("id")
    )


def erased(df: DataFrame, departed: DataFrame, id_col: str, delete: bool) -> DataFrame:
    """Drop the rows of departed employees if ``delete`` is set; otherwise null their ``id_col``."""
    if delete:
        return join_lookup(df, departed.toDF(id_col), [id_col], "left_anti")
    departed_flags = departed.toDF(id_col).withColumn("_departed", F.lit(True))
    masked_id = F.when(F.col("_departed").isNull(), F.col(id_col))
    flagged = join_lookup(df, departed_flags, [id_col], "left")
    return flagged.withColumn(id_col, masked_id).select(df.columns)


def erase_departed_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all six tables with departed employees erased, and return per-employee totals.

    All versions of their personal records are deleted. Calls and sales are kept with a null id, so
    overall totals are unchanged. Any job can read the ``erased`` output directory, and a rerun
    fully overwrites its tables. ``erasure_audit`` counts the deleted and detached rows per table.

    :raises ValueError: if the output would overwrite the input.
    :raises RuntimeError: if a departed id remains in the written output.
    """
    root = output_root(spark, output_dir)
    if Folder(spark, f"{root}/erased").is_same_as(data_dir):
        raise ValueError("The erased tables must not replace their input.")
    departed = stage(departed_ids(read_table(spark, data_dir, "personal_feed")))

    def count_departed_rows(df: DataFrame, source: _Source) -> int:
        ids = df.select(F.col(source.employee).alias("id"))
        return join_lookup(ids, departed, ["id"], "left_semi").count()

    def erase_from_table(
        name: str, source: _Source
    ) -> tuple[DataFrame, tuple[str, int, int]]:
        df = read_table(spark, data_dir, name)
        remaining = erased(df, departed, source.employee, source.is_personal)
        written = write_table(remaining, table_path(f"{root}/erased", name))
        if count_departed_rows(written, source):
            raise RuntimeError(f"Departed employees remain in {name}")
        affected_count = count_departed_rows(df, source)
        audit_row = (
            (name, affected_count, 0)
            if source.is_personal
            else (name, 0, affected_count)
        )
        return _aggregate_per_employee(written, name, source), audit_row

    summaries, audit_rows = zip(
        *run_concurrently(
            spark, [partial(erase_from_table, *item) for item in _SOURCES.items()]
        )
    )
    schema = "source string, rows_deleted bigint, rows_detached bigint"
    write_table(
        spark.createDataFrame(list(audit_rows), schema).coalesce(1),
        f"{root}/erasure_audit",
    )
    return reduce(DataFrame.unionByName, summaries)


def _aggregate_per_employee(df: DataFrame, name: str, source: _Source) -> DataFrame:
    measure = F.col(source.figure).cast("double")
    measure_total = rounded_amount(
        total(to_money(measure)), F.sum(overflow_amount(measure))
    )
    group_cols = F.lit(name).alias("source"), F.col(source.employee).alias(
        "employee_id"
    )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), measure_total.alias("total")
    )
