"""Tests that jobs which quarantine records account for every input row."""

from dialbook.plans.ingest import csv_quarantine, load_calls_csv
from dialbook.plans.quality import dedupe_sales, validate_employees
from dialbook.sources import schemas
from dialbook.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_sorted


def test_every_record_is_either_accepted_or_rejected(spark, odd_dir, tmp_path):
    rejected_df = csv_quarantine(spark, odd_dir, str(tmp_path))
    for source, schema in schemas.RAW_RECORD_SCHEMAS.items():
        records_df = read_table(spark, odd_dir, source).filter(
            "line_no > 1 AND trim(line) != ''"
        )
        accepted_df = spark.read.parquet(str(tmp_path / "accepted" / source))
        assert accepted_df.schema == schema
        assert (
            accepted_df.count() + rejected_df.filter(f"source = '{source}'").count()
            == records_df.count()
        )

    valid_sale = (1, 7, "Proef, Ltd.", "Anna", 31, "Netherlands", 'Screen 27" Max', 5)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accepted" / "sales_csv")), [valid_sale]
    )


def test_clean_and_quarantined_employees_reconcile_with_input(spark, odd_dir, tmp_path):
    validate_employees(spark, odd_dir, str(tmp_path))
    for source in ("employee_calls", "employee_personal"):
        clean_df = spark.read.parquet(str(tmp_path / "clean" / source))
        quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / source))
        input_rows = collect_sorted(read_table(spark, odd_dir, source))
        assert_same_rows(clean_df.union(quarantined_df.drop("rules")), input_rows)
        assert quarantined_df.filter("size(rules) = 0").isEmpty()
        assert clean_df.count() == clean_df.select("id").dropna().distinct().count() > 0


def test_sales_with_null_id_are_quarantined(spark, odd_dir, tmp_path):
    dedupe_sales(spark, odd_dir, str(tmp_path))
    sales_df = read_table(spark, odd_dir, "employee_sales")
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "employee_sales"))
    (total_copies,) = (
        spark.read.parquet(str(tmp_path / "unique_sales"))
        .groupBy()
        .sum("copies")
        .first()
    )
    assert_same_rows(quarantined_df, collect_sorted(sales_df.filter("id IS NULL")))
    assert total_copies + quarantined_df.count() == sales_df.count()


def test_reload_overwrites_table(spark, odd_dir, tmp_path):
    first_load = collect_sorted(load_calls_csv(spark, odd_dir, str(tmp_path)))
    load_calls_csv(spark, odd_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "loaded_calls")), first_load)
