"""Tests for the erasure and warehouse jobs' stored data. All people and companies are fictional."""

import pyarrow.parquet as pq
import pytest

from dialbook.plans.incremental import (
    erase_departed_employees,
    erasure,
    sales_warehouse_load,
)
from tests.helpers import assert_same_rows, utc_timestamp, collect_sorted, write_tables

NOON = utc_timestamp("2025-03-03 12:00")


def make_sale(sale_id, caller_id, company, quantity):
    return sale_id, caller_id, company, None, None, "NL", None, quantity


def write_tables_with_departures(data_dir, *departed_ids):
    return write_tables(
        data_dir,
        employee_personal=[(1, "An", "Kade 1", 5.0), (2, "Bo", "Kade 2", 7.0)],
        employee_sales=[make_sale(1, 1, "a", 3), make_sale(2, 2, "b", 4)],
        personal_feed=[
            (n, n, "Gone", None, None, True, NOON, NOON) for n in departed_ids
        ],
    )


def test_erasure_rerun_leaves_no_copies_of_erased_data(spark, tmp_path):
    output_dir = tmp_path / "out"
    for departed_ids in ([], [1]):
        data_dir = write_tables_with_departures(
            tmp_path / f"{len(departed_ids)} departed", *departed_ids
        )
        erase_departed_employees(spark, data_dir, str(output_dir))
    rows_by_table = {
        path.stem: collect_sorted(pq.read_table(path))
        for path in (output_dir / "erased").iterdir()
    }
    assert {name: rows for name, rows in rows_by_table.items() if rows} == {
        "employee_personal": [(2, "Bo", "Kade 2", 7.0)],
        "employee_sales": [make_sale(1, None, "a", 3), make_sale(2, 2, "b", 4)],
    }
    audit_rows = [
        row
        for row in collect_sorted(pq.read_table(output_dir / "erasure_audit"))
        if any(row[1:])
    ]
    assert audit_rows == [
        ("employee_personal", 1, 0),
        ("employee_sales", 0, 1),
        ("personal_feed", 1, 0),
    ]
    with pytest.raises(ValueError, match="replace their input"):
        erase_departed_employees(spark, f"file://{output_dir}/erased/", str(output_dir))


def test_incomplete_erasure_raises_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "erased", lambda df, *args: df)
    with pytest.raises(RuntimeError, match="remain in"):
        erase_departed_employees(spark, write_tables_with_departures(tmp_path, 1))


def test_warehouse_preserves_surrogate_keys_and_checks_referential_integrity(
    spark, tmp_path
):
    def run_load(run_name, *messages):
        data_dir = write_tables(
            tmp_path / run_name,
            employee_calls=[(7, "Travel", 1, 1), (7, "IT", 1, 1), (None, "HR", 1, 1)],
            employee_sales=[
                make_sale(1, 7, "m", 5),
                make_sale(1, 7, "m", 5),
                make_sale(None, None, "z", None),
            ],
            sales_feed=[(*message, NOON, NOON) for message in messages],
        )
        return sales_warehouse_load(spark, data_dir, str(tmp_path))

    updated_sale = make_sale(1, 10, "z", 2)
    new_sale = make_sale(2, 7, "a", -1)
    run_load("first", updated_sale)
    expected = [
        ("caller", None, 1, 1, None, 1, 0),
        ("caller", "7", 2, 1, "IT", 1, -1),
        ("caller", "10", 3, 2, None, 1, 2),
        ("company", "m", 1, 1, None, 0, 0),
        ("company", "z", 2, 1, None, 2, 2),
        ("company", "a", 3, 2, None, 1, -1),
        ("country", "NL", 1, 1, None, 3, 1),
        ("product", None, 1, 1, None, 3, 1),
    ]
    assert_same_rows(run_load("grown", updated_sale, new_sale, new_sale), expected)
    assert_same_rows(run_load("replayed", updated_sale, new_sale), expected)

    (tmp_path / "sales_warehouse" / "company" / "version=2" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="exactly one member"):
        run_load("damaged")
