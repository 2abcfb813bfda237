"""Tests for the management reports on small, hand-verifiable datasets. All people are fictional."""

import pytest

from dialbook.plans import reports
from dialbook.plans.reports.addresses import address_list
from dialbook.plans.reports.bonus import bonus_advice
from dialbook.plans.reports.departments import breakdown
from dialbook.plans.reports.performers import top_performers
from dialbook.plans.reports.top_sellers import top_sellers, top_sellers_per_area
from dialbook.sources import schemas
from dialbook.sources.tables import read_employees
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    get_physical_plan,
    make_sales_df,
    make_employee_dfs,
    write_tables,
)


def test_it_report_writes_single_sorted_file_and_overwrites_on_rerun(spark, tmp_path):
    amounts = [9999.5, None, 100000.25, 9999.5, 99653.96]
    data_dir = write_tables(
        tmp_path / "data",
        employee_calls=[
            *[(n, "IT", 4, 3) for n in range(5)],
            (0, "HR", 2, 1),
            (2, "HR", 2, 1),
        ],
        employee_personal=[
            (n, "Zoë", "Kade 1, Dorp", amount) for n, amount in enumerate(amounts)
        ],
    )
    reports.it_data(spark, data_dir, str(tmp_path))
    header, *records = read_csv_records(tmp_path / "it_data")
    assert header == [*schemas.CALLS.names, "name", "address", "sales_amount"]
    assert [record[0] for record in records] == ["2", "4", "0", "3", "1"]

    reports.it_data(spark, data_dir, str(tmp_path), area="HR", limit=1)
    top_record = ["2", "HR", "2", "1", "Zoë", "Kade 1, Dorp", "100000.25"]
    assert read_csv_records(tmp_path / "it_data") == [header, top_record]


@pytest.mark.parametrize(
    "job, folder",
    [
        (reports.marketing_address_info, "marketing_address_info"),
        (reports.department_breakdown, "department_breakdown"),
        (reports.best_performers, "best_performers"),
        (reports.top_3_bonus_candidates, "top_3"),
        (
            reports.top_3_most_sold_per_department_netherlands,
            "top_3_most_sold_per_department_netherlands",
        ),
        (reports.best_salesperson, "best_salesperson"),
        (reports.sales_per_successful_call, "extra_insight_one"),
        (reports.product_share_by_country, "extra_insight_two"),
    ],
)
def test_output_csv_matches_returned_dataframe(spark, odd_dir, tmp_path, job, folder):
    result_df = job(spark, odd_dir, str(tmp_path))
    header, *records = read_csv_records(tmp_path / folder)
    parsers = [
        {"string": str, "double": float}.get(dtype, int)
        for _, dtype in result_df.dtypes
    ]
    parsed = [
        [parse(f) if f else None for parse, f in zip(parsers, record)]
        for record in records
    ]
    assert header == result_df.columns
    assert_same_rows(result_df.replace("", None), parsed)


def test_department_success_rate_is_weighted_by_call_count(spark):
    tables = make_employee_dfs(
        spark, [("IT", 2, 2, 0.1), ("IT", 198, 135, 0.2), (None, 0, 0, None)]
    )
    expected = [("IT", 0.3, 137.0, 200.0, "68.5%"), (None, None, 0.0, 0.0, None)]
    assert_same_rows(breakdown(*tables), expected)


def test_performers_tie_on_rounded_ratio_and_must_exceed_threshold(spark):
    successes = {"IT": [1000, 951, 950, 945, 940], "HR": [755, 754]}
    rows = [
        (area, 1000, count, 1.0)
        for area, counts in successes.items()
        for count in counts
    ]
    tables = make_employee_dfs(spark, rows)
    ranks_df = top_performers(*tables).select("id", "rank")
    assert_same_rows(ranks_df, [(0, 1), (1, 2), (2, 2), (3, 2), (5, 1)])
    ranks_df = top_performers(*tables, ranks=5, threshold=0.9).select("id", "rank")
    assert_same_rows(ranks_df, [(0, 1), (1, 2), (2, 2), (3, 2), (4, 5)])


def test_duplicate_ids_in_both_tables_do_not_cause_join_explosion(spark):
    base_df = spark.range(100_000)
    calls_df = base_df.selectExpr("1L", "'IT'", "4L", "3L").toDF(*schemas.CALLS.names)
    personal_df = base_df.selectExpr("1L", "'A'", "'B'", "double(id % 2)").toDF(
        *schemas.PERSONAL.names
    )
    assert_same_rows(
        breakdown(calls_df, personal_df), [("IT", 5e9, 3e10, 4e10, "75.0%")]
    )
    assert_same_rows(
        top_sellers(calls_df, personal_df, limit=2),
        [(1, "IT", 4, 3, "A", "B", 1.0)] * 2,
    )
    assert top_sellers_per_area(calls_df, personal_df).count() == 100


def test_address_list_pushes_down_area_filter_and_prunes_columns(spark, supplied_dir):
    plan = get_physical_plan(address_list(*read_employees(spark, supplied_dir)))
    assert "EqualTo(area,Marketing)" in plan
    assert (
        "struct<id:bigint,area:string>" in plan
        and "struct<id:bigint,address:string>" in plan
    )


def test_bonus_penalizes_small_samples_and_excludes_ineligible_records(spark):
    employees = {
        "steady": ("IT", 100, 90, 500.0),
        "lucky": ("IT", 3, 3, 500.0),
        "misfiled and less lucrative": ("it ", 100, 90, 50.0),
        "more successes than calls": ("IT", 10, 50, 900.0),
        "below the threshold": ("IT", 100, 75, 900.0),
        "without an area": (None, 100, 99, 900.0),
        "without an amount": ("HR", 100, 80, None),
        "with bookings": ("HR", 100, 80, None),
    }
    sales_df = make_sales_df(spark, "caller_id quantity", [(7, 2), (6, -2), (None, 1)])
    candidates = bonus_advice(
        *make_employee_dfs(spark, employees.values()), sales_df
    ).collect()
    assert sorted(
        (row.area, row.position, row.id, row.recommended) for row in candidates
    ) == [
        ("HR", 1, 7, True),
        ("HR", 2, 6, False),
        ("IT", 1, 0, True),
        ("IT", 2, 1, False),
        ("IT", 3, 2, False),
    ]
    (top_candidate,) = [row for row in candidates if row.id == 0]
    assert top_candidate.score == pytest.approx(0.4 * 0.8256 + 0.4, abs=1e-4)
    assert "90% of 100 calls succeeded" in top_candidate.reason
