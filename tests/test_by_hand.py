"""Test jobs on small inputs against hand-computed results. All names and addresses are synthetic."""

from datetime import date

import pytest

from dialbook.catalog import list_jobs
from dialbook.sources import schemas
from tests.helpers import assert_same_rows, utc_timestamp, write_tables

MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)
THIRD_MONDAY = date(2025, 3, 17)


def march_timestamp(day, time_of_day="12:00"):
    return utc_timestamp(f"2025-03-{day:02} {time_of_day}")


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each table as column names and rows; other columns are null."""

    def run_job(name, options=(), **tables):
        for table, (columns, *rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            tables[table] = [
                [*map(record.get, schemas.TABLES[table].names)] for record in records
            ]
        return list_jobs()[name](
            spark, write_tables(tmp_path, **tables), **dict(options)
        )

    return run_job


def test_company_retention_excludes_existing_customers(run):
    feed = [
        (2, "Old B.V.", march_timestamp(3)),
        (3, "OLD BV", march_timestamp(3)),
        (1, "Restated", march_timestamp(3)),
    ]
    feed += [
        (4, "Loyal", march_timestamp(9)),
        (5, "loyal", march_timestamp(17)),
        (6, "Once", march_timestamp(4)),
    ]
    feed += [
        (6, "Once", march_timestamp(4)),
        (7, "Later", march_timestamp(10)),
        (8, "Undated", None),
    ]
    result = run(
        "company_retention",
        employee_sales=["id company", (1, "Old B.V."), (None, None)],
        sales_feed=["id company sold_at", *feed],
    )
    assert_same_rows(
        result, [(MONDAY, 0, 2, 1.0), (MONDAY, 2, 1, 0.5), (NEXT_MONDAY, 0, 1, 1.0)]
    )


def test_spelling_variants_flags_country_codes_and_rare_values(run):
    countries = (
        ["Netherlands"] * 9 + ["NL"] * 3 + ["netherlands ", "Belgum"] + ["Belgium"] * 6
    )
    result = run(
        "spelling_variants",
        {"rare_share": 0.1},
        employee_calls=["area", ["IT"], ["IT"], ["it"], ["Italy"], [" "]],
        employee_sales=["country", *zip(countries)],
    )
    expected = [
        ("area", "it", 1, "IT"),
        ("country", "NL", 3, "Netherlands"),
        ("country", "netherlands ", 1, "Netherlands"),
        ("country", "Belgum", 1, None),
    ]
    assert_same_rows(result.drop("source"), expected)


def test_feed_delays(run):
    feed = [(1, march_timestamp(3), march_timestamp(5))] * 2 + [
        (2, march_timestamp(4), march_timestamp(7)),
        (3, march_timestamp(10), march_timestamp(9)),
    ]
    result = run(
        "feed_delays",
        sales_feed=["id sold_at sent_at", *feed, (4, None, march_timestamp(9))],
    )
    expected = [(MONDAY, 2, 3, 0, 1, 72.0), (NEXT_MONDAY, 1, 1, 1, 0, -24.0)]
    assert_same_rows(result.drop("source"), [*expected, (None, 1, 1, 0, 0, None)])


def test_overlapping_shifts(run):
    hours = {1: ("09", "12"), 2: ("09", "12"), 3: ("11", "13"), 4: ("13", "14")}
    reports = [
        (n, 7, march_timestamp(3, start), march_timestamp(3, end))
        for n, (start, end) in hours.items()
    ]
    reports += [reports[0], (5, 8, march_timestamp(3, "09"), march_timestamp(3, "12"))]
    result = run(
        "overlapping_shifts",
        calls_feed=["report_id id shift_start shift_end", *reports],
    )
    overlaps_df = result.select(
        "report_id", "earlier_report_id", "overlap_minutes", "same_hours"
    )
    assert_same_rows(overlaps_df, [(2, 1, 180.0, True), (3, 2, 60.0, False)])


def test_mailing_addresses(run):
    addresses = [
        "Oude Kade  12 , 1234ab,, Dorp",
        "Hof, 1234 AB",
        "Postbus 5, Stad",
        None,
    ]
    result = run(
        "mailing_addresses", employee_personal=["id address", *enumerate(addresses)]
    )
    expected = [
        (0, "Oude Kade", "12", "1234 AB", "Dorp", "Oude Kade  12, Dorp"),
        (1, "Hof", None, "1234 AB", None, "Hof"),
        (2, None, None, None, None, "Postbus 5, Stad"),
        (3, None, None, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_sales_cube(run):
    result = run(
        "sales_cube",
        employee_calls=["id area", (1, "IT"), (1, "Travel"), (2, "IT")],
        employee_sales=["caller_id country product_sold quantity", (1, "NL", "Pen", 5)]
        + [(1, "NL", None, -1), (2, "NL", None, None)],
    )
    grouping_sets = [(0, "IT", "NL"), (2, "IT", None), (4, None, "NL"), (6, None, None)]
    expected = [
        (grouping_id + product_bit, area, country, *values)
        for grouping_id, area, country in grouping_sets
        for product_bit, *values in [
            (0, "Pen", 1, 5, 1),
            (0, None, 2, -1, 2),
            (1, None, 3, 4, 2),
        ]
    ]
    assert_same_rows(result, expected)


def test_company_abc_classes(run):
    sales = [
        ("a", 35),
        ("a", 35),
        ("c", 10),
        ("b", 10),
        ("d", 5),
        ("e", 5),
        ("e", -9),
        (None, 9),
    ]
    result = run("company_abc_classes", employee_sales=["company quantity", *sales])
    expected = [("a", 70, 1, 0.7, "A"), ("b", 10, 2, 0.8, "A"), ("c", 10, 3, 0.9, "B")]
    assert_same_rows(result, [*expected, ("d", 5, 4, 0.95, "B"), ("e", 5, 5, 1.0, "C")])


def test_account_owners(run):
    sales = [(caller, "Shared") for caller in (3, 3, 2, 2, 1, 9, 9, 9)] + [
        (1, "Own"),
        (3, "Own"),
    ]
    result = run(
        "account_owners",
        employee_calls=["id area", (1, "IT"), (2, "IT"), (2, "Energy"), (3, "IT")],
        employee_sales=["caller_id company", *sales],
    )
    assert_same_rows(result, [("Shared", 2, 3, 5, 2, "Energy", 0.4)])


def test_address_history(run):
    changes = [
        ("A", False, 1),
        ("A", False, 2),
        ("X", False, 3),
        ("B", False, 3),
        ("B", True, 4),
    ]
    feed = [
        (change_id, 7, address, has_left, march_timestamp(day))
        for change_id, (address, has_left, day) in enumerate(
            [*changes, ("B", False, 5)]
        )
    ]
    columns = "change_id id address has_left changed_at"
    result = run("address_history", personal_feed=[columns, *feed])
    expected = [
        (7, "A", march_timestamp(1), march_timestamp(3), False),
        (7, "B", march_timestamp(3), march_timestamp(4), False),
    ]
    assert_same_rows(result, [*expected, (7, "B", march_timestamp(5), None, True)])


def test_it_data_changes(run):
    feed = [
        (1, 3, 35.0, False),
        (2, 4, 99.0, True),
        (3, 5, 1.0, False),
        (4, 6, 99.0, False),
    ]
    result = run(
        "it_data_changes",
        employee_calls=["id area", *[(n, "IT") for n in range(1, 6)], (6, "it")],
        employee_personal=[
            "id sales_amount",
            (1, 40.0),
            (2, 30.0),
            (3, 20.0),
            (4, 10.0),
            (4, 9.0),
        ],
        personal_feed=["change_id id sales_amount has_left changed_at"]
        + [(*change, march_timestamp(3)) for change in feed],
    )
    expected = [
        (1, 1, 40.0, 1, 40.0, "same"),
        (2, 2, 30.0, 3, 30.0, "down"),
        (3, 3, 20.0, 2, 35.0, "up"),
        (4, 4, 10.0, None, None, "dropped"),
        (5, None, None, 4, 1.0, "entered"),
    ]
    assert_same_rows(result, expected)


def test_column_profile(run):
    rows = [(1, "Zoë", -2.5), (1, "", None), (4, "Zoë", 7.0)]
    result = run("column_profile", employee_personal=["id name sales_amount", *rows])
    expected = [
        ("id", 3, 0, 2, 2, 1.0, 4.0),
        ("name", 3, 0, 2, 2, 0.0, 3.0),
        ("address", 3, 3, 0, 0, None, None),
        ("sales_amount", 3, 1, 2, 1, -2.5, 7.0),
    ]
    assert_same_rows(
        result.filter("source = 'employee_personal'").drop("source"), expected
    )


def test_employee_scorecard(run):
    sales = [
        (1, "a", "Pen", 2),
        (1, "a", "Pen", 2),
        (1, "b", "Ink", 4),
        (1, None, None, 9),
    ]
    result = run(
        "employee_scorecard",
        employee_calls=[
            "id area calls_made calls_successful",
            (1, "IT", 4, 3),
            (2, "HR", 1, 0),
        ],
        employee_personal=[
            "id name sales_amount",
            (1, "An", 5.0),
            (2, "Bo", None),
            (3, "Cy", 1.0),
        ],
        employee_sales=["caller_id company product_sold quantity", *sales],
    )
    expected = [
        (1, "IT", "An", 4, 3, 5.0, 4, 17, 2, "Ink"),
        (2, "HR", "Bo", 1, 0, None, 0, 0, 0, None),
    ]
    assert_same_rows(result, expected)


def test_weekly_success_trend(run):
    reports = [
        (1, 10, 5, march_timestamp(3)),
        (1, 10, 5, march_timestamp(3)),
        (2, 10, 1, march_timestamp(9, "23:59")),
    ]
    reports += [
        (3, 20, 10, march_timestamp(10, "00:00")),
        (4, 5, 5, march_timestamp(31)),
        (5, 5, None, march_timestamp(31)),
    ]
    columns = "report_id calls_made calls_successful shift_start"
    expected = [
        (None, MONDAY, 20, 6, 0.3, None, 0.3),
        (None, NEXT_MONDAY, 20, 10, 0.5, 0.3, 0.4),
        (None, date(2025, 3, 31), 5, 5, 1.0, None, 0.6),
    ]
    assert_same_rows(
        run("weekly_success_trend", calls_feed=[columns, *reports]), expected
    )


def test_clean_department_breakdown(run):
    calls = [
        (1, "IT", 8, 4),
        (2, "it ", 4, 4),
        (3, "IT", 2, 9),
        (4, "IT", 5, 1),
        (5, None, 0, 0),
    ]
    personal = [(n, "An", "1234 AB", 10.5) for n in (1, 2, 3, 4, 4, 5)]
    result = run(
        "clean_department_breakdown",
        employee_calls=["id area calls_made calls_successful", *calls],
        employee_personal=["id name address sales_amount", *personal],
    )
    expected = [
        ("IT", 42.0, 15, 20, 75.0, 21.0, 8, 12, 66.67, -21.0, -8.33),
        ("it ", 10.5, 4, 4, 100.0, *[None] * 6),
        (None, 10.5, 0, 0, *[None] * 7),
    ]
    assert_same_rows(result, expected)


def test_staff_turnover(run):
    changes = [(1, True, 3), (1, True, 4), (1, False, 17), (2, True, 5), (2, False, 5)]
    changes += [
        (3, True, 3),
        (3, False, 4),
        (3, True, 18),
        (3, False, 19),
        (None, False, 10),
    ]
    feed = [
        (n, employee_id, has_left, march_timestamp(day))
        for n, (employee_id, has_left, day) in enumerate(changes)
    ]
    result = run(
        "staff_turnover",
        employee_calls=[
            "id area",
            (1, "IT"),
            (2, "IT"),
            (2, "Travel"),
            (9, "Unstaffed"),
        ],
        employee_personal=["id", [1], [1], [2]],
        personal_feed=["change_id id has_left changed_at", *feed],
    )
    expected = [
        ("IT", MONDAY, 2, 0, 0, 1, 1, 2 / 3),
        ("IT", THIRD_MONDAY, 1, 0, 1, 0, 2, 0.0),
        (None, MONDAY, 0, 1, 0, 0, 1, 0.0),
        (None, THIRD_MONDAY, 1, 0, 1, 1, 1, 1.0),
    ]
    assert_same_rows(result, expected)


def test_hourly_staffing(run):
    shifts = [
        (1, 6, "09:00", "09:30"),
        (1, 3, "09:15", "09:45"),
        (2, 10, "09:45", "11:00"),
    ]
    shifts += [
        (3, None, "10:30", "10:45"),
        (None, 9, "09:00", "10:00"),
        (4, 9, "10:00", "09:00"),
    ]
    feed = [
        (n, *rest, march_timestamp(3, start), march_timestamp(3, end))
        for n, (*rest, start, end) in enumerate(shifts)
    ]
    columns = "report_id id calls_made shift_start shift_end"
    result = run("hourly_staffing", calls_feed=[columns, *feed, feed[0]])
    expected = [
        (None, march_timestamp(3, "09"), 2, 1, 1.0, 11.0),
        (None, march_timestamp(3, "10"), 2, 2, 1.25, 8.0),
    ]
    assert_same_rows(result, expected)


def test_call_list_assignment(run):
    sales = (
        [(1, "a")] * 3
        + [(1, "b"), (2, "b")] * 2
        + [(1, "c"), (2, "c"), (1, "d"), (9, "e")]
    )
    result = run(
        "call_list_assignment",
        {"list_size": 2},
        employee_personal=["id", [1], [1], [2]],
        employee_sales=["caller_id company", *sales, (None, "f"), (2, None)],
    )
    unassigned = [(company, None, None, None) for company in "def"]
    assert_same_rows(
        result, [("a", 1, 3, 1), ("b", 1, 2, 2), ("c", 2, 1, 1), *unassigned]
    )
