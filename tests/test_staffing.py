"""Tests for hourly staffing: overlapping shifts and shuffle volume. All reports are synthetic."""

import random
from datetime import timedelta

import pytest

from dialbook.catalog import get_reference_sql
from dialbook.plans.insights import hourly_staffing
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    measure_io_bytes,
    write_tables,
)

MIDNIGHT = utc_timestamp("2025-03-03")


def make_shift_report(report_id, employee_id, area, calls, start_hour, end_hour):
    """Build a calls feed row, with the shift bounds given in hours after midnight."""
    bounds = [
        None if hours is None else MIDNIGHT + timedelta(hours=hours)
        for hours in (start_hour, end_hour)
    ]
    return report_id, employee_id, area, calls, None, *bounds, MIDNIGHT


def test_nested_and_resumed_shifts(spark, tmp_path):
    shifts = [
        (1, 5, 0, 2.5),
        (1, 3, 0.5, 2),
        (1, 1, 2.25, 2.5),
        (1, 2, 2.75, 3.25),
        (2, 4, 2.5, 3),
    ]
    feed = [
        make_shift_report(n, employee_id, "IT", *rest)
        for n, (employee_id, *rest) in enumerate(shifts)
    ]
    result_df = hourly_staffing(spark, write_tables(tmp_path, calls_feed=feed))
    hourly_metrics = [
        (1, 1, 1.0, 3.0),
        (1, 1, 1.0, 4.0),
        (2, 2, 1.25, 7.0),
        (1, 1, 0.25, 1.0),
    ]
    expected = [
        ("IT", MIDNIGHT + timedelta(hours=n), *row)
        for n, row in enumerate(hourly_metrics)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "ids", [range(20), [*range(20), *[7] * 80]], ids=["even", "hot id"]
)
def test_overlapping_shifts_with_nulls_and_duplicates(
    spark, as_if_large, tmp_path, ids
):
    rng, feed = random.Random(0), []
    for report_id in range(600):
        start = rng.choice([rng.randrange(800) / 4, rng.uniform(0, 200)])
        duration = rng.choice(
            [-1, 0, 0.25, 1, 1, rng.random(), rng.uniform(0, 9), 24, 24.25]
        )
        employee_and_area = rng.choice([None, *ids]), rng.choice(["IT", "", None])
        feed.append(
            make_shift_report(
                report_id,
                *employee_and_area,
                rng.choice([None, -3, 0, 8]),
                start,
                start + duration,
            )
        )
    feed += [
        make_shift_report(600, 7, "IT", 1, None, 1),
        make_shift_report(601, 7, "IT", 1, 1, None),
        *feed[::3],
    ]
    feed += [
        make_shift_report(report_id, 3, "IT", calls, 1, 2)
        for report_id in (602, None)
        for calls in (1, 2, 1)
    ]
    data_dir = write_tables(tmp_path, calls_feed=feed)
    assert_matches_sql(
        hourly_staffing(spark, data_dir), data_dir, get_reference_sql(hourly_staffing)
    )


@pytest.mark.parametrize("employees", [500, 1], ids=["even", "hot id"])
def test_long_shifts_add_limited_io_overhead(spark, as_if_large, tmp_path, employees):
    def measure_staffing_io(hours):
        starts = [n / 101 for n in range(5000)]
        feed = [
            make_shift_report(n, n % employees, "IT", 9, t, t + hours)
            for n, t in enumerate(starts)
        ]
        data_dir = write_tables(tmp_path / f"tables-{hours}", calls_feed=feed)
        (log_dir := tmp_path / f"log-{hours}").mkdir()
        return measure_io_bytes(
            spark, log_dir, lambda: hourly_staffing(spark, data_dir).collect()
        )

    assert measure_staffing_io(20) < 1.5 * measure_staffing_io(1)
