"""Tests for sales cube results and shuffle volume on synthetic data with skew and edge cases."""

import random

import pytest

from dialbook.catalog import get_reference_sql
from dialbook.operators.skew import preaggregate_hot_keys
from dialbook.plans.insights import sales_cube
from dialbook.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    measure_io_bytes,
    make_df,
    write_tables,
)

HOT_CALLERS = {
    "even": [],
    "hot caller": [7],
    "hot null and unknown callers": [None, -1],
}


def tables(data_dir, num_sales, hot_callers):
    """Write sales with nulls and duplicates, and callers with zero, one or multiple areas."""
    rng = random.Random(0)
    ids = [None, *range(num_sales // 10)]
    calls = [(rng.choice(ids), rng.choice(["IT", "it", "", None]), 1, 1) for _ in ids]
    callers = ids + hot_callers * (len(ids) // 3)
    countries = ["NL", "BE", "", None]
    products = [*"abcd", None]
    column_values = [
        [None],
        callers,
        [None],
        [None],
        [None],
        countries,
        products,
        [None, -2, 0, 5],
    ]
    sales = [[rng.choice(values) for values in column_values] for _ in range(num_sales)]
    return write_tables(
        data_dir, employee_calls=calls, employee_sales=sales + sales[:50]
    )


@pytest.mark.parametrize("hot", HOT_CALLERS.values(), ids=HOT_CALLERS)
def test_counts_distinct_callers_at_every_grouping_level(
    spark, as_if_large, tmp_path, hot
):
    data_dir = tables(tmp_path, 1000, hot)
    assert_matches_sql(
        sales_cube(spark, data_dir), data_dir, get_reference_sql(sales_cube)
    )


@pytest.mark.parametrize("hot", HOT_CALLERS.values(), ids=HOT_CALLERS)
def test_sales_are_shuffled_once(spark, as_if_large, tmp_path_factory, hot):
    data_dir = tables(tmp_path_factory.mktemp("tables"), 30_000, hot)
    sales_df = read_table(spark, data_dir, "employee_sales")
    projected_df = sales_df.select("caller_id", "country", "product_sold", "quantity")
    single_shuffle_bytes, cube_bytes = (
        measure_io_bytes(
            spark, tmp_path_factory.mktemp("log"), lambda job=job: job().toArrow()
        )
        for job in (
            lambda: projected_df.repartition("caller_id"),
            lambda: sales_cube(spark, data_dir),
        )
    )
    assert cube_bytes < 1.6 * single_shuffle_bytes


def test_only_hot_keys_are_preaggregated(spark, as_if_large):
    other_rows = [(key, "a", 1) for key in range(10, 60)] * 2
    hot_rows = [(7, "a", 2), (7, None, None), (None, "a", -1)] * 100
    df = make_df(spark, other_rows + hot_rows, "k bigint, kind string, n bigint")
    expected_sums = [(7, "a", 200), (7, None, None), (None, "a", -100)]
    assert_same_rows(
        preaggregate_hot_keys(df, ["k"], ["n"]), other_rows + expected_sums
    )
