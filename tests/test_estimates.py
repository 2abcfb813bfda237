"""Tests comparing estimates with exact results on inputs large enough for sketches to approximate."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialbook.plans import estimates
from dialbook.plans.estimates import customers
from dialbook.plans.estimates.amounts import amount_percentiles
from dialbook.sources import schemas
from dialbook.sources.tables import read_table, table_path
from tests.helpers import run_duckdb_query, collect_sorted, write_tables

# Table name -> (row count, column expressions over the row number). Unlisted columns are null.
GENERATED_TABLE_SPECS = {
    "employee_calls": (60_000, {"id": "id", "area": "if(id % 3 < 2, 'IT', null)"}),
    "employee_personal": (
        60_000,
        {
            "id": "id",
            "sales_amount": "if(id % 4 = 0, 50.5, pmod(hash(id), 100000) - 500)",
        },
    ),
    "employee_sales": (
        200_000,
        {
            "caller_id": "if(id % 3 = 0, 0, id)",
            "country": "if(id % 2 = 0, 'Belgium', 'France')",
            "company": "string(if(id % 5 < 3, floor(sqrt(pmod(hash(id), 2500))), id))",
            "recipient": "string(nullif(id % 7, 0))",
        },
    ),
    "sales_feed": (
        100_000,
        {
            "country": "'Belgium'",
            "company": "string(pmod(hash(id), 70000))",
            "sold_at": "timestamp_seconds(1740000000 + id % 20 * 200000)",
        },
    ),
}


@pytest.fixture(scope="module")
def generated_dir(spark, tmp_path_factory):
    output_dir = write_tables(tmp_path_factory.mktemp("generated"))
    for name, (num_rows, column_exprs) in GENERATED_TABLE_SPECS.items():
        df = spark.range(num_rows).select(
            [F.expr(sql).alias(c) for c, sql in column_exprs.items()]
        )
        pq.write_table(
            df.to(schemas.TABLES[name]).toArrow(), table_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(params=["generated_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result, exact):
    """Assert that the last two columns are within 3% of the exact values and all others match."""
    for actual, expected in zip(
        collect_sorted(result), collect_sorted(exact), strict=True
    ):
        assert actual[:-2] == expected[:-2]
        assert actual[-2:] == pytest.approx(expected[-2:], rel=0.03)


def test_customer_reach(spark, data_dir):
    sql = """
        SELECT (SELECT min(area) FROM employee_calls WHERE id = caller_id) AS area, country,
               count(*), count(DISTINCT company), count(DISTINCT company || '|' || recipient)
        FROM employee_sales GROUP BY 1, 2
    """
    assert_close_counts(
        estimates.approx_customer_reach(spark, data_dir),
        run_duckdb_query(data_dir, sql),
    )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, generated_dir):
    sales_df = read_table(spark, generated_dir, "employee_sales")
    calls_df = read_table(spark, generated_dir, "employee_calls")
    baseline, with_duplicates = (
        collect_sorted(customers.customer_reach(df, calls_df).drop("sale_count"))
        for df in (sales_df.coalesce(1), sales_df.union(sales_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_rolling_companies(spark, data_dir):
    sql = """
        WITH bought AS (
            SELECT DISTINCT country, make_timestamp(epoch_us(sold_at))::DATE AS day, company
            FROM sales_feed WHERE company IS NOT NULL
        )
        SELECT d.country, d.day, count(*) FILTER (b.day = d.day), count(DISTINCT company)
        FROM (SELECT DISTINCT country, day FROM bought) d
        JOIN bought b ON b.country = d.country AND d.day - b.day BETWEEN 0 AND 27
        GROUP BY 1, 2
    """
    assert_close_counts(
        estimates.approx_rolling_companies(spark, data_dir),
        run_duckdb_query(data_dir, sql),
    )


def test_frequent_companies(spark, data_dir, monkeypatch):
    monkeypatch.setattr(customers, "_SKETCHES_PER_MERGE", 2)
    sql = """
        SELECT country, company, count(*), (sum(count(*)) OVER (PARTITION BY country))::BIGINT
        FROM employee_sales WHERE country IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2
    """
    exact_counts = {
        row[:2]: row[2:] for row in collect_sorted(run_duckdb_query(data_dir, sql))
    }
    repartitioned_df = read_table(spark, data_dir, "employee_sales").repartition(5)
    result_df = customers.frequent_companies(repartitioned_df)
    approx_counts = {row[:2]: row[2:] for row in collect_sorted(result_df)}
    frequent_keys = {
        key for key, (sales, total) in exact_counts.items() if sales >= 0.01 * total
    }
    assert frequent_keys and frequent_keys <= set(approx_counts)
    for key, (estimate, country_sales) in approx_counts.items():
        sales, total = exact_counts[key]
        assert country_sales == total and sales >= 0.008 * total
        assert abs(estimate - sales) <= 0.002 * total


def test_sales_quantiles(spark, data_dir):
    sql = """
        SELECT grouping(area) = 1, area, list(sales_amount ORDER BY sales_amount)
        FROM employee_calls JOIN employee_personal USING (id)
        WHERE sales_amount IS NOT NULL GROUP BY ROLLUP (area)
    """
    result = collect_sorted(estimates.approx_sales_quantiles(spark, data_dir))
    for actual, (is_total, area, amounts) in zip(
        result, collect_sorted(run_duckdb_query(data_dir, sql)), strict=True
    ):
        assert actual[:3] == (is_total, area, len(amounts))
        tolerance = 1 + len(amounts) / 1000
        for quantile, estimate in zip((0.5, 0.75, 0.9, 0.99), actual[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_quantiles_weight_duplicate_ids_without_join_explosion(spark):
    base_df = spark.range(100_000)
    calls_df = base_df.selectExpr("1L AS id", "'IT' AS area")
    personal_df = base_df.selectExpr("1L AS id", "double(id % 3) AS sales_amount")
    stats = (10**10, 1.0, 2.0, 2.0, 2.0)
    expected = [(False, "IT", *stats), (True, None, *stats)]
    assert collect_sorted(amount_percentiles(calls_df, personal_df)) == expected
