"""Tests that predicate pushdown and column pruning still apply to salted joins."""

import re
from datetime import timedelta

import pytest

from dialbook.plans.incremental.personal import PersonalMerge
from dialbook.plans.incremental.sales import SalesMerge
from dialbook.plans.models.segments import plausible_pairs
from dialbook.plans.reports.addresses import address_list
from dialbook.session import overridden
from dialbook.sources import schemas
from dialbook.sources.tables import read_employees
from dialbook.sources.versioned import KeyedTable
from dialbook.streaming.sessions import SellingSessions
from tests.helpers import utc_timestamp, make_df, get_physical_plan

NOON = utc_timestamp("2025-03-03 12:00")


def parse_scans(df, directory):
    """Return the column names and pushed filters for each scan of ``directory`` in a salted plan."""
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(df)
    assert "_salt" in plan
    scans = re.findall(
        rf"Location: \S+ \S*{directory}.*PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    assert scans
    return [(re.findall(r"(\w+):", schema), filters) for filters, schema in scans]


@pytest.mark.parametrize(
    "pairs, table, columns, pushed",
    [
        (address_list, "calls", "id area", "EqualTo(area,Marketing)"),
        (address_list, "personal", "id address", ""),
        (
            plausible_pairs,
            "calls",
            "id calls_made calls_successful",
            "GreaterThan(calls_made,0)",
        ),
        (plausible_pairs, "personal", "id sales_amount", "IsNotNull(sales_amount)"),
    ],
)
def test_employee_join_pushdown_with_hot_key(
    spark, as_if_large, odd_dir, pairs, table, columns, pushed
):
    for read_columns, filters in parse_scans(
        pairs(*read_employees(spark, odd_dir)), f"employee_{table}"
    ):
        assert read_columns == columns.split() and pushed in filters


@pytest.mark.parametrize(
    "kind, schema, feed, columns, pushed",
    [
        (SalesMerge, schemas.SALES, schemas.SALES_FEED, 3, "Not(EqualTo(origin,new))"),
        (
            PersonalMerge,
            schemas.PERSONAL,
            schemas.PERSONAL_FEED,
            8,
            "IsNotNull(changed_at)",
        ),
    ],
)
def test_merge_pushdown_with_hot_key(
    spark, as_if_large, tmp_path, monkeypatch, kind, schema, feed, columns, pushed
):
    def make_hot_key_df(row_schema, num_rows):
        values = {"id": 7, "change_id": 1, "has_left": False, "changed_at": NOON}
        return make_df(
            spark, [[*map(values.get, row_schema.names)]] * num_rows, row_schema
        )

    merge = kind(make_hot_key_df(schema, 50), str(tmp_path))
    merge.create(0)
    for version in (1, 2):
        merge.merge(make_hot_key_df(feed, 1), version - 1, version)
    monkeypatch.setattr(merge.table, "upsert", lambda version, changes: changes)
    for read_columns, filters in parse_scans(
        merge.merge(make_hot_key_df(feed, 1), 2, 3), "snapshots"
    ):
        assert len(read_columns) == columns and pushed in filters


def test_sessionization_pushdown_with_hot_key(
    spark, as_if_large, tmp_path, monkeypatch
):
    def make_batch_df(hours):
        rows = [(7, NOON + timedelta(hours=hour), 1) for hour in hours]
        return make_df(
            spark, rows, "caller_id bigint, sold_at timestamp, quantity bigint"
        )

    job = SellingSessions(spark, str(tmp_path))
    upsert_args = []
    job.store(make_batch_df(range(100)), 0)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda *args, deleted: upsert_args.extend(args)
    )
    job.store(make_batch_df([1]), 1)
    for read_columns, filters in parse_scans(
        upsert_args[-1], f"part={(NOON - utc_timestamp('1970-01-01')).days}]"
    ):
        assert len(read_columns) == 7 and "deleted" in filters
    assert (
        len(
            {re.search(r"part=\d+|$", file)[0] for file in upsert_args[-1].inputFiles()}
            - {""}
        )
        == 1
    )
