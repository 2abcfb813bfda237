"""Tests for the streaming jobs: crash recovery, out-of-order data and state retention."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dialbook import streaming
from dialbook.sources import schemas
from dialbook.sources.csv_input import read_by_position
from dialbook.sources.tables import read_table
from dialbook.streaming.addresses import LiveAddressList
from dialbook.streaming.calls import LiveBestPerformers, LiveCallTotals
from dialbook.streaming.sales import (
    LiveTopProducts,
    SalesIngestion,
    SlidingCountrySales,
)
from dialbook.streaming.sessions import SellingSessions
from dialbook.streaming.shifts import ShiftSales
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    utc_timestamp,
    track_partitions_read,
    write_tables,
)

# Maps each job to (implementing class, whether it requires the call counts, input feeds).
STREAMS = {
    streaming.stream_best_performers: (LiveBestPerformers, False, ["calls_feed"]),
    streaming.stream_marketing_addresses: (LiveAddressList, True, ["personal_feed"]),
    streaming.stream_sales_ingest: (SalesIngestion, True, ["sales_feed"]),
    streaming.stream_selling_sessions: (SellingSessions, False, ["sales_feed"]),
    streaming.stream_shift_sales: (ShiftSales, False, ["calls_feed", "sales_feed"]),
    streaming.stream_sliding_country_sales: (
        SlidingCountrySales,
        False,
        ["sales_feed"],
    ),
    streaming.stream_top_products_netherlands: (LiveTopProducts, True, ["sales_feed"]),
}
NOON = utc_timestamp("2025-03-03 12:00")
TODAY = (NOON - utc_timestamp("1970-01-01")).days
MINUTES_A_DAY = 24 * 60


def process_messages(job, input_dir, **feeds):
    """Add one file per feed to ``input_dir`` and run ``job`` until they are processed."""
    streams = []
    for name, rows in feeds.items():
        feed_dir = input_dir / name
        schema = schemas.TABLES[name]
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schema),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        streams.append(job.spark.readStream.schema(schema).parquet(str(feed_dir)))
    query = job.start(*streams, state_partitions=1)
    query.awaitTermination()
    return query


def make_sale(sale_id, offset_minutes):
    sold_at = NOON + timedelta(minutes=offset_minutes)
    return sale_id, 7, None, None, None, "Belgium", None, 1, sold_at, sold_at


def test_running_query_updates_totals_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = LiveCallTotals(spark, str(tmp_path))
    input_dir.mkdir()
    calls_df = read_by_position(spark.readStream, str(input_dir), schemas.CALLS)
    expected_totals = {
        "1,IT,10,5": ("IT", 1, 0, 10, 5, 50.0),
        "2,IT,10,n/a": ("IT", 2, 1, 20, 5, 25.0),
    }
    query = job.start(calls_df, interval="100 milliseconds", state_partitions=1)
    try:
        for index, (line, expected) in enumerate(expected_totals.items()):
            staging_file = tmp_path / "upload"
            staging_file.write_text(f"id,area,calls_made,calls_successful\n{line}\n")
            staging_file.rename(input_dir / f"{index}.csv")
            query.processAllAvailable()
            assert_same_rows(job.result(), [expected])
    finally:
        query.stop()


def test_late_sale_merges_two_stored_sessions(spark, tmp_path):
    job = SellingSessions(spark, str(tmp_path))
    one_pm = NOON + timedelta(hours=1)
    process_messages(job, tmp_path, sales_feed=[make_sale(1, 0), make_sale(2, 60)])
    assert_same_rows(job.result(), [(7, NOON, NOON, 1, 1), (7, one_pm, one_pm, 1, 1)])
    process_messages(job, tmp_path, sales_feed=[make_sale(3, 30)])
    assert_same_rows(job.result(), [(7, NOON, one_pm, 3, 3)])


def test_second_replay_adds_new_feed_records(spark, tmp_path):
    for count in (2, 3):
        feed = [make_sale(sale_id, 10 * sale_id) for sale_id in range(count)]
        data_dir = write_tables(tmp_path / f"{count} sales", sales_feed=feed)
        sessions_df = streaming.stream_selling_sessions(spark, data_dir, str(tmp_path))
        assert_same_rows(sessions_df.select("sale_count"), [(count,)])


def test_heavily_duplicated_feed_is_deduplicated_before_replay(
    spark, as_if_large, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", sales_feed=[make_sale(1, 0)] * 500 + [make_sale(2, 0)]
    )
    windows_df = streaming.stream_sliding_country_sales(spark, data_dir, str(tmp_path))
    assert_same_rows(windows_df.select("sale_count"), [(2,)] * 4)
    assert pq.read_table(tmp_path / "country_windows" / "inbox").num_rows == 2


def test_live_stream_drops_most_duplicates_before_stateful_deduplication(
    spark, tmp_path
):
    job = SlidingCountrySales(spark, str(tmp_path))
    sales = [make_sale(1, 0)] * 25_000 + [
        make_sale(2, 0),
        make_sale(None, 0),
        make_sale(None, 0),
    ]
    state_operators = process_messages(
        job, tmp_path, sales_feed=sales
    ).lastProgress.stateOperators
    (dedup_operator,) = [op for op in state_operators if op.operatorName == "dedupe"]
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(job.result().select("sale_count"), [(3,)] * 4)


def test_state_partition_count_follows_session_config_for_small_feed(
    spark, as_if_large, tmp_path
):
    data_dir = write_tables(tmp_path / "data", sales_feed=[make_sale(1, 0)])
    streaming.stream_sales_ingest(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("sales_intake/checkpoint/state/0/[0-9]*"))) == 4


def test_multi_day_session_is_extended_without_splitting(spark, tmp_path):
    job = SellingSessions(spark, str(tmp_path))
    end = NOON + timedelta(days=3)
    process_messages(job, tmp_path, sales_feed=[make_sale(0, 0)])
    process_messages(
        job, tmp_path, sales_feed=[make_sale(n, 30 * n) for n in range(1, 144)]
    )
    process_messages(job, tmp_path, sales_feed=[make_sale(144, 30 * 144)])
    assert_same_rows(job.result(), [(7, NOON, end, 145, 145)])


def test_very_late_sale_reads_only_relevant_session_partitions(
    spark, tmp_path, monkeypatch
):
    job = SellingSessions(spark, str(tmp_path))
    process_messages(
        job,
        tmp_path,
        sales_feed=[make_sale(day, day * MINUTES_A_DAY) for day in range(12)],
    )
    partitions_read = track_partitions_read(monkeypatch)
    process_messages(
        job,
        tmp_path,
        sales_feed=[
            make_sale(20, 2 * MINUTES_A_DAY),
            make_sale(21, 11 * MINUTES_A_DAY),
        ],
    )
    assert {day - TODAY for day in partitions_read} == {1, 2, 10, 11}
    assert_same_rows(job.result().groupBy("sale_count").count(), [(1, 10), (2, 2)])


def test_very_late_report_reads_only_relevant_event_partitions(
    spark, tmp_path, monkeypatch
):
    job = ShiftSales(spark, str(tmp_path))
    start = NOON + timedelta(days=2)
    sales = [make_sale(day, day * MINUTES_A_DAY) for day in range(12)]
    process_messages(job, tmp_path, calls_feed=[], sales_feed=sales[:-1])
    partitions_read = track_partitions_read(monkeypatch)
    report = (1, 7, "IT", 5, 1, start, start + timedelta(hours=1))
    process_messages(
        job, tmp_path, calls_feed=[(*report, sales[-1][-1])], sales_feed=sales[-1:]
    )
    assert {day - TODAY for day in partitions_read} == {1, 2, 3, 10, 11}
    assert_same_rows(job.result(), [(1, 7, 1, 1, 1)])


def test_watermark_evicts_old_state_but_preserves_results(spark, tmp_path):
    job = SlidingCountrySales(spark, str(tmp_path), horizon="3 days")
    month_minutes = 30 * 24 * 60
    process_messages(
        job, tmp_path, sales_feed=[make_sale(1, 0), make_sale(2, month_minutes)]
    )
    query = process_messages(
        job, tmp_path, sales_feed=[make_sale(1, 0), make_sale(2, month_minutes)]
    )
    assert sorted(op.numRowsTotal for op in query.lastProgress.stateOperators) == [1, 4]
    assert_same_rows(job.result().select("sale_count"), [(1,)] * 8)
