"""Tests that merges produce the same table after a crash, a replay or different batch boundaries."""

import pytest

from dialbook.catalog import get_reference_sql
from dialbook.plans import incremental
from dialbook.plans.incremental.personal import PersonalMerge
from dialbook.plans.incremental.sales import SalesMerge
from dialbook.plans.incremental.totals import BreakdownRefresh, CallTotalsMerge
from dialbook.sources import schemas
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import IDS_PER_RUN
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    make_df,
    track_partitions_read,
    make_sales_df,
)

# Job -> (merge class, base tables, feed table).
MERGES = {
    incremental.personal_upsert: (
        PersonalMerge,
        ["employee_personal"],
        "personal_feed",
    ),
    incremental.sales_merge: (SalesMerge, ["employee_sales"], "sales_feed"),
    incremental.call_totals_merge: (CallTotalsMerge, ["employee_calls"], "calls_feed"),
    incremental.department_breakdown_refresh: (
        BreakdownRefresh,
        ["employee_calls", "employee_personal"],
        "personal_feed",
    ),
}


@pytest.mark.parametrize("job", MERGES)
def test_interrupted_batch_is_merged_exactly_once(spark, odd_dir, tmp_path, job):
    merge_cls, tables, feed_name = MERGES[job]
    feed_df = read_table(spark, odd_dir, feed_name)

    def run_merge():
        merge = merge_cls(
            *[read_table(spark, odd_dir, name) for name in tables], str(tmp_path)
        )
        merge.run(feed_df, batches=2)
        return merge

    interrupted_merge = run_merge()
    previous_version = 1
    final_version = 2
    # Simulate a crash by removing the _SUCCESS marker of the last table the batch wrote.
    max(
        tmp_path.rglob(f"version={final_version}/_SUCCESS"),
        key=lambda marker: marker.stat().st_mtime,
    ).unlink()
    assert interrupted_merge.table.version() == previous_version

    assert_matches_sql(run_merge().result(), odd_dir, get_reference_sql(job))
    files = sorted(tmp_path.rglob("*"))
    assert run_merge().table.version() == final_version
    assert sorted(tmp_path.rglob("*")) == files


def test_late_arriving_change_does_not_overwrite_newer_state(spark, tmp_path):
    def make_change(change_id, employee_id, has_left, changed_day, sent_day):
        timestamps = utc_timestamp(f"2025-01-{changed_day}"), utc_timestamp(
            f"2025-01-{sent_day}"
        )
        return (
            change_id,
            employee_id,
            f"version {change_id}",
            None,
            None,
            has_left,
            *timestamps,
        )

    base_rows = [
        (1, "stored", None, 1.0),
        (2, "stored", None, 2.0),
        (2, "stored", None, 3.0),
    ]
    on_time_changes = [
        make_change(1, 1, True, "10", "10"),
        make_change(2, 2, False, "10", "10"),
    ]
    late_changes = [
        make_change(3, 1, False, "09", "20"),
        make_change(4, 2, True, "09", "20"),
    ]
    merge = PersonalMerge(make_df(spark, base_rows, schemas.PERSONAL), str(tmp_path))
    for feed in (on_time_changes, on_time_changes + late_changes):
        merge.run(make_df(spark, feed, schemas.PERSONAL_FEED), batches=1)
        assert_same_rows(
            merge.result(), [(2, "version 2", None, None, utc_timestamp("2025-01-10"))]
        )


def test_small_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    base_df = make_sales_df(
        spark, "id", [(bucket * IDS_PER_RUN,) for bucket in range(6)]
    )
    merge = SalesMerge(base_df, str(tmp_path))
    merge.create(0)
    messages = [
        (IDS_PER_RUN, utc_timestamp("2025-01-01")),
        (5 * IDS_PER_RUN + 1, utc_timestamp("2025-04-01")),
    ]
    partitions_read = track_partitions_read(monkeypatch)
    merge.run(
        make_sales_df(spark, "id sent_at", messages, schemas.SALES_FEED), batches=1
    )
    assert partitions_read == {1, 5}
    origin_counts_df = merge.result().groupBy("origin").count()
    assert_same_rows(origin_counts_df, [("kept", 5), ("new", 1), ("restated", 1)])
