"""Test shuffle size and results of incremental department totals. All personal data is synthetic."""

from contextlib import closing

import pytest

from dialbook.plans.incremental.totals import BreakdownRefresh
from dialbook.session import overridden
from dialbook.sources.tables import read_employees, read_table
from tests.helpers import (
    assert_same_rows,
    utc_timestamp,
    measure_io_bytes,
    write_tables,
)


def make_change(change_id, employee_id, amount, day, has_left=False):
    return (
        change_id,
        employee_id,
        None,
        None,
        amount,
        has_left,
        *[utc_timestamp(f"2025-01-{day}")] * 2,
    )


def test_merge_shuffles_only_batch_rows(spark, as_if_large, tmp_path_factory):
    make_dir = tmp_path_factory.mktemp
    ids = [*range(20_000), *[7] * 5000]
    data_dir = write_tables(
        make_dir("tables"),
        employee_calls=[(n, "IT", 1, 1) for n in ids],
        employee_personal=[(n, None, None, 1.0) for n in ids],
        personal_feed=[make_change(1, 7, 2.0, 10), make_change(2, 8, 3.0, 10)],
    )
    batch_df = read_table(spark, data_dir, "personal_feed")
    with closing(
        BreakdownRefresh(*read_employees(spark, data_dir), str(make_dir("out")))
    ) as refresh:
        create_bytes = measure_io_bytes(
            spark, make_dir("log"), lambda: refresh.create(0)
        )
        merge_bytes = measure_io_bytes(
            spark, make_dir("log"), lambda: refresh.merge(batch_df, 0, 1)
        )
    assert merge_bytes < create_bytes / 20
    assert_same_rows(refresh.result(), [("IT", 25_000, 19_998 + 5001 * 2.0 + 3.0)])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_merges_edge_case_rows_across_restarts(spark, tmp_path, broadcast_limit):
    areas = [
        (1, "IT"),
        (1, "IT"),
        (1, None),
        (2, "IT"),
        (3, "HR"),
        (4, "HR"),
        (None, "IT"),
    ]
    amounts = [
        (1, 1.0),
        (1, None),
        (2, 5.0),
        (2, 5.0),
        (3, 2e16),
        (None, 9.0),
        (9, 9.0),
    ]
    feed = [make_change(10, 2, None, 20, has_left=True), make_change(11, None, 8.0, 20)]
    feed += [
        make_change(20, 2, 6.0, 19),
        make_change(21, 1, 3.0, 21),
        make_change(21, 1, 3.0, 21),
    ]
    feed += [
        make_change(30, 1, 0.25, 22),
        make_change(31, 3, None, 22),
        make_change(32, 4, 7.0, 22),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        employee_calls=[(*row, None, None) for row in areas],
        employee_personal=[(n, None, None, amount) for n, amount in amounts],
        personal_feed=feed,
    )
    changes_df = read_table(spark, data_dir, "personal_feed")
    expected = [
        [("IT", 4, 2.0), (None, 2, 1.0), ("HR", 1, 2e16)],
        [("IT", 2, 6.0), (None, 1, 3.0), ("HR", 1, 2e16)],
        [("IT", 2, 0.5), (None, 1, 0.25), ("HR", 2, 7.0)],
    ]

    def open_refresh():
        return closing(
            BreakdownRefresh(*read_employees(spark, data_dir), str(tmp_path / "out"))
        )

    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        with open_refresh() as refresh:
            refresh.create(0)
        for versions in ([1], [2, 3]):
            with open_refresh() as refresh:
                for version in versions:
                    batch_df = changes_df.filter(f"change_id div 10 = {version}")
                    refresh.merge(batch_df, version - 1, version)
                    assert_same_rows(refresh.result(), expected[version - 1])
                assert bool(get_persisted_rdd_ids() - initial_rdd_ids) == (
                    broadcast_limit == "-1"
                )
    assert get_persisted_rdd_ids() <= initial_rdd_ids
