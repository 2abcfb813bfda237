"""Tests for the shared workspace directory and incrementally written versioned tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dialbook.session import overridden, run_concurrently
from dialbook.sources.versioned import BatchLog, KeyedTable
from dialbook.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    restage,
    stage,
    step,
    temporary_folder,
)
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_sorted

SCHEMA = "k bigint, v string"
INITIAL_ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")]


def make_table_with_changes(spark, path, max_changes=32):
    table = KeyedTable(spark, str(path), SCHEMA, ["k"], max_changes)
    table.replace(-1, make_df(spark, INITIAL_ROWS, SCHEMA))
    for version, rows in [
        (9, [(1, "x"), (2, "gone"), (4, "gone")]),
        (10, [(None, "y"), (4, "z")]),
    ]:
        table.upsert(
            version, make_df(spark, rows, SCHEMA), deleted=F.col("v") == "gone"
        )
    return table


def test_intermediate_results_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in stage(materialized_df).inputFiles()
    )


def test_only_staged_tables_are_released(spark, odd_dir):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    staged_df = stage(spark.range(3))
    restaged_df = restage(staged_df, staged_df.filter("id > 0"))
    with step():
        scoped_dfs = [
            stage(restaged_df),
            *run_concurrently(spark, [lambda: stage(restaged_df)]),
        ]
        assert all(map(exists, scoped_dfs))
    assert not any(map(exists, [staged_df, *scoped_dfs])) and restaged_df.count() == 2
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{odd_dir}/employee_calls.parquet"))


@pytest.mark.parametrize("master", ["yarn", "spark://example.invalid:7077"])
def test_local_temp_directory_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        temporary_folder(master)


def test_overridden_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize("max_changes, snapshots", [(32, 1), (2, 2), (1, 3)])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, max_changes, snapshots
):
    table = make_table_with_changes(spark, tmp_path, max_changes)
    unchanged_rows = [(3, "c"), (3, "c")]
    assert table.version() == 10
    assert len(list((tmp_path / "snapshots").iterdir())) == snapshots
    assert_same_rows(table.read(), [(1, "x"), (4, "z"), (None, "y"), *unchanged_rows])
    assert_same_rows(table.read(9), [(1, "x"), (None, "d"), *unchanged_rows])
    assert_same_rows(table.read(0), INITIAL_ROWS)
    assert_same_rows(table.read(-2), [])


def test_compaction_preserves_rows_and_eliminates_join_on_read(spark, tmp_path):
    table = make_table_with_changes(spark, tmp_path)
    expected = collect_sorted(table.read())
    table.compact()
    table.compact()
    assert_same_rows(table.read(), expected)
    assert table.version() == 10 and "Join" not in get_physical_plan(table.read())


def test_compaction_rewrites_only_modified_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], 1, F.zeroifnull("k"))
    table.replace(0, make_df(spark, INITIAL_ROWS, SCHEMA))
    table.upsert(
        1, make_df(spark, [(1, "x"), (2, "gone")], SCHEMA), deleted=F.col("v") == "gone"
    )
    rewritten = sorted(
        path.name for path in tmp_path.glob("snapshots/version=1/part=*")
    )
    assert rewritten == ["part=1", "part=2"]
    assert_same_rows(table.read(), [(1, "x"), (3, "c"), (3, "c"), (None, "d")])
    assert_same_rows(table.read(parts={0, 2}), [(None, "d")])


def test_compaction_preserves_all_rows_of_keyless_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, [], 2, F.col("k"))
    for version in range(3):
        table.upsert(version, make_df(spark, [(1, "a"), (version, "b")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a")] * 3 + [(0, "b"), (1, "b"), (2, "b")])


def test_filtered_read_excludes_superseded_rows(spark, tmp_path):
    result_df = make_table_with_changes(spark, tmp_path).read(
        columns=["k"], where="v IN ('a', 'c', 'gone', 'z')"
    )
    assert_same_rows(result_df, [(3,), (3,), (4,)])


def test_rows_can_be_read_by_key(spark, as_if_large, tmp_path):
    keys_df = make_df(spark, [(2,), (3,), (3,), (None,)], "k bigint")
    result_df = make_table_with_changes(spark, tmp_path).read(keys=keys_df)
    assert_same_rows(result_df, [(3, "c"), (3, "c"), (None, "y")])


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.write(0, make_df(spark, [(1, "whole")], SCHEMA))
    log.write(1, make_df(spark, [(2, "half")], SCHEMA))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_same_rows(log.read(), [(1, "whole")])
    log.write(1, make_df(spark, [(2, "again")], SCHEMA))
    assert_same_rows(log.read(), [(1, "whole"), (2, "again")])
