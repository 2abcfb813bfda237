import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dialbook.llm import sharding
from dialbook.llm.sharding import write_shuffled_shards
from dialbook.session import overridden
from dialbook.workspace import stage
from tests.helpers import LARGE_INPUT_SETTINGS, make_df, sort_rows, collect_sorted
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_documents,
    with_extra_columns,
)


def assert_balanced_and_contiguous(df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted(df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assigns_one_slot_per_edge_case_row(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "a"), (3, "long " * 200_000), (3, "b"), (4, "b")]
    rows += [(None, None)] * 3 + [(5, "copy")] * 5_000
    result = write_shuffled_shards(
        make_df(spark, rows, DOCUMENT_SCHEMA), f"{tmp_path}/out", shards=7
    )
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(rows)
    assert_balanced_and_contiguous(result, 7)
    assert len(list(tmp_path.glob("out/shard=*"))) == 7


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    df = make_documents(spark, ["same"] * 4_000)

    def write_shards(source_df, name, seed):
        return write_shuffled_shards(
            source_df, f"{tmp_path}/{name}", 4, seed, bucket_bytes=128
        )

    baseline_df = write_shards(df, "first", seed=1)
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert collect_sorted(
            write_shards(df.repartition(5), "again", seed=1)
        ) == collect_sorted(baseline_df)
    assert_balanced_and_contiguous(baseline_df, 4)

    orderings = [
        [
            position
            for _, position in collect_sorted(
                result.selectExpr("doc_id", "shard * 1000 + slot")
            )
        ]
        for result in (baseline_df, write_shards(df, "other", seed=2))
    ]
    assert np.abs(np.corrcoef([range(4_000), *orderings]) - np.eye(3)).max() < 0.06


def test_writes_one_file_per_bucket_in_slot_order(spark, tmp_path):
    write_shuffled_shards(
        make_documents(spark, ["text"] * 6_400), f"{tmp_path}/out", shards=1
    )
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    slots_per_file = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert [slot for slots in slots_per_file for slot in slots] == list(range(6_400))
    assert len(slots_per_file) == 64 and max(map(len, slots_per_file)) < 150


def test_only_duplicate_rows_are_reshuffled(spark, tmp_path, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(sharding, "stage", stage_spy)
    rows = [(n, "own") for n in range(2_000)] + [(-1, "copy")] * 1_000
    input_df = make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    result = write_shuffled_shards(input_df, f"{tmp_path}/out", shards=4)
    assert [df.count() for df in staged_dfs if "record" in df.columns] == [1_000]
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(rows)
    assert_balanced_and_contiguous(result, 4)
    duplicate_counts = collect_sorted(
        result.filter("doc_id = -1").groupBy("shard").count()
    )
    assert all(190 < count < 310 for _, count in duplicate_counts)

    rerun_result = write_shuffled_shards(
        input_df.repartition(5), f"{tmp_path}/again", shards=4
    )
    assert collect_sorted(rerun_result.drop("tags")) == collect_sorted(
        result.drop("tags")
    )


def test_fewer_rows_than_shards_with_column_name_collisions(spark, tmp_path):
    extra_columns = "record draw bucket rank places position count _place_0 a.b"
    df = with_extra_columns(
        make_documents(spark, ["a", "b"]), f"{extra_columns} shard slot"
    )
    result = write_shuffled_shards(
        df.selectExpr("*", "map(1, 2) AS tags"), f"{tmp_path}/out"
    )
    assert_extra_columns_preserved(result, extra_columns)
    assert_balanced_and_contiguous(result, 16)


def test_empty_input_writes_no_shards_and_existing_path_raises(spark, tmp_path):
    assert write_shuffled_shards(make_documents(spark, []), f"{tmp_path}/out").isEmpty()
    with pytest.raises(AnalysisException, match=re.escape("PATH_ALREADY_EXISTS")):
        write_shuffled_shards(make_documents(spark, ["a"]), f"{tmp_path}/out")
