"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from dialbook.operators.joins import (
    _salt_hot_keys,
    join_lookup,
    join_many_to_many,
    join_summary,
)
from dialbook.operators.skew import repartition_unless_skewed, find_hot_keys
from dialbook.session import overridden
from tests.helpers import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    get_physical_plan,
)

ROWS = [(key, i) for i, key in enumerate([7] * 60 + [None] * 40 + list(range(20)))]
LOOKUP = [(7, "a"), (7, "b"), (None, "c"), (3, "d"), (99, "e")]


def make_skewed_df(spark):
    """Return a DataFrame in which 60% of the rows share one key."""
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "if(id % 5 < 3, 7, id) AS k", "id AS n"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_nested_loop_join(spark, as_if_large, how, null_safe):
    expected = []
    for key, n in ROWS:
        matches = [
            value for k, value in LOOKUP if k == key and (null_safe or key is not None)
        ]
        expected += {
            "inner": [(key, n, value) for value in matches],
            "left": [(key, n, value) for value in matches or [None]],
            "left_semi": [(key, n)] if matches else [],
            "left_anti": [] if matches else [(key, n)],
        }[how]
    # The join keys intentionally have different types.
    df = make_df(spark, ROWS, "k bigint, n int")
    lookup_df = make_df(spark, LOOKUP, "k int, v string")
    joined_df = join_lookup(df, lookup_df, ["k"], how, null_safe)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected)


def test_many_to_many_join_keeps_all_matches_with_skew_on_one_or_both_sides(
    spark, as_if_large
):
    right_rows = [
        (key, -i) for i, key in enumerate([7] * 30 + [3] * 30 + [None, 5, 99])
    ]
    left_df = make_df(spark, ROWS, "k bigint, n int")
    right_df = make_df(spark, right_rows, "k bigint, m int")
    expected = [
        (k, n, m)
        for k, n in ROWS
        for right_key, m in right_rows
        if k == right_key and k is not None
    ]
    assert_same_rows(join_many_to_many(left_df, right_df, ["k"]), expected)


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    counts_df = df.groupBy("k").count()
    assert largest_partition_share(df.join(counts_df, "k")) > 0.6
    assert largest_partition_share(join_lookup(df, counts_df, ["k"])) < 0.4


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_distributes_hot_key_on_either_side(
    spark, as_if_large, hot_side
):
    sides = [spark.range(20_000).toDF("k")]
    sides.insert(hot_side, make_skewed_df(spark))
    assert largest_partition_share(join_many_to_many(*sides, ["k"])) < 0.4


def test_salt_bucket_count_scales_with_key_frequency(spark, as_if_large):
    df = spark.range(20_000).selectExpr("if(id % 7 = 0, 1, 0) AS k", "id AS n")
    _, replicated_df = _salt_hot_keys(
        df, df.select("k").distinct(), ["k"], find_hot_keys(df, ["k"]), "salt"
    )
    assert_same_rows(replicated_df.groupBy("k").count(), [(0, 64), (1, 8)])


def test_uniformly_distributed_keys_are_not_salted(spark, as_if_large):
    df = spark.range(5_000).selectExpr("id % 500 AS k")
    assert find_hot_keys(df, ["k"]) == {}
    assert "_salt" not in get_physical_plan(join_lookup(df, df.distinct(), ["k"]))


def test_hot_key_is_detected_by_sampling(spark, as_if_large):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, null, id) AS k")
    assert list(find_hot_keys(df, ["k"]).values()) == [pytest.approx(1 / 3, abs=0.02)]


def test_skewed_input_is_not_repartitioned(spark, as_if_large):
    assert (
        largest_partition_share(repartition_unless_skewed(make_skewed_df(spark), ["k"]))
        == 0.25
    )


def test_summary_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(100_000).select(
        F.xxhash64("id").alias("id"), F.expr("id % 3 AS k")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "Broadcast" in get_physical_plan(
            join_summary(df, df.groupBy("k").count(), ["k"])
        )
        assert "Broadcast" not in get_physical_plan(
            join_summary(df, df.groupBy("id").count(), ["id"])
        )
