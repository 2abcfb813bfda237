"""Tests comparing top-N, ranks, running aggregates and quantiles with plain Python results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from dialbook.operators.quantiles import cumulative_histogram, percentile
from dialbook.operators.ranking import (
    top_n_per_group,
    filter_top_ranks,
    top_scores,
    with_ranks,
)
from dialbook.operators.running import (
    running_max,
    running_last,
    running_sum,
    with_running_aggregates,
)
from dialbook.session import overridden
from tests.helpers import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPS = ["hot", "hot", "hot", "hot", "a", "z", None]
SCHEMA = "n int, g string, score double"


def make_scored_rows():
    rng = random.Random(1)
    score_fns = [
        lambda: 5.0,
        lambda: rng.choice([0.0, -0.0]),
        lambda: rng.randint(-40, 40) / 4,
    ]
    return [(n, rng.choice(GROUPS), rng.choice(score_fns)()) for n in range(600)]


ROWS = make_scored_rows()


def expected_rank(score, rows):
    return 1 + sum(other > score for _, _, other in rows)


def rows_in_group(group):
    return [row for row in ROWS if row[1] == group]


@pytest.mark.parametrize("largest_pruned_limit", ["1000", "2"])
def test_top_n_per_group(spark, largest_pruned_limit):
    expected = [
        (*row, position)
        for group in set(GROUPS)
        for position, row in enumerate(
            sorted(rows_in_group(group), key=lambda r: -r[2])[:5], 1
        )
    ]
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_pruned_limit}
    ):
        top_df = top_n_per_group(
            make_df(spark, ROWS, SCHEMA), ["g"], [F.desc("score"), "n"], 5
        )
        assert_same_rows(top_df, expected)


def test_top_n_prunes_rows_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(make_df(spark, ROWS, SCHEMA), ["g"], ["n"], 5)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_ties_share_a_rank_and_leave_gaps(spark):
    ranked_rows = [(*row, expected_rank(row[2], rows_in_group(row[1]))) for row in ROWS]
    expected = [row for row in ranked_rows if row[3] <= 6]
    df = make_df(spark, ROWS, SCHEMA)
    assert_same_rows(filter_top_ranks(df, ["g"], "score", 6), expected)
    assert_same_rows(
        top_scores(df, ["g"], "score", 6, F.lit(1)), {row[1:] for row in expected}
    )


def test_ranks_are_exact_and_partitions_are_balanced(spark):
    ranked_df = with_ranks(make_df(spark, ROWS, SCHEMA), "score", "g")
    expected = [
        (n, g, s, expected_rank(s, ROWS), expected_rank(s, rows_in_group(g)), len(ROWS))
        for n, g, s in ROWS
    ]
    assert_same_rows(ranked_df, expected)
    assert largest_partition_share(ranked_df) < 0.55


@pytest.mark.parametrize(
    "group, split_groups", [(["g"], True), ([], True), (["g"], False)]
)
def test_running_aggregates_carry_across_range_boundaries(spark, group, split_groups):
    # Use sparse values so that some ranges are all null and must carry the prior aggregate forward.
    rows = [(n, g, score if n % 200 < 9 and n < 400 else None) for n, g, score in ROWS]
    expected = []
    for n, g, score in rows:
        preceding = [
            s for _, other, s in rows[:n] if s is not None and (other == g or not group)
        ]
        expected.append(
            (
                n,
                g,
                score,
                sum(preceding),
                max(preceding, default=None),
                (preceding or [None])[-1],
            )
        )
    score_col = F.col("score")
    aggregates = {
        "sum": running_sum(score_col),
        "max": running_max(score_col),
        "last": running_last(score_col),
    }
    result_df = with_running_aggregates(
        make_df(spark, rows, SCHEMA), group, ["n"], aggregates, split_groups
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_split_large_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("g", F.lit("all"))
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_running_aggregates(
            df, ["g"], ["id"], {"place": running_sum(F.lit(1))}
        )
        assert numbered_df.filter("place != id").isEmpty()
        assert largest_partition_share(numbered_df) < 0.3


def test_running_aggregates_carry_across_ranges_in_same_partition(spark):
    # Both range IDs hash to the same partition, and AQE drops the empty partition.
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with overridden(spark, settings):
        numbered_df = with_running_aggregates(
            spark.range(100), [], ["id"], {"place": running_sum(F.lit(1))}
        )
        assert_same_rows(numbered_df, [(n, n) for n in range(100)])


def test_weighted_percentiles_use_nearest_rank(spark):
    percents = (1, 25, 50, 99, 100)
    expected = []
    for group in set(GROUPS):
        values = sorted(
            score for n, _, score in rows_in_group(group) for _ in range(1 + n % 3)
        )
        expected.append(
            (group, *[values[math.ceil(len(values) * p / 100) - 1] for p in percents])
        )
    histogram_df = cumulative_histogram(
        make_df(spark, ROWS, SCHEMA), "g", "score", F.expr("1 + n % 3")
    )
    result_df = histogram_df.groupBy("g").agg(
        *[percentile("score", p).alias(f"p{p}") for p in percents]
    )
    assert_same_rows(result_df, expected)
