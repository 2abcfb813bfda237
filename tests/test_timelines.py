"""Test as-of and interval joins against nested-loop reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from dialbook.operators.timelines import join_as_of, sum_within_intervals
from tests.helpers import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_events(seed, count):
    """Generate (id, key, time) rows with a hot key, tied times, and null keys and times."""
    rng = random.Random(seed)
    keys = [7, 7, 7, 7, 1, 2, seed, None]
    times = [*range(30), None]
    return [
        (event_id, rng.choice(keys), rng.choice(times)) for event_id in range(count)
    ]


def test_as_of_join_matches_latest_state_at_or_before_each_row(spark):
    rows = make_events(10, 200) * 2
    states = make_events(11, 25)
    non_null_states = [state for state in states if None not in state]
    expected = []
    for n, key, time in rows:
        candidates = [
            (t, v)
            for v, k, t in non_null_states
            if k == key and time is not None and t <= time
        ]
        expected.append((n, key, time, max(candidates)[1] if candidates else None))
    result_df = join_as_of(
        make_df(spark, rows, "n int, k int, t int"),
        make_df(spark, states, "version int, k int, t int"),
        key="k",
        time="t",
        tie_break="version",
    )
    assert_same_rows(result_df, expected)


def test_overlapping_intervals_each_aggregate_all_matching_events(spark):
    events = make_events(12, 300)
    intervals = [
        (n, k, t, t + 1 + n % 9) for n, k, t in make_events(13, 80) if t is not None
    ]
    non_null_events = [event for event in events if None not in event]
    expected = []
    for n, key, start, end in intervals:
        matched_values = [
            value for value, k, t in non_null_events if k == key and start <= t < end
        ]
        expected.append((n, key, start, end, len(matched_values), sum(matched_values)))
    result_df = sum_within_intervals(
        make_df(spark, intervals, "n int, k int, start int, end int"),
        make_df(spark, events, "value int, k int, t int"),
        key="k",
        bounds=("start", "end"),
        time="t",
        sums={"events": F.lit(1), "total": F.col("value")},
    )
    assert_same_rows(result_df, expected)
