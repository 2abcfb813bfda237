"""Test parallel greedy assignment against a sequential pass over all candidates."""

import random
from collections import Counter

import pytest

from dialbook.operators.assignment import assign_greedily
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("capacity", [0, 1, 3])
def test_parallel_assignment_matches_sequential(spark, as_if_large, capacity):
    rng = random.Random(capacity)
    edges = {
        (rng.randrange(150), rng.choice([0, *rng.sample(range(60), 2)]))
        for _ in range(600)
    }
    candidates = [
        (f"item {item}", holder, rng.randint(1, 3)) for item, holder in sorted(edges)
    ]
    candidates += [(f"link {n // 2}", 100 + (n + 1) // 2, 100 - n) for n in range(60)]

    assigned_items = set()
    holder_counts = Counter()
    expected = []
    for item, holder, strength in sorted(
        candidates, key=lambda row: (-row[2], row[1], row[0])
    ):
        if item not in assigned_items and holder_counts[holder] < capacity:
            assigned_items.add(item)
            holder_counts[holder] += 1
            expected.append((item, holder, strength, holder_counts[holder]))
    candidates_df = make_df(
        spark, candidates, "item string, holder bigint, strength bigint"
    )
    assert_same_rows(assign_greedily(candidates_df, capacity), expected)
