"""Test edit distance, set similarity and frequent itemsets against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest

from dialbook.operators.edit_distance import (
    find_one_edit_pairs,
    filter_one_edit_candidates,
)
from dialbook.operators.itemsets import find_frequent_itemsets, count_items
from dialbook.operators.set_similarity import find_similar_sets
from tests.helpers import assert_same_rows, make_df, collect_sorted


def is_one_edit(left, right):
    def get_deletion_variants(text):
        return [text[:pos] + text[pos + 1 :] for pos in range(len(text))]

    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return left in get_deletion_variants(right) or right in get_deletion_variants(left)


def test_finds_all_one_edit_pairs_within_each_block(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("aé😀", repeat=size)
    ]
    texts += ["x" * 500, "x" * 501, "x" * 499 + "y", "y" + "x" * 498 + "y"]
    rows = [(0, text) for text in texts] + [(1, text) for text in texts[::3]]
    expected = [
        (left_block, left, right)
        for (left_block, left), (right_block, right) in combinations(sorted(rows), 2)
        if left_block == right_block and is_one_edit(left, right)
    ]
    pairs_df = find_one_edit_pairs(
        make_df(spark, rows, "block int, text string"), "text", ["block"]
    )
    assert_same_rows(
        pairs_df.selectExpr("one.block", "one.text", "other.text AS other"), expected
    )


def test_candidate_filter_keeps_edits_at_any_position_and_drops_dissimilar_strings(
    spark,
):
    edit_pairs = [
        (word, word[:pos] + inserted + word[pos + num_removed :])
        for word in ("a", "ab", "abc", "abcdef", "abcdefg")
        for pos in range(len(word) + 1)
        for inserted, num_removed in (("x", 0), ("x", 1), ("", 1))
    ]
    similar_rows = [
        (block, text) for block, pair in enumerate(edit_pairs) for text in pair
    ]
    df = make_df(
        spark, [*similar_rows, (-1, "abcdef"), (-1, "uvwxyz")], "block int, text string"
    )
    assert_same_rows(
        filter_one_edit_candidates(df, "text", ["block"]), set(similar_rows)
    )


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(1, 2), 4), (Fraction(2, 3), 1)]
)
def test_finds_all_set_pairs_meeting_jaccard_threshold(
    spark, as_if_large, threshold, min_size
):
    rng, sets = random.Random(2), []
    for size in (1, 3, 4, 5, 7, 8, 9, 12, 15, 16, 17, 20, 31, 33):
        base = rng.sample(range(60), size)
        sets += [
            set(base),
            set(base),
            set(base[: (size + 1) // 2]),
            set(base[size // 2 :]),
        ]
        sets += [
            {0, *base[size // 4 :], *rng.sample(range(60), size // 3)} for _ in range(3)
        ]
    eligible_sets = [
        (set_id, elements)
        for set_id, elements in enumerate(sets)
        if len(elements) >= min_size
    ]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(eligible_sets, 2)
        if len(left & right) >= threshold * len(left | right)
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    result_df = find_similar_sets(
        make_df(spark, rows, "set bigint, element int"), threshold, min_size
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("max_size", [None, 2])
def test_finds_all_frequent_itemsets(spark, max_size):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 8))) for _ in range(40)] + [
        ["z"]
    ]
    sizes = range(2, (max_size or 8) + 1)
    support = Counter(
        items for basket in baskets for n in sizes for items in combinations(basket, n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = make_df(spark, rows, "basket int, item string")
    actual = collect_sorted(
        find_frequent_itemsets(items_df, count_items(items_df), 10, max_size)
    )
    assert actual == sorted(
        (list(items), count) for items, count in support.items() if count >= 10
    )
    assert max(len(items) for items, _ in actual) >= (max_size or 4)
