"""Tests for filtering rows, renaming columns and canonicalizing spellings."""

import pytest

from dialbook.operators.columns import filter_by_values, rename_columns
from dialbook.operators.spellings import canonicalize_spellings
from tests.helpers import assert_same_rows, make_df


def areas(spark, *names):
    return make_df(spark, [(name,) for name in names], "area string")


@pytest.mark.parametrize(
    "values, kept",
    [("IT", ["IT"]), (["IT", "HR", None], ["IT", "HR"]), ([], []), (None, [])],
)
def test_filter_accepts_single_value_or_list(spark, values, kept):
    df = areas(spark, "IT", "I", "T", "it", "IT ", "HR", None)
    assert_same_rows(filter_by_values(df, "area", values), [(name,) for name in kept])


@pytest.mark.parametrize(
    "renaming, names",
    [
        ({"a": "x", "absent": "b"}, ["x", "b"]),
        ([("a", "t"), ("b", "a"), ("t", "b")], ["b", "a"]),
        ({"A": "with.dot"}, ["with.dot", "b"]),
    ],
)
def test_renames_are_applied_in_order(spark, renaming, names):
    renamed_df = rename_columns(make_df(spark, [(1, 2)], "a int, b int"), renaming)
    assert renamed_df.columns == names
    assert_same_rows(renamed_df, [(1, 2)])


@pytest.mark.parametrize(
    "renaming", [{"a": "B"}, {"a": "b", "b": "c"}, {"a": "c", "b": "c"}]
)
def test_rename_rejects_duplicate_column_names(spark, renaming):
    with pytest.raises(ValueError, match="two columns"):
        rename_columns(make_df(spark, [(1, 2)], "a int, b int"), renaming)


def test_variants_are_replaced_with_most_frequent_spelling(spark):
    df = areas(spark, "IT", "IT", "it", " IT", "hr", "HR", " ", None)
    assert_same_rows(
        canonicalize_spellings(df, "area"),
        [("IT",)] * 4 + [("HR",)] * 2 + [(None,)] * 2,
    )
