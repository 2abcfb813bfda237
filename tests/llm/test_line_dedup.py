import random

import pytest

from dialbook.llm.line_dedup import remove_repeated_lines
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_documents,
    with_extra_columns,
)


def run_line_dedup(docs, **options):
    result = remove_repeated_lines(docs, **options)
    return collect_sorted(result.select("doc_id", "text", "n_lines_removed"))


def brute_force_line_dedup(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\na\n b\r\n\nc\nd\ny\na\nb\nc", "a\nb\nz\nc\nd"]
    rows = (
        remove_repeated_lines(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [texts[0], "x\ny", texts[2]]
    assert [[*map(tuple, row.removed_spans)] for row in rows] == [
        [],
        [(1, 5), (7, 9)],
        [],
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force_on_random_texts_with_hot_key(spark, as_if_large, size):
    rng = random.Random(size)
    lines = [*"abcdefgh", " a", "", "\t", "hot\nfooter\nlines"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(400)]
    assert run_line_dedup(make_documents(spark, texts), window_lines=size) == [
        *brute_force_line_dedup(texts, size)
    ]


def test_deduplicates_lines_within_long_document(spark):
    texts = ["\n".join(f"{n}\nsame\nthree\nlines" for n in range(20_000))]
    assert run_line_dedup(make_documents(spark, texts)) == [
        *brute_force_line_dedup(texts, 3)
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    text, other_text = "a\nb\nc", "x\ny\nz"
    rows = [(None, text), (7, text), (7, text), (7, other_text), (8, text), (8, text)]
    rows += [(1, None), (2, "")]
    expected = [
        (None, "", 3),
        (7, text, 0),
        (7, text, 0),
        (7, other_text, 0),
        (8, "", 3),
        (8, "", 3),
    ]
    assert run_line_dedup(make_df(spark, rows, DOCUMENT_SCHEMA)) == sort_rows(
        [*expected, (1, None, 0), (2, "", 0)]
    )


def test_handles_column_collisions_and_empty_input(spark):
    extra_columns = "document lines spans is_cut hash first _key_0 _finding_0 _salt a.b"
    docs = with_extra_columns(
        make_documents(spark, ["a\nb\nc"] * 2), f"{extra_columns} n_lines_removed"
    )
    result = remove_repeated_lines(docs)
    assert_extra_columns_preserved(result, extra_columns)
    assert collect_sorted(result.select("n_lines_removed")) == [(0,), (3,)]
    assert run_line_dedup(make_documents(spark, [])) == []
