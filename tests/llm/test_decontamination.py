import math
import random
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from dialbook.llm.decontamination import with_contamination
from dialbook.llm.window_fingerprints import WINDOW_SIZES, with_window_fingerprints
from dialbook.workspace import stage
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_documents,
    make_prose,
    with_extra_columns,
    make_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def simhash(window):
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in window[:-1] or window
    ]
    for n, (word, next_word) in enumerate(pairwise(window)):
        if len(word) <= 3:
            hashes[n] = xxhash.xxh64_intdigest(next_word.encode(), hashes[n])
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def passages(spark, texts, items, **options):
    benchmark_df = make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    result = with_contamination(make_documents(spark, texts), benchmark_df, **options)
    return [[*map(tuple, row.passages)] for row in result.orderBy("doc_id").collect()]


def brute_force_passages(texts, items, shingle_size, min_similarity):
    def make_shingles(words):
        return [
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
        ]

    shingle_counts = [Counter(make_shingles(item)) for item in items]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    matches_by_text = [[] for _ in texts]
    for item_id, (item, counts) in enumerate(zip(items, shingle_counts)):
        weights = {
            shingle: n * math.log1p(len(items) / doc_freq[shingle])
            for shingle, n in counts.items()
        }
        for text, matches in zip(texts, matches_by_text):
            windows = [text[n : n + len(item)] for n in range(len(text))]
            scores = [
                math.fsum(
                    weights.get(shingle, 0) for shingle in set(make_shingles(window))
                )
                for window in windows
            ]
            start = scores.index(max(scores))
            similarity = max(scores) / math.fsum(weights.values())
            if similarity >= min_similarity:
                matches.append(
                    (start, len(windows[start]), item_id, pytest.approx(similarity))
                )
    return [sorted(matches) for matches in matches_by_text]


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, [11, 47]])
def test_window_fingerprints_match_reference_simhash(spark, sizes):
    words = [word[: 2 + n % 4] for n, word in enumerate(make_words(0, 60))]
    result = with_window_fingerprints(
        make_df(spark, [(words,)], "words array<string>"), sizes
    )
    assert [
        (start, size, fingerprint % 2**64)
        for start, size, fingerprint in collect_sorted(result.drop("words"))
    ] == [
        (start, size, simhash(words[start : start + size]))
        for start in range(60)
        for size in sizes
        if start + size <= 60
    ]


def test_fingerprint_codegen_stays_below_jit_method_size_limit(spark):
    words_df = stage(make_df(spark, [(make_words(0, 60),)], "words array<string>"))
    plan = (
        with_window_fingerprints(words_df, WINDOW_SIZES)
        ._jdf.queryExecution()
        .executedPlan()
    )
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
        plan
    )
    assert (
        0
        < max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8_000
    )


@pytest.mark.parametrize("index_rows", [1_000_000, 5_000])
def test_finds_exact_matches_of_any_length_at_correct_offsets(
    spark, as_if_large, index_rows
):
    lengths = [1, 2, 3, 4, 5, 10, 13, 14, 15, 22, 23, 28, 38, 46, 47, 48, 300]
    items = [
        " ".join([f"item{n}", *make_words(n, count - 1, "bb")])
        for n, count in enumerate(lengths)
    ]
    reformatted = [item.title().replace(" ", ", ") for item in items]
    texts = [
        f"{make_prose(n, n)} {item}\n{make_prose(n, n % 2)}"
        for n, item in enumerate(reformatted)
    ]
    clean_texts = [make_prose(seed, 200, "bb") for seed in range(100, 130)] + [
        items[-1][:1_000]
    ]
    expected = [[(n, count, n, 1.0)] for n, count in enumerate(lengths)] + [[]] * len(
        clean_texts
    )
    assert (
        passages(spark, texts + clean_texts, items, index_rows=index_rows) == expected
    )


def test_candidates_are_exactly_the_windows_within_hamming_radius(spark):
    rng = random.Random(0)
    item = make_words(1, 28)
    edited_texts = []
    for case in range(150):
        positions = rng.sample(range(28), rng.randint(1, 4))
        edited_texts.append(
            [f"{case}x{n}" if n in positions else word for n, word in enumerate(item)]
        )
    distances = [(simhash(item) ^ simhash(text)).bit_count() for text in edited_texts]
    actual = passages(
        spark, map(" ".join, edited_texts), [" ".join(item)], min_similarity=0
    )
    assert {7, 8} <= set(distances)
    assert [*map(bool, actual)] == [distance <= 7 for distance in distances]


@pytest.mark.parametrize(
    "size, threshold, index_rows", [(5, 0.8, 1_000_000), (3, 0.55, 600)]
)
def test_finds_all_edited_passages_meeting_similarity_threshold(
    spark, as_if_large, size, threshold, index_rows
):
    # The benchmark items and their corrupted copies are synthetic.
    rng, texts = random.Random(0), []
    items = [
        make_words(n, count) for n, count in enumerate([3, 5, 14, 20, 28, 38, 48, 70])
    ]
    items += [items[3] + make_words(20, 28), make_words(21, 7) * 4]
    for item in items:
        for case in range(4):
            position = rng.randrange(len(item))
            n_dropped = rng.randint(1, len(item) // 5 + 1)
            variants = [
                [*item[:position], "changed", *item[position + 1 :]],
                [*item[:position], "added", *item[position:]],
                item[:position] + item[position + 1 :],
                item[position:] + item[:position],
                item[n_dropped:],
                item[:-n_dropped],
            ]
            texts += [
                make_words(30, case * 23) + variant + make_words(31, case % 2 * 40)
                for variant in variants
            ]
    options = {
        "shingle_words": size,
        "min_similarity": threshold,
        "index_rows": index_rows,
    }
    actual = passages(spark, map(" ".join, texts), map(" ".join, items), **options)
    assert actual == brute_force_passages(texts, items, size, threshold)
    assert any(actual) and not all(actual)


def test_similarity_threshold_is_inclusive(spark):
    items = [make_words(n, 4 + 5 * (n + 1)) for n in range(12)]
    texts = [item[: -(n + 1)] for n, item in enumerate(items)]
    actual = passages(spark, map(" ".join, texts), map(" ".join, items))
    assert actual == [[(0, len(text), n, 0.8)] for n, text in enumerate(texts)]


def test_common_short_words_do_not_generate_candidates(spark):
    item = " the ".join(make_words(1, 7)) + " of"
    texts = ["the " * 50, " the ".join(make_words(2, 200)), f"the {item} the rest"]
    assert passages(spark, texts, [item], min_similarity=0) == [
        [],
        [],
        [(1, 14, 0, 1.0)],
    ]


def test_template_shingles_are_downweighted(spark):
    template = make_words(1, 20)
    body = make_words(2, 34)
    other_body = make_words(3, 34)
    items = [" ".join(template + body), " ".join(template + other_body)]
    texts = [
        " ".join(["x", *template[1:], *body]),
        " ".join([*template, *body[:-1], "x"]),
    ]
    common_weight = math.log(2)
    rare_weight = math.log(3)
    total_weight = 16 * common_weight + 34 * rare_weight
    assert passages(spark, [*texts, " ".join(template * 3)], items) == [
        [(0, 54, 0, pytest.approx(1 - common_weight / total_weight))],
        [(0, 54, 0, pytest.approx(1 - rare_weight / total_weight))],
        [],
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = make_prose(1, 20, "cc")
    long_text = f"{make_prose(2, 100_000)} {item} {item}"
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "other"),
        (None, item),
        (4, long_text),
    ]
    items = [
        (1, None),
        (2, "?!"),
        (9, item),
        (8, item.upper()),
        (8, item),
        (None, item),
    ]
    extra_columns = "words start size key item document _key_0 a.b"
    docs = with_extra_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), f"{extra_columns} similarity"
    )
    result = with_contamination(
        docs, with_extra_columns(make_df(spark, items, ITEM_SCHEMA), extra_columns)
    )
    first_passage = F.get("passages", 0)
    actual = result.select(
        "doc_id",
        "contaminated",
        "similarity",
        first_passage.item_id,
        first_passage.first_word,
    )
    clean = (False, 0.0, None, None)
    contaminated = (True, 1.0, 8)
    expected = [(n, *clean) for n in (1, 2, 3)] + [
        (n, *contaminated, 0) for n in (3, 3, None)
    ]
    assert collect_sorted(actual) == sort_rows([*expected, (4, *contaminated, 100_000)])
    assert_extra_columns_preserved(result, extra_columns)


def test_handles_empty_inputs(spark):
    assert passages(spark, ["some text"], []) == [[]]
    assert passages(spark, [], ["some item"]) == []
