import math
from collections import Counter

import pytest

from dialbook.llm.language import MAX_LANGUAGES, fit_language_model, with_language
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.made_up import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents,
    make_prose,
    with_extra_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        make_df(spark, [*rows, (None, "zz"), ("qqq", None)], LABELLED_SCHEMA)
    )


def collect_predictions(spark, model, texts):
    result = with_language(make_documents(spark, texts), model).select(
        "doc_id", "lang_pred", "score"
    )
    return [row[1:] for row in collect_sorted(result)]


def test_identifies_language_of_held_out_two_word_texts(spark, model):
    expected = [language for language in SYLLABLES for _ in range(30)]
    texts = [
        make_prose(100 + seed, 2, language) for seed, language in enumerate(expected)
    ]
    assert model.languages == sorted(SYLLABLES)
    assert [
        language for language, _ in collect_predictions(spark, model, texts)
    ] == expected


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = f"   {text} "
        ends = range(4, len(padded) + 1)
        ngrams = [padded[end - size : end] for end in ends for size in (1, 2, 3, 4)]
        return [ngram for ngram in ngrams if ngram.strip()]

    rows = [("abba ab", "x"), ("abba ab", "x"), ("ab baba", "y")]
    counts = {
        label: Counter(extract_ngrams(text) * rows.count((text, label)))
        for text, label in rows
    }
    vocabulary = set(counts["x"] + counts["y"])

    def likelihood(label):
        total = counts[label].total() + len(vocabulary)
        return math.prod(
            (counts[label][g] + 1) / total
            for g in extract_ngrams("ba abc")
            if g in vocabulary
        )

    x, y = 2 * likelihood("x"), likelihood("y")
    model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA), smoothing=1)
    expected = ("x" if x > y else "y", pytest.approx(max(x, y) / (x + y), abs=1e-5))
    assert collect_predictions(spark, model, ["Ba,abc"]) == [expected]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", " \n", "12 ² !? _ 😀"])
        == [("und", 0.0)] * 4
    )


def test_unseen_script_scores_near_zero(spark, model):
    to_greek = str.maketrans("aeiouklmnprst", "αειουκλμνπρστ")
    greek_texts = [
        make_prose(seed, 60).lower().translate(to_greek) for seed in range(20)
    ]
    predictions = collect_predictions(spark, model, greek_texts)
    assert all(
        language in model.languages and score < 0.01 for language, score in predictions
    )

    mixed_texts = [
        f"{make_prose(100 + n, 60)} {text}" for n, text in enumerate(greek_texts)
    ]
    assert collect_predictions(spark, model, mixed_texts) == [("aa", 1.0)] * 20


def test_long_text_is_not_truncated(spark, model):
    texts = [
        make_prose(1, 20_000, "aa") + make_prose(2, 60_000, "cc"),
        "1" * 200_000 + "schung",
    ]
    assert [language for language, _ in collect_predictions(spark, model, texts)] == [
        "cc",
        "bb",
    ]


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_df(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    assert collect_predictions(spark, model, ["same", "same"]) == [("x", 0.5)] * 2


def test_handles_empty_inputs(spark, model):
    assert collect_predictions(
        spark, fit_language_model(make_df(spark, [], LABELLED_SCHEMA)), ["ab"]
    ) == [("und", 0.0)]
    assert collect_predictions(spark, model, []) == []


def test_rejects_too_many_language_labels(spark):
    df = make_df(
        spark, [("a", str(n)) for n in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="language labels"):
        fit_language_model(df.repartition(4))


def test_preserves_extra_columns_and_avoids_shuffle(spark, model):
    docs = with_extra_columns(
        make_documents(spark, ["kalomi"]), "_fields_0 label a.b score"
    )
    result = with_language(docs, model)
    assert_extra_columns_preserved(result, "_fields_0 label a.b")
    assert dict(result.dtypes)[
        "score"
    ] == "double" and "Exchange" not in get_physical_plan(result)
