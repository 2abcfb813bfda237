import math

import numpy as np
import pytest

from dialbook.llm.quality import Ftrl, fit_quality_model, with_quality
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_documents,
    make_prose,
    with_extra_columns,
    make_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed, language="aa"):
    """Return a synthetic (text, label) pair: 1 for clean prose, 0 for one of three corruptions."""
    words = make_words(seed, 30, language)
    corrupted_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * 10)),
    ]
    return (
        (corrupted_texts[seed % 8], 0)
        if seed % 8 < 3
        else (make_prose(seed, 30, language), 1)
    )


def fit_model(spark, n_examples, **options):
    texts, labels = zip(*map(example, range(n_examples)))
    docs = make_documents(spark, texts).repartition(options.pop("partitions", 1))
    return fit_quality_model(
        docs, make_df(spark, list(enumerate(labels)), LABEL_SCHEMA), **options
    )


def score_texts(spark, weights, texts):
    return [
        row[2]
        for row in collect_sorted(with_quality(make_documents(spark, texts), weights))
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return fit_model(spark, 6_000)


def test_ftrl_update_matches_manual_calculation():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2)
    state = np.zeros((2, 3))
    learner.learn(state, np.array([0, 2]), np.array([2.0, 0.1]), 1)
    assert state == pytest.approx(np.array([[-1, 0, -0.05], [1, 0, 0.0025]]))
    assert learner.weights(state) == pytest.approx([0.9 / 6, 0, 0])

    learner.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.15))
    assert state[0, 0] == pytest.approx(
        -1 + gradient - (math.hypot(1, gradient) - 1) / 0.5 * 0.15
    )


def test_classifies_held_out_texts_in_unseen_language(spark, weights):
    texts, labels = zip(*[example(seed, "bb") for seed in range(10_000, 10_200)])
    assert [int(score >= 0.3) for score in score_texts(spark, weights, texts)] == list(
        labels
    )


def test_model_is_independent_of_partitioning(spark, weights, as_if_large):
    assert fit_model(spark, 6_000, partitions=5) == pytest.approx(weights, abs=1e-9)


def test_max_examples_limits_training_sample(spark):
    assert 0 < np.count_nonzero(fit_model(spark, 500, max_examples=1, epochs=1)) < 200


def test_scores_null_empty_long_and_duplicate_texts(spark, weights):
    long_spam = make_prose(1, 1_000) + " BUY!!" * 200_000
    null_score, empty_score, spam_score, original_score, duplicate_score = score_texts(
        spark, weights, [None, "", long_spam, "a", "a"]
    )
    assert (
        0 <= null_score == empty_score <= 1
        and spam_score < 0.3
        and original_score == duplicate_score
    )


def test_training_ignores_invalid_duplicate_and_unmatched_labels(spark):
    rows = [(1, "good"), (2, None), (3, "three"), (4, "four"), (None, "nameless")]
    labels = [(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    expected = fit_quality_model(
        make_df(spark, rows[:2], DOCUMENT_SCHEMA),
        make_df(spark, labels[1:3], LABEL_SCHEMA),
        epochs=1,
    )
    actual = fit_quality_model(
        make_df(spark, rows * 2, DOCUMENT_SCHEMA),
        make_df(spark, labels, LABEL_SCHEMA),
        epochs=1,
    )
    assert expected.any() and (actual == expected).all()


def test_handles_column_collisions_and_empty_inputs(spark):
    docs = with_extra_columns(
        make_documents(spark, ["a"]), "id label quality draw score"
    )
    weights = fit_quality_model(docs, make_df(spark, [], LABEL_SCHEMA), epochs=1)
    result = with_quality(docs, weights)
    assert result.first().score == 0.5 and "Exchange" not in get_physical_plan(result)
    assert_extra_columns_preserved(result, "id label quality draw")
    assert score_texts(spark, weights, []) == []
