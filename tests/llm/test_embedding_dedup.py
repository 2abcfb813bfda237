import numpy as np
import pytest

from dialbook.llm import embedding_dedup
from dialbook.llm.binary_codes import learn_rotation
from dialbook.llm.embedding_dedup import group_near_duplicate_vectors
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.made_up import with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_duplicate_groups(spark, vectors, **options):
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    return collect_sorted(group_near_duplicate_vectors(df, **options))


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, label, n == label) for n, label in enumerate(labels)
    ]


def test_rotation_reduces_quantisation_error_and_balances_variance():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 8)) * [4, 3, 2, 1, 0.5, 0.2, 0.1, 0.1]
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()
    variances = (points @ rotation).var(axis=0)
    assert variances.max() < 2 * variances.min()


@pytest.mark.parametrize(("width", "offset"), [(16, 0), (64, 0), (200, 1.5)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    anchors = normalize_vectors(rng.normal(offset, 1, (1_500, width)))
    positives = make_vectors_at_cosine(anchors[:1_000], 0.9501, rng)
    negatives = make_vectors_at_cosine(anchors[1_000:], 0.9499, rng)
    vectors = np.vstack([anchors, positives, negatives])
    actual = np.array(
        [row[1] for row in collect_duplicate_groups(spark, vectors, sample_size=500)]
    )
    expected = np.array([row[1] for row in brute_force_groups(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_tiled_grouping_matches_brute_force_on_cluster_duplicates_and_chain(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.normal(size=(300, 32)))
    similarities = np.repeat([0.997, 0.975], 150)[:, None]
    cluster = make_vectors_at_cosine(
        np.tile(background[0], (300, 1)), similarities, rng
    )
    chain = [background[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.972, rng))
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:5], *chain, 3 * background[2:9]])
    )
    assert collect_duplicate_groups(
        spark, vectors, tile_vectors=64, recall=1.0
    ) == brute_force_groups(vectors)


def test_dense_cluster_avoids_quadratic_work(spark, monkeypatch):
    rng = np.random.default_rng(2)
    replication_factors = []
    original_tiles = embedding_dedup._tiles

    def tracked_tiles(encoded_df, tile_size):
        result = original_tiles(encoded_df, tile_size)
        replication_factors.append(
            result.count() / encoded_df.selectExpr("sum(size(blocks))").first()[0]
        )
        return result

    monkeypatch.setattr(embedding_dedup, "_tiles", tracked_tiles)
    background = normalize_vectors(rng.normal(size=(500, 32)))
    vectors = np.vstack(
        [
            background,
            make_vectors_at_cosine(np.tile(background[0], (4_000, 1)), 0.995, rng),
        ]
    )
    assert collect_duplicate_groups(
        spark, vectors, tile_vectors=64
    ) == brute_force_groups(vectors)
    assert replication_factors[0] < 3


def test_handles_edge_cases_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
    ]
    rows += [
        (21, [1.0, 0.0, 0.0]),
        (22, [1.0] * 5_000),
        (23, [2.0] * 5_000),
        (24, [-1.0, 0.0]),
    ]
    df = with_extra_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "id vector identity node kept"
    )
    expected = [(n, 0, n, True) for n in [*range(12), 21, 24]]
    expected += [(20, 2, 20, True)] * 2 + [(None, 2, 20, False)]
    expected += [(22, 1, 22, True), (23, 1, 22, False)]
    assert collect_sorted(group_near_duplicate_vectors(df)) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    result = group_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted(result) == [(1, 0, 1, True)] * len(rows)
