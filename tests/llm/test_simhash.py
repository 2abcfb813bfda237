import random
import re
from itertools import combinations

import pytest
import xxhash

from dialbook.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.helpers import evaluate, make_df, collect_sorted
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_documents,
    make_prose,
    with_extra_columns,
    make_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [None, "", " \t\n", "One", "É\xa0x\x1cy Z", "a b c d", "A\x0bb\x0cc\rd  e"]
    texts += ["x " * 70_000, make_prose(1, 40_000)]
    actual = evaluate(
        spark, fingerprint("text"), [(text,) for text in texts], "text string"
    )
    assert actual == [*map(plain_fingerprint, texts)]


@pytest.mark.parametrize(("radius", "limit"), [(0, 256), (2, 256), (2, 20), (3, 100)])
def test_finds_all_pairs_in_skewed_buckets(spark, as_if_large, radius, limit):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(900)
    ]
    values = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_hamming_pairs(
        make_df(spark, [*zip(values)], "fingerprint bigint"), radius, limit
    )
    expected = {
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    }
    assert set(collect_sorted(pairs_df)) == expected


def test_groups_near_duplicates_transitively(spark, as_if_large):
    texts = [make_prose(seed, 50) for seed in range(20)] + ["hot copy"] * 60
    words = make_words(0, 600)
    for step in range(80):
        words[step * 7] = f"change{step}"
        texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    fingerprints = [*map(plain_fingerprint, texts)]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]

    assert any(
        hamming_distance(bits, fingerprints[label]) > 2
        for bits, label in zip(fingerprints, labels)
    )
    df = make_documents(spark, texts)
    assert collect_sorted(group_near_duplicates(df)) == [
        *zip(range(len(texts)), fingerprints, labels)
    ]
    assert collect_sorted(drop_near_duplicates(df)) == [
        (n, texts[n]) for n in sorted(set(labels))
    ]


def test_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [(3, None), (4, " "), (None, "a"), (5, "A"), (5, "A"), (5, "b"), (None, "c")]
    extra_columns = "fingerprint document first _key_0 a.b"
    df = with_extra_columns(make_df(spark, rows, DOCUMENT_SCHEMA), extra_columns)
    groups_df = group_near_duplicates(df).drop("fingerprint")
    assert collect_sorted(groups_df) == [
        (None, None),
        (None, 5),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (3, None),
        (5, "A"),
        (5, "b"),
    ]
    assert deduplicated_df.columns == df.columns
    assert_extra_columns_preserved(deduplicated_df, extra_columns)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
