"""Test the corpus jobs on the sample tables against independently computed results."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dialbook.catalog import get_reference_sql
from dialbook.llm import queries
from tests.helpers import collect_sorted


@pytest.fixture
def table(supplied_dir):
    return lambda name: pq.read_table(f"{supplied_dir}/{name}.parquet")


@pytest.fixture
def texts(table):
    return dict(collect_sorted(table("documents").select(["doc_id", "text"])))


def index_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def test_language_accuracy_on_held_out_documents(spark, supplied_dir, table):
    actual = index_by_id(queries.document_languages(spark, supplied_dir))
    labels = dict(collect_sorted(table("documents").select(["doc_id", "lang"])))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {doc_id for doc_id in labels if actual[doc_id].held_out} == held_out
    assert sum(actual[n].lang_pred == labels[n] for n in held_out) >= 0.97 * len(
        held_out
    )


def test_quality_accuracy_on_held_out_documents(spark, supplied_dir, table):
    actual = index_by_id(queries.quality_scores(spark, supplied_dir))
    labels = dict(collect_sorted(table("labels").select(["doc_id", "quality"])))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {doc_id for doc_id in labels if actual[doc_id].held_out} == held_out
    assert sum(actual[n].predicted == labels[n] for n in held_out) >= 0.97 * len(
        held_out
    )


def test_shards_contain_every_document(spark, supplied_dir, texts):
    actual = index_by_id(queries.shuffled_shards(spark, supplied_dir))
    assert {row.shard for row in actual.values()} == set(range(16))
    assert {n: (row.size, row.text_crc32) for n, row in actual.items()} == {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }


def test_page_texts_extracts_article_content(spark, supplied_dir, table):
    actual = index_by_id(queries.page_texts(spark, supplied_dir))
    for page_id, markup in collect_sorted(table("pages").select(["page_id", "html"])):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert (actual[page_id].text, actual[page_id].n_chars) == (
            expected,
            len(expected),
        )


def test_texts_without_repeats_matches_reference_sql(spark, supplied_dir, table):
    with duckdb.connect() as connection:
        connection.register("documents", table("documents"))
        expected = connection.sql(
            get_reference_sql(queries.texts_without_repeats)
        ).to_arrow_table()
    assert collect_sorted(
        queries.texts_without_repeats(spark, supplied_dir)
    ) == collect_sorted(expected)


def test_detects_licenses_by_phrase(spark, supplied_dir, texts):
    actual = index_by_id(queries.document_licenses(spark, supplied_dir))
    phrases = {
        "apache-2": "License, Version 2",
        "cc-by-nc": "CC BY-NC",
        "mit": "the MIT License",
    }
    for doc_id, text in texts.items():
        row = actual[doc_id]
        labels = [label for label in phrases if phrases[label] in text]
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert row.n_base == sum(map(text.count, phrases.values()))
        assert (row.first_word is None) == (row.last_word is None) == (not labels)


def test_identical_texts_share_fingerprint_and_group(spark, supplied_dir, texts):
    actual = index_by_id(queries.simhash_groups(spark, supplied_dir))
    assert all(
        re.fullmatch("[0-9a-f]{16}", actual[doc_id].fingerprint) for doc_id in texts
    )
    assert len({(text, *actual[n][1:]) for n, text in texts.items()}) == len(
        set(texts.values())
    )


def test_every_embedding_is_assigned_a_group(spark, supplied_dir, table):
    actual = index_by_id(queries.embedding_groups(spark, supplied_dir))
    assert set(actual) == set(table("embeddings")["vec_id"].to_pylist())
    assert all(actual[row.component_id].kept for row in actual.values())


def test_token_digests_match_reference_tokenizer(spark, supplied_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *[
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        ]

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert collect_sorted(queries.token_digests(spark, supplied_dir)) == expected


def test_flags_documents_containing_benchmark_items(spark, supplied_dir, table, texts):
    actual = index_by_id(queries.benchmark_leaks(spark, supplied_dir))
    items = table("benchmark")["text"]
    expected = {
        n
        for n, text in texts.items()
        if any(item in text for item in items.to_pylist())
    }
    assert (
        expected
        and {doc_id for doc_id in texts if actual[doc_id].contaminated} == expected
    )
