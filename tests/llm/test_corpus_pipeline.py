import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dialbook.llm.queries import default_tokenizer
from dialbook.workspace import stage
from tests.helpers import make_df, collect_sorted
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_prose,
    with_extra_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = make_prose(99, 25)
FOOTER = "Kalo mina.\nPute rosi.\nNapu tero."


def make_corpus(spark, rows):
    return make_df(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    long_text = make_prose(5, 20_000)
    rows = [
        (1, f"{make_prose(1, 40)}\n{FOOTER}", "aa"),
        (2, f"{make_prose(2, 40, 'bb')}\n{FOOTER}", "bb"),
        (3, FOOTER, "aa"),
        (4, "123 456", "aa"),
        (5, long_text, None),
        (6, f"{long_text} kalo", "aa"),
        (7, f"{make_prose(7, 40)} {ITEM}", "aa"),
        (8, None, None),
    ]
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert [
        (
            doc_id,
            tokenizer.decode(token_ids),
            token_count == len(token_ids),
            round_trips,
        )
        for doc_id, token_ids, token_count, round_trips in collect_sorted(
            corpus_pipeline.run(spark, folder)
        )
    ] == [
        (1, rows[0][1], True, True),
        (2, make_prose(2, 40, "bb"), True, True),
        (5, long_text, True, True),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 2]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("simhash_near_dedup", [None, 1, 2, 3]),
        ("benchmark_decontamination", [1, 1, 2, 3, 4]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, folder, name, kept
):
    rows = [(1, FOOTER, "aa")] * 2 + [(2, f"{FOOTER}\nkami", None), (None, ITEM, "aa")]
    extra_columns = "row score lang_pred n_lines_removed fingerprint similarity contaminated token_ids a.b"
    docs = with_extra_columns(
        make_corpus(spark, [*rows, (3, None, "aa"), (4, "", "aa")]), extra_columns
    )
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    result = stage(stage_fn(spark, docs, folder))
    assert [doc_id for (doc_id,) in collect_sorted(result.select("doc_id"))] == kept
    if name != "bpe_encoding":
        assert (
            result.dtypes == docs.dtypes
            and result.filter("n_chars != length(text)").isEmpty()
        )
        assert_extra_columns_preserved(result, extra_columns)
    assert stage_fn(spark, make_corpus(spark, []), folder).isEmpty()


def test_keeps_unlabelled_text_only_if_script_is_known(spark, folder):
    rows = [
        (1, make_prose(1, 3_000), "aa"),
        (2, make_prose(2, 30), None),
        (3, make_prose(3, 30, "cc"), None),
    ]
    result = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, rows), folder
    )
    assert collect_sorted(result.select("doc_id")) == [(1,), (2,)]


def test_keeps_all_texts_with_letters_when_corpus_is_unlabelled(spark, folder):
    docs = make_corpus(spark, [(1, "é", None), (2, "12", None), (3, None, None)])
    result = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert collect_sorted(result.select("text")) == [("é",)]
