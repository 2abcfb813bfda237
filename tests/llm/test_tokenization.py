import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialbook.llm.byte_bpe import TOKEN_IDS, ByteBpe, read_vocabulary
from dialbook.llm.queries import default_tokenizer
from dialbook.llm.tokenization import with_decoded, with_token_ids
from tests.helpers import make_df, collect_sorted
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents,
    make_prose,
    with_extra_columns,
)

# Synthetic fragments that exercise every rule of the pre-tokenization regex.
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'!=0aé漢😀",
    *["'s", "'ll", " the", "\n\n", "ab", "<|endoftext|>", "<|", "12", "é"],
]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 70, 900]))
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(*read_vocabulary(default_tokenizer()))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_chunk_encoding_matches_reference(library, bpe, texts):
    encoded = bpe.encode(pa.array(["before", *texts])[1:])
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert bpe.decode(encoded).to_pylist() == texts


def test_character_classes_match_reference(library, bpe):
    # A contraction is split off after a letter, digit or whitespace, but not after a symbol.
    chars = map(
        chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 16)]
    )
    text = "".join(f"{char}'s" for char in chars)
    assert bpe.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(FRAGMENT_RUNS, st.lists(st.floats(0, 1), max_size=8))
def test_concatenating_arbitrary_chunks_matches_reference(
    library, bpe, runs, split_fractions
):
    text = "".join(fragment * count for fragment, count in runs)
    offsets = sorted(int(fraction * len(text)) for fraction in [0, *split_fractions, 1])
    chunks = [
        np.array(reference_token_ids(library, text[start:end]), np.int32)
        for start, end in pairwise(offsets)
    ]
    assert bpe.concatenate(chunks).tolist() == reference_token_ids(library, text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(library, bpe, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(pa.array([ids], TOKEN_IDS)).to_pylist() == [expected]


@pytest.mark.parametrize("leaf_chars", [333, 2**15])
def test_document_encoding_matches_reference_and_round_trips(
    spark, as_if_large, library, leaf_chars
):
    mixed_text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=40_000))
    texts = [None, "", "short", "short", mixed_text, mixed_text]
    texts += [make_prose(1, 30_000), "a" * 70_001, "x😀" * 20_000]
    encoded_df = with_token_ids(
        make_documents(spark, texts), default_tokenizer(), leaf_chars, decode=True
    )
    expected = [
        (n, reference_token_ids(library, text), text or "")
        for n, text in enumerate(texts)
    ]
    for result in (encoded_df, with_decoded(encoded_df, default_tokenizer())):
        assert (
            collect_sorted(result.select("doc_id", "token_ids", "decoded")) == expected
        )


def test_decoding_skips_null_and_negative_ids(spark):
    df = make_df(spark, [(None,), ([],), ([64, None, -1, 65],)], "token_ids array<int>")
    decoded_df = with_decoded(df, default_tokenizer()).select("decoded")
    assert collect_sorted(decoded_df) == [("",), ("",), ("ab",)]


def test_column_name_collisions_and_empty_input(spark):
    extra_columns = "key pos col leaf _key_0 _finding_0 a.b"
    df = with_extra_columns(
        make_documents(spark, ["a", "a b c d"]), f"token_ids {extra_columns}"
    )
    result = with_token_ids(df, default_tokenizer(), leaf_chars=2)
    assert_extra_columns_preserved(result, extra_columns)
    assert collect_sorted(result.select("token_ids")) == [
        ([64],),
        ([64, 275, 269, 288],),
    ]
    assert with_token_ids(make_documents(spark, []), default_tokenizer()).isEmpty()


def test_rejects_tokenizer_with_normalizer(tmp_path):
    spec = json.loads(Path(default_tokenizer()).read_text(encoding="utf-8"))
    (tmp_path / "lower.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(tmp_path / "lower.json"))
