"""BPE encoding and decoding. Long texts use tree concatenation to avoid straggler tasks."""

from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.batches import iter_slices
from dialbook.llm.byte_bpe import MAX_LEAF_CHARS, TOKEN_IDS, ByteBpe, read_vocabulary
from dialbook.llm.rows import with_struct_fields, join_findings
from dialbook.workspace import stage

_BpeMethod = Callable[[ByteBpe, pa.Array], pa.Array]

# Slice sizes that limit how much data a task processes at a time.
_ENCODED_BYTES = 2**20
_JOINED_LEAVES = 2**5
_DECODED_IDS = 2**19


def with_token_ids(
    documents: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 2**15,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``, identical to the tokenizer's output for each full text.

    A text longer than ``leaf_chars`` is repeatedly halved, ignoring word boundaries, until its
    chunks fit. The chunks are deduplicated, distributed across the cluster and encoded. They are
    then merged pairwise, re-encoding a growing window around each boundary until it matches both
    sides. Shorter texts are encoded in place, without a shuffle.

    No tokens are added and no truncation or padding is applied. Special token strings map to
    their IDs. Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Row
    IDs are not used, so duplicate rows each get a result.

    :param tokenizer_file: path to a byte-level BPE tokenizer JSON file on the submitting machine.
    :param decode: also add the output of :func:`with_decoded`, without a second Python UDF call.
    """
    if not 0 < leaf_chars <= MAX_LEAF_CHARS:
        raise ValueError(f"A leaf must have 1 to {MAX_LEAF_CHARS} characters.")
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )
    encode = _make_bpe_udf(vocabulary, ByteBpe.encode, _ENCODED_BYTES, "array<int>")

    def build_result_column(
        make_ids: _BpeMethod, slice_size: int, source: Column | str
    ) -> Column:
        def tokenize_slice(bpe: ByteBpe, values: pa.Array) -> pa.Array:
            ids = make_ids(bpe, values)
            texts = bpe.decode(ids) if decode else pa.nulls(len(ids), pa.string())
            return pa.StructArray.from_arrays([ids, texts], ["token_ids", "decoded"])

        result_schema = "struct<token_ids array<int>, decoded string>"
        result = _make_bpe_udf(vocabulary, tokenize_slice, slice_size, result_schema)(
            source
        )
        return result if decode else result.dropFields("decoded")

    text = F.make_valid_utf8(F.coalesce(F.col(text_column), F.lit("")))
    text_hash = F.sha2(text, 256)
    is_long = F.length(text) > leaf_chars
    long_texts = documents.filter(is_long)
    leaves = long_texts.select(
        text_hash.alias("key"), F.posexplode(_split_into_leaves(text, leaf_chars))
    ).distinct()
    concatenated = (
        leaves.select("key", F.struct("pos", encode("col").alias("ids")).alias("leaf"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
        .select(
            "key",
            build_result_column(_concatenate_each, _JOINED_LEAVES, "leaves.ids").alias(
                "result"
            ),
        )
    )
    long_texts = join_findings(
        long_texts, text_hash, stage(concatenated), itemgetter("result"), are_rare=False
    )
    short_text_result = build_result_column(ByteBpe.encode, _ENCODED_BYTES, text)
    return with_struct_fields(documents.filter(~is_long), short_text_result).union(
        long_texts
    )


def with_decoded(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the token IDs, including special tokens, into a ``decoded`` column.

    A null or empty list decodes to an empty string. Null and unknown IDs are skipped, and invalid
    byte sequences become U+FFFD.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    decode = _make_bpe_udf(vocabulary, ByteBpe.decode, _DECODED_IDS, "string")
    return df.withColumn("decoded", decode(ids_column))


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split a non-empty text into chunks, halving the chunk size until it fits ``leaf_chars``."""
    tree_depth = F.ceil(F.log2(F.greatest(F.length(text) / leaf_chars, F.lit(1))))
    chunk_chars = F.ceil(F.length(text) / F.pow(F.lit(2), tree_depth))
    return F.regexp_extract_all(text, F.format_string("(?s).{1,%d}+", chunk_chars), 0)


def _concatenate_each(bpe: ByteBpe, texts: pa.ListArray) -> pa.Array:
    token_ids = [
        bpe.concatenate([leaf.values.to_numpy() for leaf in leaves]) for leaves in texts
    ]
    return pa.array(token_ids, TOKEN_IDS)


def _make_bpe_udf(
    vocabulary: Broadcast, method: _BpeMethod, slice_size: int, result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``method`` in an Arrow UDF that loads the vocabulary once per task."""

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(*vocabulary.value)
        for batch in batches:
            for values in iter_slices(batch, slice_size):
                yield method(bpe, values)

    return apply
