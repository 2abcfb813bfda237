"""Jobs that run each corpus operator on a directory of tables with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.llm.decontamination import with_contamination
from dialbook.llm.embedding_dedup import group_near_duplicate_vectors
from dialbook.llm.language import fit_language_model, with_language
from dialbook.llm.licenses import COMMON_NOTICES, with_licenses
from dialbook.llm.line_dedup import remove_repeated_lines
from dialbook.llm.main_text import with_main_text
from dialbook.llm.quality import fit_quality_model, with_quality
from dialbook.llm.sharding import write_shuffled_shards
from dialbook.llm.simhash import group_near_duplicates
from dialbook.llm.tokenization import with_token_ids
from dialbook.sources.tables import table_path
from dialbook.workspace import output_root


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table: ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path to the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third ``held_out`` as a test set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = with_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest of the rows with checksums.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. Changing the
    number of shards moves their boundaries, so ``grown_shard`` cannot be guaranteed and is null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shuffled_shards(
        documents, f"{output_root(spark, output_dir)}/shards", shards
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed."""
    documents = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return documents.select("doc_id", "text", "n_lines_removed")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity >= 0.95."""
    return group_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and terms. The *base* columns cover only ``COMMON_NOTICES``."""
    scanned = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )

    def format_labels(labels_column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_column)), ",")

    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("findings.label").alias("labels"),
        "score",
        "expression",
        "terms",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash of three-word shingles, with a maximum Hamming distance of 2."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, with one fifth ``held_out`` as a test set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_quality(documents, fit_quality_model(documents, labels))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = with_token_ids(
        documents, tokenizer_file or default_tokenizer(), decode=True
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and similarity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checked = with_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("passages").alias("n_items")
    return checked.select("doc_id", "contaminated", n_items, "similarity")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
