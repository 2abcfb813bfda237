"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.llm.decontamination import with_contamination
from dialbook.llm.language import UNDETERMINED, fit_language_model, with_language
from dialbook.llm.line_dedup import remove_repeated_lines
from dialbook.llm.queries import default_tokenizer, read_corpus_table
from dialbook.llm.simhash import drop_near_duplicates
from dialbook.llm.tokenization import with_token_ids
from dialbook.sources.tables import write_table
from dialbook.workspace import new_folder, step

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents.

    Drops texts that are null, have no letters, use an unknown script or tie between languages. A
    null ``lang`` alone does not drop a row. If no document is labelled, there is no training
    data, so every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_and_unpack(with_language(_pack_rows(docs), model), is_confident)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Already null or blank texts pass through as is.
    """
    is_modified = F.col("n_lines_removed") > 0
    cleaned = remove_repeated_lines(_pack_rows(docs))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return _filter_and_unpack(
        cleaned.withColumn("row", row), ~is_modified | F.col("text").rlike(r"\S")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group.

    Texts that are null or contain no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _filter_and_unpack(
        with_contamination(_pack_rows(docs), benchmark), ~F.col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    Null text is treated as empty and produces no tokens.
    """
    return with_token_ids(docs, default_tokenizer(), decode=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage_fn in STAGES:
        with step():
            docs = write_table(stage_fn(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _filter_and_unpack(packed: DataFrame, condition: Column) -> DataFrame:
    return packed.filter(condition).select("row.*")
