"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.session import shuffle_partitions
from dialbook.workspace import stage


def find_one_edit_pairs(
    df: DataFrame, text_col: str, block_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs, as structs ``one`` and ``other``, whose texts differ by one code point.

    Two texts differ by a substitution if deleting the same position from both makes them equal,
    and by an insertion if a deletion turns one into the other. Each text is therefore hashed once
    per deletion variant and self-joined on that hash. The alphabet size bounds how many distinct
    texts share a variant, regardless of block size. Candidates are verified, so the result is exact.

    :param df: a materialized DataFrame, unique and non-null on ``block_cols`` and ``text_col``.
    :param block_cols: blocking key columns, on which both rows must match.
    :return: each pair once, with the smaller text in ``one``.
    """
    row_hash = F.xxhash64(*block_cols, text_col)
    delete_pos = F.col("cut")
    variant_text = F.when(delete_pos == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), delete_pos, 1)
    )
    variants = (
        df.repartition(shuffle_partitions(df.sparkSession), *block_cols, text_col)
        .withColumn("handle", row_hash)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .select(
            "handle", delete_pos, F.xxhash64(*block_cols, variant_text).alias("variant")
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    # Neither side renames a column, so both reuse the same shuffle.
    candidates = (
        variants.alias("a")
        .join(variants.alias("b").hint("merge"), "variant")
        .filter("a.handle < b.handle AND (a.cut = b.cut OR least(a.cut, b.cut) = 0)")
        .selectExpr("a.handle", "b.handle AS other_handle")
        .distinct()
    )

    records = df.select(row_hash, F.struct(text_col, *df.drop(text_col).columns))
    left, right = F.col("one"), F.col("other")
    return (
        candidates.join(records.toDF("handle", "one"), "handle")
        .join(records.toDF("other_handle", "other"), "other_handle")
        .filter(
            F.array([left[name] for name in block_cols])
            == F.array([right[name] for name in block_cols])
        )
        .filter(F.levenshtein(left[text_col], right[text_col], 1) == 1)
        .select(
            F.least(left, right).alias("one"), F.greatest(left, right).alias("other")
        )
    )


def filter_one_edit_candidates(
    df: DataFrame, text_col: str, block_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and drop those whose text can't be within one edit of another row's.

    A single edit leaves the first or last half of the shorter text unchanged. Four hashes per row,
    instead of one per character, therefore prune most rows before :func:`find_one_edit_pairs`,
    with no false negatives.

    :param df: a materialized DataFrame with no nulls in ``block_cols`` or ``text_col``.
    """
    half_hashes = [
        F.xxhash64(
            *block_cols,
            shorter_length,
            substring_fn(F.col(text_col), (shorter_length / 2).cast("int"))
        )
        for shorter_length in (F.length(text_col), F.length(text_col) - 1)
        for substring_fn in (F.left, F.right)
    ]
    hashed = df.withColumn("_half", F.explode(F.array(half_hashes)))
    shared_hashes = stage(
        hashed.groupBy("_half").count().filter("count > 1").drop("count")
    )
    return (
        join_lookup(hashed, shared_hashes, ["_half"], "left_semi")
        .drop("_half")
        .distinct()
    )
