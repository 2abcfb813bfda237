"""Top-N rows per group and competition ranking."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.operators.skew import salt
from dialbook.session import estimated_bytes, shuffle_partitions
from dialbook.workspace import stage

# Bytes sampled from a staged table to estimate each band boundary: a few hundred rows.
_SAMPLED_BYTES_PER_BAND = 2**13


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Each task keeps only its local top rows before the shuffle, so group size doesn't matter.
    Spark does this automatically for small limits; larger limits need an explicit step.
    """

    def take_top_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_top_rows = take_top_rows(
            df.withColumn("_task", F.spark_partition_id()), "_task", *group_cols
        )
        df = local_top_rows.drop("_task", "position")
    return take_top_rows(df, *group_cols)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("position")


def filter_top_ranks(
    df: DataFrame, group_cols: Sequence[str], score_col: str, limit: int
) -> DataFrame:
    """Keep rows whose ``rank`` by descending score is at most ``limit``; ties share a rank.

    A group's tied rows are shuffled to one task, so this is meant for aggregates such as product
    totals. If the number of ties is unbounded, use :func:`top_scores`.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def top_scores(
    df: DataFrame, group_cols: Sequence[str], score_col: str, limit: int, weight: Column
) -> DataFrame:
    """Return each group's distinct scores and their ``rank``, up to rank ``limit``.

    Ties are counted before the shuffle instead of being sorted.

    :param weight: the number of ranked entries each row represents.
    """
    score_counts = df.groupBy(*group_cols, score_col).agg(F.sum(weight).alias("_tied"))
    highest_scores = top_n_per_group(
        score_counts, group_cols, [F.desc(score_col)], limit
    )
    cumulative_count = F.sum("_tied").over(
        Window.partitionBy(*group_cols).orderBy("position")
    )
    ranked = highest_scores.select(
        *group_cols, score_col, (cumulative_count - F.col("_tied") + 1).alias("rank")
    )
    return ranked.filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_ranks(df: DataFrame, score_col: str, group_col: str) -> DataFrame:
    """Add ``overall_rank``, ``group_rank`` and ``ranked_rows`` for a non-null double ``score_col``.

    Scores are bucketed into evenly sized bands using approximate quantiles. The exact rank is the
    row count of all higher bands plus the rank within the band, so one shuffle gives both ranks.
    A very frequent score will fall on a band boundary and get its own band, which can be salted
    because all its rows tie.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    banded = _with_band(stage(df), score_col, num_partitions)

    counts = banded.groupingSets(
        [["_band"], ["_band", group_col]], "_band", group_col
    ).agg(F.grouping(group_col).alias("_overall"), F.count("*").alias("_rows"))
    group_window = Window.partitionBy("_overall", group_col)
    rows_above = F.sum("_rows").over(group_window.orderBy(F.desc("_band"))) - F.col(
        "_rows"
    )
    offsets = stage(
        counts.withColumns(
            {"_above": rows_above, "_all": F.sum("_rows").over(group_window)}
        )
    )
    overall_offsets = offsets.filter("_overall = 1").selectExpr(
        "_band", "_above AS _above_overall", "_all"
    )
    group_offsets = offsets.filter("_overall = 0").select("_band", group_col, "_above")

    is_boundary = F.col("_band") % 2 == 1
    salted = banded.withColumn(
        "_part", F.when(is_boundary, salt(banded, num_partitions)).otherwise(0)
    )
    score_window = Window.orderBy(F.desc(score_col))
    ranked = salted.withColumns(
        {
            "_rank": F.rank().over(score_window.partitionBy("_band", "_part")),
            "_group_rank": F.rank().over(
                score_window.partitionBy("_band", "_part", group_col)
            ),
        }
    )
    ranked = join_lookup(ranked, overall_offsets, ["_band"])
    return join_lookup(
        ranked, group_offsets, ["_band", group_col], null_safe=True
    ).select(
        *df.columns,
        (F.col("_above_overall") + F.col("_rank")).alias("overall_rank"),
        (F.col("_above") + F.col("_group_rank")).alias("group_rank"),
        F.col("_all").alias("ranked_rows"),
    )


def _with_band(df: DataFrame, score_col: str, num_bands: int) -> DataFrame:
    """Add ``_band``, increasing with the score: odd on a boundary and even between boundaries.

    The boundaries only affect load balancing, so estimating them from a sample is sufficient.
    """
    sample_fraction = min(
        1.0, _SAMPLED_BYTES_PER_BAND * num_bands / (estimated_bytes(df) + 1)
    )
    probabilities = [(index + 0.5) / num_bands for index in range(num_bands)]
    # Adding zero normalizes -0.0 to 0.0, which the bucketizer would otherwise treat as distinct.
    df = df.withColumn("_score", F.col(score_col) + 0.0)
    quantiles = df.sample(sample_fraction, seed=0).approxQuantile(
        "_score", probabilities, 0.1 / num_bands
    )
    boundaries = sorted(set(quantiles)) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol="_score",
        outputCol="_bucket",
    )
    band = F.col("_bucket").cast("int") * 2 - F.col("_score").isin(boundaries).cast(
        "int"
    )
    return bucketizer.transform(df).withColumn("_band", band).drop("_score", "_bucket")
