"""Deduplicate sequences of consecutive lines across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.rows import document_key, join_findings
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage

# Key each window by two hashes. A single hash would collide on the 10^11 windows of a web corpus.
_HASH_COLUMNS = ["hash", "second_hash"]


def remove_repeated_lines(
    documents: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each window of ``window_lines`` consecutive lines.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A
    sliding window starts at every non-blank line and skips over blank ones. The first occurrence
    has the smallest id, then the smallest line number. All lines spanned by a later occurrence are
    removed, even where it overlaps a first occurrence. Other lines are unchanged.

    Adds ``n_lines_removed`` and ``removed_spans``, which holds the zero-based ``first`` and
    ``last`` line of each removed span. Null texts and texts shorter than a window are unchanged,
    and a text with all lines removed becomes empty. Null ids sort last, and the text hash breaks
    ties between equal ids. Rows with the same id and text count as one document and get the same
    result.

    Duplicates are detected on hashes only; texts are shuffled at most once, to join them with the
    spans to remove.
    """
    key = document_key(id_column, text_column)
    windows = stage(_windows(documents, key, F.col(text_column), window_lines))
    position = F.struct("document", "first")
    occurrences = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    repeated = stage(occurrences.filter("count > 1").drop("count"))
    duplicates = join_lookup(windows, repeated, _HASH_COLUMNS).filter(
        position != F.col("earliest")
    )

    def remove_spans(finding: Column) -> Column:
        lines = F.split(text_column, "\n")
        mask = finding["is_cut"]
        retained = F.zip_with(
            lines, mask, lambda line, remove: F.when(remove, None).otherwise(line)
        )
        text = F.when(finding.isNull(), F.col(text_column)).otherwise(
            F.array_join(retained, "\n")
        )
        return F.struct(
            text.alias(text_column),
            F.zeroifnull(finding["lines"]).alias("n_lines_removed"),
            F.coalesce(finding["spans"], F.array()).alias("removed_spans"),
        )

    return join_findings(
        documents, key, stage(_merge_windows(duplicates)), remove_spans
    )


def _windows(
    documents: DataFrame, key: Column, text: Column, window_lines: int
) -> DataFrame:
    """Return each sliding window's ``document``, ``first`` and ``last`` line, and hashes."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(line != "", i))
    )
    indexed = documents.select(key.alias("document"), lines.alias("lines")).withColumn(
        "filled", non_blank_indices
    )
    hash_args = ", ".join(
        f"lines[filled[start + {offset}]]" for offset in range(window_lines)
    )
    return indexed.selectExpr(
        "*", f"posexplode(slice(filled, {window_lines}, size(filled))) AS (start, last)"
    ).selectExpr(
        "document",
        "filled[start] AS first",
        "last",
        f"xxhash64({hash_args}) AS hash",
        f"xxhash64(1, {hash_args}) AS second_hash",
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into ``spans`` per ``document`` and count ``lines``.

    ``is_cut`` is a boolean mask with one entry per line, up to the end of the last span.
    """
    boundaries = windows.groupBy("document").agg(
        F.sort_array(F.collect_set("first")).alias("firsts"),
        F.sort_array(F.collect_set("last")).alias("lasts"),
    )
    spans = boundaries.selectExpr(
        "document",
        """zip_with(
            filter(firsts, (line, n) -> (line > get(lasts, n - 1) + 1) IS NOT FALSE),
            filter(lasts, (line, n) -> (line < get(firsts, n + 1) - 1) IS NOT FALSE),
            (first, last) -> named_struct('first', first, 'last', last)
        ) AS spans""",
    )
    return spans.selectExpr(
        "*",
        "aggregate(spans, 0L, (total, span) -> total + span.last - span.first + 1) AS lines",
        """flatten(transform(spans, (span, n) -> concat(
            array_repeat(false, span.first - coalesce(get(spans, n - 1).last + 1, 0)),
            array_repeat(true, span.last - span.first + 1)
        ))) AS is_cut""",
    )
