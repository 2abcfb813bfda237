import pytest
from pyspark.sql import functions as F

from dialbook.llm import rows as helpers
from tests.helpers import collect_sorted
from tests.llm.made_up import assert_extra_columns_preserved, with_extra_columns


def test_bloom_filter_has_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(helpers, "_FILTER_WORDS", 256)
    unmatched_df, candidates_df = helpers.split_by_bloom_filter(
        spark.range(10_000), "id", spark.range(1_000)
    )
    assert (
        unmatched_df.filter("id < 1000").isEmpty()
        and 1_000 < candidates_df.count() < 1_500
    )
    assert collect_sorted(unmatched_df.union(candidates_df)) == [*zip(range(10_000))]


@pytest.mark.parametrize("filter_words", [1, 4, 2**21])
def test_joins_findings_at_any_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(helpers, "_FILTER_WORDS", filter_words)
    df = with_extra_columns(spark.range(300), "_word_0 _mask_0 a.b")
    findings_df = spark.range(0, 300, 3)
    result = helpers.join_findings(
        df,
        F.col("id"),
        findings_df,
        lambda finding: F.struct(finding["id"].alias("found")),
    )
    assert collect_sorted(result.select("id", "found")) == [
        (n, None if n % 3 else n) for n in range(300)
    ]
    assert_extra_columns_preserved(result, "_word_0 _mask_0 a.b")
