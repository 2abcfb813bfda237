"""Validate the employee tables and split them into clean and quarantined rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.addresses import has_zip_code
from dialbook.functions.nulls import is_blank
from dialbook.operators.joins import join_lookup, join_summary
from dialbook.session import run_concurrently
from dialbook.sources.tables import read_table, write_table
from dialbook.workspace import materialize, output_root, stage


def call_rules() -> dict[str, Column]:
    """Return the rules for call counts, mapping each name to its violation condition."""
    return {
        "no_area": is_blank(F.col("area")),
        "no_count": F.expr("calls_made IS NULL OR calls_successful IS NULL"),
        "negative_count": F.expr("calls_made < 0 OR calls_successful < 0"),
        "too_many_successes": F.expr("calls_successful > calls_made"),
    }


def personal_rules() -> dict[str, Column]:
    """Return the rules for personal data, mapping each name to its violation condition."""
    address = F.col("address")
    return {
        "no_name": is_blank(F.col("name")),
        "no_zip_code": address.isNull() | ~has_zip_code(address),
        "no_amount": F.col("sales_amount").isNull(),
    }


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``rules`` column listing each row's violations, including 'no_id' and 'repeated_id'."""
    duplicate_ids = _find_duplicate_ids(df)
    rules = {
        "no_id": F.col("id").isNull(),
        "repeated_id": F.col("count").isNotNull(),
        **rules,
    }
    violations = F.array_compact(
        F.array([F.when(cond, name) for name, cond in rules.items()])
    )
    return join_summary(df, duplicate_ids, ["id"], "left").select(
        *df.columns, violations.alias("rules")
    )


def filter_valid_rows(
    df: DataFrame,
    rules: Mapping[str, Column],
    columns: Sequence[str],
    ids_from: DataFrame | None = None,
) -> DataFrame:
    """Select ``columns`` from the rows that :func:`with_rule_violations` would not flag.

    :param ids_from: a DataFrame with the same ids that is cheaper to rescan.
    """
    ids = (df if ids_from is None else ids_from).select("id")
    is_invalid = F.greatest(F.col("id").isNull(), *rules.values())
    valid = df.filter(~is_invalid).select(*columns)
    return join_lookup(
        valid, stage(_find_duplicate_ids(ids)), ["id"], "left_anti", keys_from=ids
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.filter("id IS NOT NULL").groupBy("id").count().filter("count > 1")


def validate_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the employee tables, quarantine invalid rows and return the rule violations.

    Every row of a table is written to either ``clean/<table>`` or ``quarantine/<table>``.
    """
    output_dir = output_root(spark, output_dir)

    def validate(source: str, rules: Mapping[str, Column]) -> DataFrame:
        checked = materialize(
            with_rule_violations(read_table(spark, data_dir, source), rules)
        )
        is_clean = F.size("rules") == 0
        write_table(
            checked.filter(is_clean).drop("rules"), f"{output_dir}/clean/{source}"
        )
        quarantined = write_table(
            checked.filter(~is_clean), f"{output_dir}/quarantine/{source}"
        )
        rule = F.explode("rules").alias("rule")
        return quarantined.select(F.lit(source).alias("source"), "id", rule)

    tables = {"employee_calls": call_rules(), "employee_personal": personal_rules()}
    calls, personal = run_concurrently(
        spark, [partial(validate, *table) for table in tables.items()]
    )
    return calls.unionByName(personal)
