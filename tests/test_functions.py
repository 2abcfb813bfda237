"""Tests for column expressions with ANSI mode on and off. All addresses are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from dialbook.functions import addresses, csv_text, dates, numbers, text
from dialbook.session import overridden
from tests.helpers import utc_timestamp, evaluate


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(request, spark):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_cases(spark, expression, cases, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in cases]
    assert dict(zip(cases, evaluate(spark, expression, rows, schema))) == cases


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (part, total) for total in (8, 40, 200, -200, 1000) for part in range(-210, 211)
    ]
    pairs += [
        (57 * 10**15, 200 * 10**15),
        (57 * 10**15 - 1, 200 * 10**15),
        (2**63 - 1, 2**63 - 1),
    ]
    cases = {
        (part, total): float(
            (Decimal(part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for part, total in pairs
    }
    cases |= {(3, 0): None, (2**62, 0): None, (None, 4): None, (4, None): None}
    assert_expression_cases(
        spark,
        numbers.rounded_ratio(F.col("a"), F.col("b")),
        cases,
        "a bigint, b bigint",
    )


@pytest.mark.parametrize(
    "short, labels",
    [
        (
            True,
            ["68.25%", "68.5%", "100.0%", "0.0%", "-0.13%", "123456.0%", None, None],
        ),
        (
            False,
            [
                "68.25%",
                "68.50%",
                "100.00%",
                "0.00%",
                "-0.13%",
                "123456.00%",
                None,
                None,
            ],
        ),
    ],
)
def test_format_percent(spark, short, labels):
    ratios = [
        (273, 400),
        (137, 200),
        (7, 7),
        (0, 9),
        (-1, 800),
        (123456, 100),
        (1, 0),
        (None, 1),
    ]
    label = numbers.format_percent(F.col("a"), F.col("b"), short)
    assert_expression_cases(
        spark, label, dict(zip(ratios, labels)), "a bigint, b bigint"
    )


def test_format_money(spark):
    cases = {12345678.5: "12,345,678.50", 0.0: "0.00", -80.25: "-80.25", None: None}
    cases[1e33] = f"1{',000' * 11}.00"
    label = numbers.format_money(
        numbers.to_money(F.col("x")), numbers.overflow_amount(F.col("x"))
    )
    assert_expression_cases(spark, label, cases, "x double")


def test_large_amounts_are_formatted_without_scientific_notation(spark):
    cases = {13444401.05: "13444401.05", -2e7: "-20000000.0", 0.1: "0.1", None: None}
    assert_expression_cases(
        spark, numbers.format_plain_decimal(F.col("x")), cases, "x double"
    )


def test_wilson_lower_bound_penalizes_small_samples(spark):
    bound = F.round(numbers.wilson_lower_bound(F.col("a"), F.col("b")), 2)
    assert_expression_cases(
        spark,
        bound,
        {(3, 3): 0.44, (90, 100): 0.83, (0, 0): None},
        "a bigint, b bigint",
    )


def test_extract_zip_code_returns_first_match(spark):
    cases = {
        "Testlaan 8, 1234 AB, Proefdorp": "1234 AB",
        "Weg 1234 ab 5678 CD": "1234 ab",
        "é1234\tABé": "1234\tAB",
        "12345 AB": "",
        "1234 ÄÖ": "",
        None: None,
    }
    assert_expression_cases(spark, addresses.extract_zip_code(F.col("x")), cases)


@pytest.mark.parametrize("separator", ["", ", "])
def test_remove_zip_code(spark, separator):
    cases = {
        "Testlaan 8, 1234 AB, Proefdorp": f"Testlaan 8{separator}Proefdorp",
        "1234 AB, Proefdorp": "Proefdorp",
        '"Weg" 1234 AB 5678 CD , X': f"Weg{separator}X",
        "1234 AB": "",
        None: None,
    }
    assert_expression_cases(
        spark, addresses.remove_zip_code(F.col("x"), separator), cases
    )


def test_cast_field_accepts_only_plain_integers(spark):
    cases = {"07": 7, " -7 ": -7, str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1}
    invalid = [str(2**63), "+7", "1e3", "1.0", "\t7", "7\n", "٧", "n/a", "", None]
    assert_expression_cases(
        spark,
        csv_text.cast_field(F.col("x"), LongType()),
        cases | dict.fromkeys(invalid),
    )


def test_cast_field_accepts_only_plain_decimals(spark):
    cases = {"12.": 12.0, " -0.125 ": -0.125, "1" + "0" * 21: 1e21}
    invalid = [".5", "NaN", "Infinity", "12,50", "1e5", "1d"]
    assert_expression_cases(
        spark,
        csv_text.cast_field(F.col("x"), DoubleType()),
        cases | dict.fromkeys(invalid),
    )


def test_split_fields(spark):
    cases = {
        "a,,b,": ["a", None, "b", None],
        '"a, ""b""",c\\,""': ['a, "b"', "c\\", None],
        'a,"cut, off': ["a", "cut, off"],
        '"' + "x," * 20_000 + '"': ["x," * 20_000],
    }
    assert_expression_cases(spark, csv_text.split_fields(F.col("x")), cases)


def test_weeks_begin_on_monday_in_utc(spark):
    cases = {
        utc_timestamp("2025-03-02 23:59:59.999999"): date(2025, 2, 24),
        utc_timestamp("2025-03-03 00:00"): date(2025, 3, 3),
        utc_timestamp("1969-12-28 23:59:59.500"): date(1969, 12, 22),
        None: None,
    }
    assert_expression_cases(spark, dates.week_start("x"), cases, "x timestamp")


def test_gap_exceeds_is_unaffected_by_dst_transition(spark):
    start = utc_timestamp("2025-04-05 00:00")
    limit = timedelta(hours=48)
    cases = {
        (start, start + limit): False,
        (start, start + limit + timedelta.resolution): True,
    }
    assert_expression_cases(
        spark, dates.gap_exceeds("b", limit, "a"), cases, "a timestamp, b timestamp"
    )


def test_normalizes_company_names(spark):
    cases = {
        " Crèmerie & Zoon, B.V. (head office)": "cremerie zoon bv",
        "CRE\N{COMBINING GRAVE ACCENT}MERIE": "cremerie",
        "., ": "",
    }
    assert_expression_cases(spark, text.normalized_words(F.col("x")), cases)
