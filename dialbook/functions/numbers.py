"""Exact ratios, monetary arithmetic and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,6)"
# Overflowing MONEY_TYPE takes more than 10^16 amounts below this threshold. Doubles this large
# have no cent precision.
_MONEY_OVERFLOW_THRESHOLD = 1e16

# For numerators up to this limit, double arithmetic can't mistake a near-tie for a rounding tie.
_DOUBLE_SAFE_LIMIT = 10**12


def to_money(amount: Column) -> Column:
    """Cast an amount to decimal so that sums are independent of row order.

    Amounts that are too large become zero; :func:`overflow_amount` returns their full value.
    """
    return (
        F.when(F.abs(amount) >= _MONEY_OVERFLOW_THRESHOLD, 0.0)
        .otherwise(amount)
        .cast(MONEY_TYPE)
    )


def overflow_amount(amount: Column) -> Column:
    """Return the amount as a double if it is too large for :func:`to_money`, otherwise null."""
    return F.when(F.abs(amount) >= _MONEY_OVERFLOW_THRESHOLD, amount)


def rounded_amount(money_sum: Column, overflow_sum: Column) -> Column:
    """Add the :func:`to_money` and :func:`overflow_amount` sums as a double, rounded to cents."""
    return F.round(money_sum, 2).cast("double") + F.zeroifnull(overflow_sum)


def total(value: Column | str) -> Column:
    """Sum ``value``, treating nulls as zero. The result is never null."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient of two integers to two decimal places, with ties away from zero.

    Returns null if either is null or the denominator is zero. Slower decimal arithmetic is used
    only for very large numerators.
    """
    hundredths = F.try_divide(numerator * 100.0, denominator)
    rounded = F.when(hundredths < 0, F.ceil(hundredths - 0.5)).otherwise(
        F.floor(hundredths + 0.5)
    )
    decimal_ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    is_double_safe = numerator.between(-_DOUBLE_SAFE_LIMIT, _DOUBLE_SAFE_LIMIT)
    return F.when(is_double_safe, rounded / 100).otherwise(
        F.round(decimal_ratio, 2).cast("double")
    )


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the exact ratio of two integers as a decimal percentage, rounded to two places."""
    ratio = F.try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(22,0)")
    )
    return (F.round(ratio, 4) * 100).cast("decimal(27,2)")


def format_percent(
    numerator: Column, denominator: Column, short: bool = False
) -> Column:
    """Format the ratio of two integers as a percentage, such as '68.50%', or '68.5%' if ``short``.

    Returns null if either is null or ``denominator`` is zero.
    """
    digits = rounded_percentage(numerator, denominator).cast("string")
    if short:
        digits = F.regexp_replace(digits, "0$", "")
    return F.concat(digits, F.lit("%"))


def format_money(money_sum: Column, overflow_sum: Column) -> Column:
    """The same whole as :func:`rounded_amount` for people to read, such as '12,345,678.50'."""
    overflow_text = F.format_number(rounded_amount(money_sum, overflow_sum), 2)
    return F.when(overflow_sum != 0, overflow_text).otherwise(
        F.format_number(F.round(money_sum, 2), 2)
    )


def format_plain_decimal(value: Column) -> Column:
    """Format a double in plain notation with all digits: '13444401.05', not '1.344440105E7'."""
    padded = value.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(padded, r"(\.\d+?)0+$", "$1")
    return F.coalesce(F.when(F.abs(value) >= 1e7, trimmed), value.cast("string"))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score interval's lower bound: 0.44 for 3 of 3, 0.83 for 90 of 100."""
    spread = F.sqrt(F.try_divide(successes, trials) * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - spread * z) / (trials + z * z)
