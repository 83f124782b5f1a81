"""Strict number parsing, and means that don't depend on the order of summation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import AMOUNT

AMOUNT_SCALE_FACTOR = 10**AMOUNT.scale


def parse_integer(text: str) -> Column:
    """Parse digits with an optional minus sign. Return null on invalid input or overflow."""
    return F.expr(rf"if({text} RLIKE r'\A-?\d+\z', try_cast({text} AS INT), NULL)")


def parse_amount(text: str) -> Column:
    """Parse a plain decimal, rounding half away from zero; null on invalid input or overflow."""
    amount = f"try_cast({text} AS {AMOUNT.simpleString()})"
    return F.expr(rf"if({text} RLIKE r'\A-?\d+(\.\d+)?\z', {amount}, NULL)")


def amount_text(amount: str) -> Column:
    """Format an amount as a plain decimal string without trailing zeros."""
    text = f"CAST(CAST({amount} AS {AMOUNT.simpleString()}) AS STRING)"
    return F.expr(f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {text}))")


def split_amount_sql(amount: str) -> tuple[str, str]:
    """Return SQL for an amount's floor and scaled fractional part.

    The two integers are exact and far cheaper to sort and divide than a decimal.
    """
    integer_part = f"floor({amount})"
    return (
        f"CAST({integer_part} AS BIGINT)",
        f"CAST(({amount} - {integer_part}) * {AMOUNT_SCALE_FACTOR} AS BIGINT)",
    )


def mean_from_total(total: str, count: str) -> Column:
    """Return an exact decimal `total` divided by `count` as a double, or null if `count` is 0."""
    return F.expr(f"try_divide(CAST({total} AS DOUBLE), {count})")


def rounded_mean_from_total(total: str, count: str) -> Column:
    """Return the mean rounded half away from zero to six decimals, with no intermediate rounding."""
    step = f"({count} * 0.000001)"
    remainder = f"({total} % {step})"
    carry = (
        f"if(2 * abs({remainder}) < {step}, 0, if({total} < 0, -0.000001, 0.000001))"
    )
    return F.expr(f"({total} - {remainder}) / {count} + {carry}")
