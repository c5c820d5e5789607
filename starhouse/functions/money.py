"""Exact monetary arithmetic.

Tables store prices as doubles, and floating-point sums depend on summation order and therefore on
partitioning. Prices have at most 15 digits, so each casts back to its original decimal value without loss.
Totals are summed as decimals and rounded once, at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif


def exact_amount() -> Column:
    """Return ``quantity * unit_price`` as a decimal, or null if either is null."""
    return col("quantity") * col("unit_price").cast("decimal(17,6)")


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal to cents, with ties away from zero. The result is still a decimal."""
    return F.round(amount, 2)


def to_money(amount: Column | str) -> Column:
    """Round a decimal to cents and cast it to double for reporting."""
    return round_to_cents(amount).cast("double")


def to_money_or_zero(amount: Column | str) -> Column:
    """Like :func:`to_money`, but return 0 for null, such as a sum over no rows."""
    return coalesce(to_money(amount), lit(0.0))


def divide_truncated(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide a decimal by an integer, truncating towards zero to ``decimals`` places; null if the divisor is 0."""
    divisor = nullif(divisor, lit(0))
    remainder = dividend % (divisor * lit(Decimal(10) ** -decimals))
    return (dividend - remainder) / divisor


def average_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, or null if the count is 0.

    Decimal division rounds its result, which can make a mean just below a half-cent boundary round up.
    Truncating the quotient to three decimal places first avoids this double rounding.
    """
    return to_money(divide_truncated(total, count, decimals=3))
