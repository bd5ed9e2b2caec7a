"""Column expressions for monetary amounts.

Amounts are summed as exact decimals so totals do not depend on row order, and cast to double only for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from tallyhouse.functions.text import quoted


def sum_money(column: str) -> Column:
    """Return the exact decimal sum of `column`, or 0 if it has no non-null values."""
    return expr(f"cast(coalesce(sum({quoted(column)}), 0) AS decimal(28, 2))")


def as_double(column: str) -> Column:
    """Cast `column` to double."""
    return expr(f"cast({quoted(column)} AS double)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def round_to_cents(column: str) -> Column:
    """Round a double to two decimal places as NumPy and pandas do: half to even, on the binary value times 100.

    Spark's `round` and `bround` use the decimal representation instead, so they round 1.015 to 1.02, not 1.01.
    """
    return expr(f"rint({quoted(column)} * 100) / 100")
