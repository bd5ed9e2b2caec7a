"""Helpers for timestamps, which the source stores as strings. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tallyhouse.functions.text import quoted, string_literal

# A plain cast would also accept padded strings, zone offsets, a bare year and the year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def parse_time(column: str, time_format: str | None = None) -> Column:
    """Parse a string column as `timestamp_ntz`, returning null for missing or invalid values.

    Without `time_format`, only valid `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-dd` (midnight) values are accepted.
    """
    quoted_column = quoted(column)
    if time_format is None:
        return expr(
            f"if({quoted_column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({quoted_column} AS timestamp_ntz), NULL)"
        )
    arguments = f"{quoted_column}, {string_literal(time_format)}"
    return expr(
        f"if(try_to_timestamp({arguments}) IS NULL, NULL, to_timestamp_ntz({arguments}))"
    )


def is_invalid_timestamp(column: str, time_format: str | None = None) -> Column:
    """Flag values that cannot be parsed as timestamps. Nulls and empty strings count as missing, not invalid."""
    return (
        expr(f"coalesce({quoted(column)}, '') <> ''")
        & parse_time(column, time_format).isNull()
    )


def parse_time_strict(column: str, time_format: str | None = None) -> Column:
    """Parse like `parse_time`, but fail the job on invalid input, reporting the column name and value."""
    prefix = string_literal(f"unreadable time in {column}: ")
    error_expr = expr(f"raise_error(concat({prefix}, {quoted(column)}))")
    return when(is_invalid_timestamp(column, time_format), error_expr).otherwise(
        parse_time(column, time_format)
    )


def day_of(column: str) -> Column:
    """Extract the date from a timestamp string, returning null for missing or invalid values."""
    return parse_time(column).cast("date")


def month_label(column: str) -> Column:
    """Format a date or `timestamp_ntz` column as `yyyy-MM`."""
    return expr(f"substr(cast({quoted(column)} AS string), 1, 7)")


def month_start(column: str) -> Column:
    """Return the first day of a `yyyy-MM` month."""
    return expr(f"cast(concat({quoted(column)}, '-01') AS date)")


def month_number(column: str) -> Column:
    """Convert a `yyyy-MM` month to an index that increases by one per calendar month."""
    month = quoted(column)
    return expr(
        f"cast(substr({month}, 1, 4) AS int) * 12 + cast(substr({month}, 6, 2) AS int)"
    )


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the seconds between `timestamp_ntz` columns. `timestampdiff` would use the session time zone."""
    return f"cast({quoted(end)} - {quoted(start)} AS bigint)"


def within_days(column: str, start_date: date, end_date: date) -> Column:
    """Check that a timestamp string is valid and falls between `start_date` and `end_date`, inclusive.

    Valid timestamps sort lexicographically, so the bounds apply to the raw column and push down to Parquet and JDBC.
    """
    in_range = expr(
        f"{quoted(column)} BETWEEN '{start_date.isoformat()}' AND '{end_date.isoformat()} 23:59:59'"
    )
    return in_range & parse_time(column).isNotNull()
