"""Database-style constraint checks for data quality reports and pre-load validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.errors import InvalidKeysError, ValueTooLongError, InvalidTimestampError
from tallyhouse.functions.text import any_null, exprs, quoted, string_literal
from tallyhouse.functions.times import is_invalid_timestamp
from tallyhouse.operators.conform import require_columns
from tallyhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class KeyCheckResult:
    """Row, null key and duplicate key counts for one batch."""

    rows: int
    null_keys: int
    repeated_keys: int

    @property
    def passed(self) -> bool:
        return not (self.null_keys or self.repeated_keys)

    @property
    def problem(self) -> str | None:
        return (
            None
            if self.passed
            else f"{self.null_keys} null keys, {self.repeated_keys} repeated keys"
        )


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per null or duplicate key within each group, with its `problem` and `row_count`."""
    return _aggregate_by_key(df, key_columns, group_columns).filter(
        "problem IS NOT NULL"
    )


def check_batch_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> dict[int, KeyCheckResult]:
    """Check the keys of every batch in one pass and return the results in ascending `batch_no` order."""
    batch_counts = _summarize_keys(df, key_columns, ["batch_no"]).collect()
    return {
        batch_no: KeyCheckResult(*counts) for batch_no, *counts in sorted(batch_counts)
    }


def require_valid_keys(df: DataFrame, key_columns: Sequence[str]) -> int:
    """Raise `InvalidKeysError` if any key is null or duplicated. Otherwise return the row count."""
    require_columns(df, key_columns)
    result = KeyCheckResult(*_summarize_keys(df, key_columns, []).first())
    if not result.passed:
        raise InvalidKeysError(
            f"({', '.join(key_columns)}) is not a key of the batch: {result.problem}"
        )
    return result.rows


def flag_missing_parent(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `foreign_key` has no match in `parent_df`. Null keys are not flagged."""
    parent_keys = (
        parent_df.select(foreign_key).distinct().withColumn(flag_column, lit(False))
    )
    is_orphan = expr(
        f"coalesce({quoted(flag_column)}, {quoted(foreign_key)} IS NOT NULL)"
    )
    return lookup_join(child_df, parent_keys, foreign_key, "left").withColumn(
        flag_column, is_orphan
    )


def build_width_report(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Report how many values exceed each string column's declared width, and its maximum length in characters."""
    report_structs = ", ".join(
        f"""struct({string_literal(name)} AS column_name, {width} AS declared_width,
                   count_if(length({quoted(name)}) > {width}) AS too_wide_count,
                   max(length({quoted(name)})) AS max_length)"""
        for name, width in widths.items()
    )
    return df.agg(expr(f"array({report_structs}) AS reports")).selectExpr(
        "inline(reports)"
    )


def require_widths(df: DataFrame, widths: Mapping[str, int]) -> None:
    """Raise `ValueTooLongError`, listing the columns, if any value exceeds its column's width in characters."""
    if widths and (
        violations := build_width_report(df, widths)
        .filter("too_wide_count > 0")
        .collect()
    ):
        raise ValueTooLongError(
            "; ".join(
                f"{name} has {count} values longer than {width}"
                for name, width, count, _ in violations
            )
        )


def require_parseable_timestamps(
    df: DataFrame, column: str, allow_empty: bool = True
) -> None:
    """Raise `InvalidTimestampError`, with the column name and an example, if any value cannot be parsed."""
    is_invalid = (
        is_invalid_timestamp(column)
        if allow_empty
        else is_invalid_timestamp(column) | (col(column) == "")
    )
    invalid_count, example = (
        df.filter(is_invalid).agg(F.count("*"), F.min(column)).first()
    )
    if invalid_count:
        raise InvalidTimestampError(
            f"{column} has {invalid_count} unreadable values, such as {example!r}"
        )


def _aggregate_by_key(
    df: DataFrame, key_columns: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    violation_expr = f"CASE WHEN {any_null(key_columns)} THEN 'null_key' WHEN count(*) > 1 THEN 'duplicate' END"
    agg_exprs = exprs(
        f"{violation_expr if key_columns else 'string(NULL)'} AS problem",
        "count(*) AS row_count",
    )
    return df.groupBy(*group_columns, *key_columns).agg(*agg_exprs)


def _summarize_keys(
    df: DataFrame, key_columns: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    agg_exprs = exprs(
        "coalesce(sum(row_count), 0)",
        "count_if(problem = 'null_key')",
        "count_if(problem = 'duplicate')",
    )
    return (
        _aggregate_by_key(df, key_columns, group_columns)
        .groupBy(*group_columns)
        .agg(*agg_exprs)
    )
