"""Helpers for building Spark SQL expression strings.

An expression string is sent to the JVM in a single call, regardless of how many operators it contains.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format `names` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def string_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_null(names: Iterable[str]) -> str:
    """Build a SQL predicate that is true when any of the named columns is null."""
    return (
        "("
        + (" OR ".join(f"{quoted(name)} IS NULL" for name in names) or "false")
        + ")"
    )
