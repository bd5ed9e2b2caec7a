"""Conform incoming DataFrames to their target schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingColumnsError
from tallyhouse.functions.text import quoted
from tallyhouse.functions.times import parse_time, parse_time_strict
from tallyhouse.tables import TableSpec


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of the given columns."""
    existing_columns = set(df.columns)
    if missing := [name for name in columns if name not in existing_columns]:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match `schema`. Raise `MissingColumnsError` if any is missing."""
    require_columns(df, schema.names)
    selected = df.selectExpr(*map(quoted, schema.names))
    casts = {
        target_field.name: col(quoted(target_field.name)).cast(target_field.dataType)
        for target_field, source_field in zip(schema, selected.schema, strict=True)
        if target_field.dataType != source_field.dataType
    }
    return selected.withColumns(casts) if casts else selected


def parse_timestamps(
    df: DataFrame,
    columns: Iterable[str],
    strict: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Parse the given string columns as timestamps, skipping missing and non-string columns.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    parse = parse_time_strict if strict else parse_time
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse(name, time_format)
            for name in columns
            if dtypes.get(name) == "string"
        }
    )


def to_warehouse_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse timestamps and conform source rows to the table's warehouse schema."""
    return conform_to_schema(
        parse_timestamps(df, spec.time_columns), spec.typed().schema
    )


def add_audit_columns(
    df: DataFrame, spec: TableSpec, load_time: datetime | None = None
) -> DataFrame:
    """Add any missing audit columns, set to the load time. Existing ones are left unchanged, including nulls."""
    load_timestamp = expr(
        f"TIMESTAMP_NTZ '{(load_time or utc_now()).replace(tzinfo=None).isoformat()}'"
    )
    return df.withColumns(
        {name: load_timestamp for name in spec.audit_columns if name not in df.columns}
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, since all table timestamps are timezone-naive."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
