"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import exprs, quoted, string_literal
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.session import create_local_df
from tallyhouse.sources.shop import Source
from tallyhouse.tables import TableSpec


def profile_columns(source: Source, tables: Sequence[TableSpec]) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts for every column, scanning each table once."""
    unpivoted_df = _unpivot_columns(source, {spec: spec.columns for spec in tables})
    return (
        unpivoted_df.groupBy("table_name", "column_name", "value")
        .agg(expr("sum(copies) AS copies"))
        .groupBy("table_name", "column_name")
        .agg(
            *exprs(
                "sum(copies) AS row_count",
                "sum(if(value IS NULL, copies, 0)) AS null_count",
                "sum(if(value = '', copies, 0)) AS empty_count",
                "count(value) AS distinct_count",
            )
        )
    )


def profile_timestamps(source: Source, tables: Sequence[TableSpec]) -> DataFrame:
    """Report the range of each timestamp column and whether the column would pass strict parsing."""
    malformed_condition = "value <> '' AND parsed IS NULL"
    # Group by the malformed value first: min() on a string column would force a sort-based aggregation of all rows.
    return (
        _unpivot_columns(
            source, {spec: spec.time_columns for spec in tables if spec.time_columns}
        )
        .withColumn("parsed", parse_time("value"))
        .groupBy(
            "table_name",
            "column_name",
            expr(f"if({malformed_condition}, value, NULL) AS bad_text"),
        )
        .agg(
            *exprs(
                "sum(copies) AS copies",
                "count(parsed) AS parsed",
                "min(parsed) AS earliest",
                "max(parsed) AS latest",
            )
        )
        .groupBy("table_name", "column_name")
        .agg(
            *exprs(
                "sum(if(bad_text IS NULL, copies - parsed, 0)) AS missing_count",
                "sum(parsed) AS parsed_count",
                "sum(if(bad_text IS NULL, 0, copies)) AS malformed_count",
                "count(bad_text) = 0 AS accepted",
                "min(bad_text) AS first_malformed",
                "min(earliest) AS earliest",
                "max(latest) AS latest",
            )
        )
    )


def _unpivot_columns(
    source: Source, columns_by_table: dict[TableSpec, list[str]]
) -> DataFrame:
    """Unpivot the columns to one row per value, cast to string.

    Each column also gets a placeholder row with `copies` = 0 so that empty tables are still reported.
    """

    def unpivot_table(spec: TableSpec) -> DataFrame:
        struct_exprs = (
            f"struct({string_literal(name)} AS column_name, string({quoted(name)}) AS value)"
            for name in columns_by_table[spec]
        )
        return source.read(spec).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))", "1 AS copies"
        )

    values_df = union_with_label(
        {spec.name: unpivot_table(spec) for spec in columns_by_table}, "table_name"
    )
    placeholder_rows = [
        {"table_name": spec.name, "column_name": name, "copies": 0}
        for spec, names in columns_by_table.items()
        for name in names
    ]
    return values_df.union(
        create_local_df(
            values_df.sparkSession, placeholder_rows, values_df.schema.toNullable()
        )
    )
