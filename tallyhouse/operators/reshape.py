"""Pivots, grouping sets, unions and time series gap filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column_list, quoted, string_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames with a leading `label` column naming each row's source. Missing columns are null."""
    labelled_dfs = (
        df.selectExpr(f"{string_literal(name)} AS {quoted(label)}", "*")
        for name, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def pivot_totals(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_column: str,
    values: Sequence[str],
    measure: str,
) -> DataFrame:
    """Pivot to one row per group and one column per listed value, holding the sum of `measure` or 0.

    Other values of `pivot_column` are ignored, but a group that has only those still gets a row of zeros.
    """
    pivoted_df = (
        df.groupBy(*group_by).pivot(pivot_column, list(values)).agg(F.sum(measure))
    )
    return pivoted_df.selectExpr(
        *map(quoted, group_by),
        *[f"coalesce({name}, 0) AS {name}" for name in map(quoted, values)],
    )


def expand_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row once per grouping set, named in `level`, with null for the dimensions outside that set."""
    dimensions = list(
        dict.fromkeys(name for group_by in grouping_sets.values() for name in group_by)
    )

    def build_level_struct(level: str, group_by: Sequence[str]) -> str:
        fields = ", ".join(
            f"{quoted(name) if name in group_by else 'NULL'} AS {quoted(name)}"
            for name in dimensions
        )
        return f"struct({string_literal(level)} AS level, {fields})"

    level_structs = ", ".join(
        build_level_struct(level, group_by) for level, group_by in grouping_sets.items()
    )
    measures = [quoted(name) for name in df.columns if name not in dimensions]
    return df.selectExpr(f"inline(array({level_structs}))", *measures)


def fill_date_gaps(
    df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    step: Literal["day", "month"],
) -> DataFrame:
    """Add rows for missing dates between each group's first and last date, with 0 in all measure columns.

    `df` must have one row per group and date, so each group's size is bounded by its date range.
    """
    date_expr = quoted(date_column)
    diff_func, add_func = {
        "day": ("datediff", "date_add"),
        "month": ("months_between", "add_months"),
    }[step]
    partition_clause = f"PARTITION BY {column_list(group_by)}" if group_by else ""
    measures = [
        quoted(name) for name in df.columns if name not in (*group_by, date_column)
    ]
    return (
        df.selectExpr(
            "*",
            f"lead({date_expr}) OVER ({partition_clause} ORDER BY {date_expr}) AS _next",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, coalesce(int({diff_func}(_next, {date_expr})), 1) - 1)) AS _steps",
        )
        .selectExpr(
            *map(quoted, group_by),
            f"{add_func}({date_expr}, _steps) AS {date_expr}",
            *[f"if(_steps = 0, {name}, 0) AS {name}" for name in measures],
        )
    )
