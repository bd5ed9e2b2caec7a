"""Running totals and previous/next values within groups that may be too large for one task.

A standard window sorts each group in a single task. Here the rows are range-partitioned into similar sizes and
the window runs within each partition. The few groups that span a partition boundary get their carry-over values
from a summary with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tallyhouse.functions.text import column_list, exprs, quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class WindowAggregate:
    """SQL templates for an aggregate over the rows preceding or following each row.

    `window` aggregates `{}` over a frame, `summary` reduces `{value}` over a whole partition ordered by
    `{order}`, and `combine` merges the partition-local result `{inside}` with the carry-over `{carried}`.
    """

    value: str
    window: str
    summary: str
    combine: str
    looks_back: bool = True


def sum_preceding(value: str) -> WindowAggregate:
    """Build an aggregate that sums `value` over the group's preceding rows, giving 0 for the first row."""
    return WindowAggregate(
        value,
        "sum({})",
        "sum({value})",
        "coalesce({inside}, 0) + coalesce({carried}, 0)",
    )


def previous_non_null(value: str) -> WindowAggregate:
    """Build an aggregate for the nearest non-null `value` in the group's preceding rows."""
    summary = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, "last({}, true)", summary, "coalesce({inside}, {carried})"
    )


def next_non_null(value: str) -> WindowAggregate:
    """Build an aggregate for the nearest non-null `value` in the group's following rows."""
    summary = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return replace(previous_non_null(value), summary=summary, looks_back=False)


class RangePartitionedWindow:
    """A distributed window sorted ascending by `order` within each group. An empty `group_by` spans the table.

    Rows are materialized with their partition ID, so `rows` is cheap to reread. Nulls form groups and sort
    first. `ranges` sets the number of partitions; if omitted, AQE chooses it from the data size.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order: Sequence[str],
        ranges: int | None = None,
    ) -> None:
        self._group = f"struct({column_list(group_by) or 0})"
        self._order = list(order)
        self._columns = df.columns
        partitioned_df = df.repartitionByRange(
            *([ranges] if ranges else []), *group_by, *order
        )
        self._ranged = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )

    @property
    def rows(self) -> DataFrame:
        return self._ranged.drop("_range")

    def scan(self, **aggregates: WindowAggregate) -> DataFrame:
        """Return the rows with an added column for each named aggregate."""
        partitioned_df = self._ranged.selectExpr("*", f"{self._group} AS _group")
        local_exprs = [
            f"{_build_window_expr(agg, agg.value, '_group, _range', self._order)} AS _inside_{name}"
            for name, agg in aggregates.items()
        ]
        result_exprs = [
            f"{agg.combine.format(inside=f'_inside_{name}', carried=f'_carried_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ]
        return (
            partitioned_df.selectExpr("*", *local_exprs)
            .join(
                broadcast(self._carried(partitioned_df, aggregates)),
                ["_group", "_range"],
                "left",
            )
            .selectExpr(*map(quoted, self._columns), *result_exprs)
        )

    def _carried(
        self, partitioned_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each partition's carry-over values. Only its first and last groups can span a boundary."""
        boundaries_df = partitioned_df.groupBy("_range").agg(
            expr("array(min(_group), max(_group)) AS _ends")
        )
        order = f"struct({column_list(self._order)})"
        summary_exprs = [
            f"{agg.summary.format(value=agg.value, order=order)} AS {name}"
            for name, agg in aggregates.items()
        ]
        carry_exprs = [
            f"{_build_window_expr(agg, name, '_group', ['_range'])} AS _carried_{name}"
            for name, agg in aggregates.items()
        ]
        return (
            partitioned_df.join(broadcast(boundaries_df), "_range")
            .filter("array_contains(_ends, _group)")
            .groupBy("_group", "_range")
            .agg(*exprs(*summary_exprs))
            .selectExpr("_group", "_range", *carry_exprs)
        )


def _build_window_expr(
    agg: WindowAggregate, value: str, partition_by: str, order: Sequence[str]
) -> str:
    direction = "ASC" if agg.looks_back else "DESC"
    order_by = ", ".join(f"{quoted(name)} {direction}" for name in order)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{agg.window.format(value)} OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


def compute_exact_quantiles(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    ranges: int | None = None,
) -> DataFrame:
    """Compute exact quantiles per group with linear interpolation, given the `count` of each value.

    Unlike Spark's `percentile`, this does not hold all distinct values of a group in one task's memory.
    """
    frequencies_df = counts_df.filter(f"{quoted(value)} IS NOT NULL").selectExpr(
        f"struct({column_list(group_by)}) AS owner",
        f"{quoted(value)} AS value",
        "count AS copies",
    )
    histogram = RangePartitionedWindow(frequencies_df, ["owner"], ["value"], ranges)
    last_positions_df = histogram.rows.groupBy("owner").agg(
        expr("sum(copies) - 1 AS last_position")
    )

    def build_quantile_expr(quantile: float) -> str:
        position = f"{float(quantile)}D * last_position"
        lower = f"max(value) FILTER (WHERE first_position <= floor({position}))"
        upper = f"max(value) FILTER (WHERE first_position <= ceil({position}))"
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return (
        lookup_join(
            histogram.scan(first_position=sum_preceding("copies")),
            last_positions_df,
            "owner",
        )
        .groupBy("owner", "last_position")
        .agg(
            *[
                expr(f"{build_quantile_expr(quantile)} AS {quoted(name)}")
                for name, quantile in quantiles.items()
            ]
        )
        .select("owner.*", *quantiles)
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_column: str,
    valid_from: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add a `version` struct holding the `versions_df` row in effect for each row's key as of `time_column`.

    It is null before the key's first version and where `time_column` is null. `versions_df` must be unique on `key`
    and `valid_from`. Both inputs are sorted into one timeline, so each row matches at most one version.
    """
    probes_df = df.selectExpr(
        quoted(key),
        f"{quoted(time_column)} AS _time",
        "true AS _is_row",
        "struct(*) AS _row",
    )
    events_df = versions_df.filter(
        f"{quoted(key)} IS NOT NULL AND {quoted(valid_from)} IS NOT NULL"
    ).selectExpr(
        quoted(key),
        f"{quoted(valid_from)} AS _time",
        "false AS _is_row",
        "struct(*) AS _version",
    )
    timeline_df = probes_df.unionByName(events_df, allowMissingColumns=True)
    return (
        RangePartitionedWindow(timeline_df, [key], ["_time", "_is_row"], ranges)
        .scan(version=previous_non_null("_version"))
        .filter("_is_row")
        .select("_row.*", "version")
    )
