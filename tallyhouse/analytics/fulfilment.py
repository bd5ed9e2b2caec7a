"""Order fulfilment metrics: delivery times, seller performance and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.text import exprs
from tallyhouse.functions.times import month_label, parse_time, seconds_between
from tallyhouse.marts.orders import filter_by_status, with_timestamps
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    RangePartitionedWindow,
    compute_exact_quantiles,
    sum_preceding,
    next_non_null,
)
from tallyhouse.workspace import materialize


def summarize_delivery_times(orders: DataFrame) -> DataFrame:
    """Summarize lead time in days and the late delivery rate of delivered orders by purchase month."""
    deliveries = materialize(
        with_timestamps(filter_by_status(orders))
        .select(
            month_label("bought").alias("monthly"),
            *exprs(
                f"{seconds_between('bought', 'arrived')} AS seconds",
                "date(arrived) > date(promised) AS late",
            ),
        )
        .groupBy("monthly", "seconds")
        .agg(
            *exprs(
                "count_if(seconds >= 0) AS count",
                "count_if(late) AS late",
                "count(late) AS promised",
            )
        )
        .filter("count > 0")
    )
    quantiles = compute_exact_quantiles(
        deliveries, ["monthly"], "seconds", {"median": 0.5, "p90": 0.9}
    )
    totals = deliveries.groupBy("monthly").agg(
        *exprs(
            "sum(count) AS order_count",
            "sum(double(seconds) * count) / sum(count) AS mean",
            "sum(late) AS late_count",
            "try_divide(sum(late), sum(promised)) AS late_share",
        )
    )
    day_exprs = [f"{name} / 86400 AS {name}_days" for name in ("mean", "median", "p90")]
    return totals.join(quantiles, "monthly").selectExpr(
        "monthly", "order_count", *day_exprs, "late_count", "late_share"
    )


def compute_seller_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute volume, delivered revenue, cancellations and the share of units shipped late for each seller."""
    return (
        lookup_join(
            items.withColumn("deadline", parse_time("shipping_limit_date")),
            with_timestamps(orders),
            "order_id",
        )
        .selectExpr(
            "*",
            "if(order_status = 'delivered', price, NULL) AS earned",
            "handed_over > deadline AS late",
        )
        .groupBy("seller_id")
        .agg(
            *exprs(
                "count(*) AS unit_count",
                "count(DISTINCT order_id) AS order_count",
                "count(DISTINCT product_id) AS product_count",
                "count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS canceled_orders",
            ),
            sum_money("earned").alias("delivered_revenue"),
            *exprs("count(late) AS timed_units", "avg(int(late)) AS late_share"),
        )
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count new, open (undelivered) and overdue orders for each day in the purchase date range.

    To avoid exploding an order into one row per open day, emit a +1 delta on the day a state begins and a -1
    delta on the day it ends. Running totals of the daily deltas give the counts.
    """
    deltas_expr = """array(
        struct(bought AS day, 1 AS new, 1 AS open, 0 AS overdue),
        struct(if(arrived IS NULL, NULL, greatest(arrived, bought)) AS day, 0 AS new, -1 AS open, 0 AS overdue),
        struct(due AS day, 0 AS new, 0 AS open, 1 AS overdue),
        struct(if(arrived IS NULL OR due IS NULL, NULL, greatest(arrived, due)) AS day,
               0 AS new, 0 AS open, -1 AS overdue))"""
    daily_deltas = (
        with_timestamps(orders)
        .filter(
            "bought IS NOT NULL AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE"
        )
        .selectExpr(
            "date(bought) AS bought",
            "date(arrived) AS arrived",
            "if(promised IS NULL, NULL, greatest(date(promised) + 1, date(bought))) AS due",
        )
        .selectExpr(f"inline({deltas_expr})")
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*exprs("sum(new) AS new", "sum(open) AS open", "sum(overdue) AS overdue"))
    )
    running_totals = RangePartitionedWindow(daily_deltas, [], ["day"]).scan(
        open_before=sum_preceding("open"),
        overdue_before=sum_preceding("overdue"),
        next_day=next_non_null("day"),
        next_purchase_day=next_non_null("if(new > 0, day, NULL)"),
    )
    return (
        running_totals.filter("new > 0 OR next_purchase_day IS NOT NULL")
        .selectExpr(
            "*",
            "explode(sequence(0, if(next_purchase_day IS NULL, 1, datediff(next_day, day)) - 1)) AS idle",
        )
        .selectExpr(
            "day + idle AS daily",
            "if(idle = 0, new, 0) AS new_orders",
            "open_before + open AS open_orders",
            "overdue_before + overdue AS overdue_orders",
        )
    )
