"""Category trends, rollups and product drill-downs for the sales mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.bands import BILL_BANDS, Bands
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.text import exprs
from tallyhouse.functions.times import month_number, month_start
from tallyhouse.marts.sales import (
    sum_measures,
    bills,
    dim_products,
    clean_totals,
    aggregate_shop_totals,
    with_category,
)
from tallyhouse.operators.reshape import expand_grouping_sets, fill_date_gaps
from tallyhouse.sources.shop import Shop

SUBTOTAL_LEVELS = {
    "month_category": ("monthly", "category"),
    "month": ("monthly",),
    "category": ("category",),
    "all": (),
}


def compute_subtotals(shop: Shop) -> DataFrame:
    """Aggregate the mart at every subtotal level, with exact distinct order counts.

    Each order belongs to one month, so order counts are additive across months. To roll up across categories,
    each order is counted only in its first category, which avoids a distinct count per level.
    """
    order_totals = sum_measures(
        with_category(bills(shop), dim_products(shop)),
        "order_id",
        "monthly",
        "category",
    )
    category_totals = (
        order_totals.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY order_id ORDER BY category) AS position",
        )
        .groupBy("monthly", "category")
        .agg(
            *exprs(
                "sum(sales) AS sales",
                "sum(bills) AS bills",
                "count(*) AS orders",
                "count_if(position = 1) AS orders_once",
            )
        )
    )
    grand_total = category_totals.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS bills, 0L AS orders_once"
    )
    return (
        expand_grouping_sets(category_totals, SUBTOTAL_LEVELS)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "monthly", "category")
        .agg(
            *exprs(
                "double(sum(sales)) AS total_sales",
                "sum(bills) AS total_bills",
                "sum(if(level IN ('month', 'all'), orders_once, orders)) AS order_count",
            )
        )
    )


def compute_sales_growth(shop: Shop) -> DataFrame:
    """Compute month-over-month and year-over-year sales ratios for each category, by calendar month."""

    def build_lagged_sales_sql(months: int) -> str:
        window_frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"double(coalesce(sum(sales) OVER (PARTITION BY category ORDER BY month_no {window_frame}), 0))"

    return (
        clean_totals(aggregate_shop_totals(shop))
        .withColumn("month_no", month_number("monthly"))
        .selectExpr(
            "monthly",
            "category",
            "double(sales) AS total_sales",
            f"{build_lagged_sales_sql(1)} AS previous_month_sales",
            f"{build_lagged_sales_sql(12)} AS previous_year_sales",
        )
        .withColumn("month_ratio", safe_divide("total_sales", "previous_month_sales"))
        .withColumn("year_ratio", safe_divide("total_sales", "previous_year_sales"))
    )


def count_class_transitions(shop: Shop, bands: Bands = BILL_BANDS) -> DataFrame:
    """Count month-to-month category transitions between bill classes. Missing months count as 0 bills."""
    monthly_bills = clean_totals(aggregate_shop_totals(shop)).select(
        "category", month_start("monthly").alias("month"), "bills"
    )
    return (
        fill_date_gaps(monthly_bills, ["category"], "month", "month")
        .withColumn("from_class", bands.classify("bills"))
        .selectExpr(
            "*",
            "lead(from_class) OVER (PARTITION BY category ORDER BY month) AS to_class",
        )
        .filter("to_class IS NOT NULL")
        .groupBy("from_class", "to_class")
        .agg(
            *exprs(
                "count(*) AS transition_count",
                "count(DISTINCT category) AS category_count",
            )
        )
    )


def compute_rolling_sales(
    shop: Shop, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return a gap-filled daily series per category, with rolling sales totals for each window size in days."""
    daily_totals = fill_date_gaps(
        clean_totals(aggregate_shop_totals(shop, "daily"), "daily"),
        ["category"],
        "daily",
        "day",
    )
    rolling_exprs = [
        f"double(sum(sales) OVER (PARTITION BY category ORDER BY daily ROWS {days - 1} PRECEDING)) AS sales_{days}d"
        for days in window_sizes
    ]
    return daily_totals.selectExpr("*", *rolling_exprs).withColumn(
        "sales", expr("double(sales)")
    )


def get_top_products(shop: Shop, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by sales for each month and category.

    Spark applies the rank filter within each task before the shuffle, so no group needs a full sort.
    """
    totals = with_category(
        sum_measures(bills(shop), "monthly", "product_id"), dim_products(shop)
    )
    rank_expr = "row_number() OVER (PARTITION BY monthly, category ORDER BY sales DESC, product_id)"
    return (
        clean_totals(totals)
        .selectExpr("*", f"{rank_expr} AS product_rank")
        .filter(f"product_rank <= {top_n}")
        .selectExpr(
            "monthly",
            "category",
            "product_rank",
            "product_id",
            "double(sales) AS sales",
            "bills",
        )
    )
