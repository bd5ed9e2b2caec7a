"""Revenue metrics that count each payment once, unlike the mart's sales, which count it once per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallyhouse.functions.money import sum_money, safe_divide
from tallyhouse.functions.text import exprs
from tallyhouse.marts.orders import (
    delivered,
    item_totals,
    payment_totals,
    filter_by_status,
)
from tallyhouse.marts.sales import billed_orders, dim_products, with_category
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import RangePartitionedWindow, sum_preceding
from tallyhouse.sources.shop import Shop


def overstatement(shop: Shop) -> DataFrame:
    """Compare monthly fact sales, inflated by join fan-out, with the actual payments for delivered orders."""
    return (
        delivered(shop.orders)
        .join(item_totals(shop.items), "order_id")
        .join(payment_totals(shop.payments), "order_id")
        .withColumn("repeated", expr("item_count * paid"))
        .groupBy("monthly")
        .agg(
            *exprs(
                "count(*) AS order_count",
                "sum(item_count * payment_count) AS fact_rows",
            ),
            sum_money("repeated").alias("fact_sales"),
            sum_money("paid").alias("true_sales"),
        )
        .withColumn("overstatement", safe_divide("fact_sales", "true_sales"))
    )


def allocated_sales(shop: Shop) -> DataFrame:
    """Return monthly revenue by category, allocating order payments to items pro rata by price plus freight.

    Items of unknown or untranslated products get a null category, so monthly totals reconcile with
    payments. If no item in an order has a positive value, its payments are split equally across its items.
    """
    weight_expr = "greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0)"
    # Pre-aggregate so each window partition below has at most one row per category, even for a very large order.
    category_weights = (
        with_category(shop.items, dim_products(shop), "left")
        .groupBy("order_id", "category")
        .agg(*exprs(f"sum({weight_expr}) AS weight", "count(*) AS units"))
    )
    return (
        category_weights.join(billed_orders(shop), "order_id")
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY order_id) AS order_weight",
            "sum(units) OVER (PARTITION BY order_id) AS order_units",
        )
        .withColumn(
            "share",
            coalesce(
                safe_divide("weight", "order_weight"),
                safe_divide("units", "order_units"),
            ),
        )
        .withColumn(
            "amount", expr("cast(share * coalesce(paid, 0) AS decimal(38, 15))")
        )
        .groupBy("monthly", "category")
        .agg(
            *exprs("double(sum(amount)) AS allocated_sales", "sum(units) AS unit_count")
        )
    )


def abc_classes(shop: Shop, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products with positive delivered revenue and assign each an ABC class.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        lookup_join(shop.items, filter_by_status(shop.orders), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(sum_money("price").alias("revenue"))
        .filter("revenue > 0")
        .selectExpr("*", "-revenue AS falling_revenue")
    )
    revenue_window = RangePartitionedWindow(
        product_revenue, [], ["falling_revenue", "product_id"]
    )
    return (
        revenue_window.scan(
            products_ahead=sum_preceding("1"), revenue_ahead=sum_preceding("revenue")
        )
        .withColumn("total", revenue_window.rows.agg(F.sum("revenue")).scalar())
        .selectExpr(
            "product_id",
            "revenue",
            "products_ahead + 1 AS revenue_rank",
            "double(revenue_ahead + revenue) / double(total) AS cumulative_share",
            f"""CASE WHEN revenue_ahead * 100 < total * {a_percent} THEN 'A'
                     WHEN revenue_ahead * 100 < total * {b_percent} THEN 'B' ELSE 'C' END AS class""",
        )
    )
