"""Approximate aggregations using bounded-size sketches that are built per task and merged losslessly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.text import exprs
from tallyhouse.marts.orders import delivered, payment_totals
from tallyhouse.marts.sales import dim_products, with_category
from tallyhouse.marts.trends import SUBTOTAL_LEVELS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import expand_grouping_sets
from tallyhouse.sources.shop import Shop

# Partial sketches are merged in this many buckets so that no single task receives a sketch from every other task.
_MERGE_BUCKETS = 256


def customer_sketches(shop: Shop, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each month and category.

    A sketch has `2 ** precision` registers. At precision 14, it uses 16 KB and has a standard error below 1%.
    """
    orders = delivered(shop.orders).dropna(subset=["customer_id", "monthly"])
    return (
        with_category(lookup_join(shop.items, orders, "order_id"), dim_products(shop))
        .filter("category IS NOT NULL")
        .groupBy("monthly", "category")
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            *exprs(
                "count(*) AS unit_count",
                f"hll_sketch_agg(xxhash64(customer_id), {precision}) AS buyers",
            )
        )
    )


def estimate_customer_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at each subtotal level using only the output of `customer_sketches`."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(buyers)) AS approx_customers"
    return (
        expand_grouping_sets(sketches, SUBTOTAL_LEVELS)
        .groupBy("level", "monthly", "category")
        .agg(*exprs("sum(unit_count) AS unit_count", estimate_expr))
    )


def estimate_order_value_quantiles(
    orders: DataFrame, payments: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of delivered order value, with ranks accurate to within `rank_error`."""
    quantiles_expr = f"percentile_approx(double(paid), array(0.5, 0.9, 0.99), {math.ceil(1 / rank_error)})"
    return (
        delivered(orders)
        .join(payment_totals(payments).filter("paid IS NOT NULL"), "order_id")
        .groupBy("monthly")
        .agg(*exprs("count(*) AS order_count", f"{quantiles_expr} AS values"))
        .selectExpr(
            "monthly",
            "order_count",
            "values[0] AS p50",
            "values[1] AS p90",
            "values[2] AS p99",
        )
    )


def find_frequent_products(
    items: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products that account for at least `min_share` of item rows, using frequent-items sketches.

    Estimates are off by at most `max_error` times the total row count, regardless of row order. There are
    therefore no false negatives, and no product with a share below `min_share - 2 * max_error` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    # In each bucket, half of the error budget goes to the sketch and half to top-k truncation.
    top_k_expr = f"approx_top_k(product_id, {math.ceil(2 / max_error)}, {math.ceil(6 / max_error)}) AS top"
    return (
        items.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(expr(top_k_expr))
        .selectExpr("inline(top) AS (product_id, units)")
        .groupBy("product_id")
        .agg(expr("sum(units) AS approx_units"))
        .withColumn("total_units", items.selectExpr("count(*)").scalar())
        .filter(f"approx_units >= total_units * {min_share - max_error}D")
    )
