"""Analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import baskets, customers, estimates, fulfilment
from tallyhouse.operators.reshape import pivot_totals
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop

PAYMENT_TYPES = ("credit_card", "bank_slip", "voucher", "debit_card", "wallet")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments for delivered orders by month and payment type."""
    shop = Shop.at(spark, data_dir)
    return customers.summarize_payment_types(shop.orders, shop.payments)


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly payment totals for delivered orders into one column per known payment type."""
    return pivot_totals(
        payment_mix(spark, data_dir),
        ["monthly"],
        "payment_type",
        PAYMENT_TYPES,
        "amount",
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and spend by month of first purchase."""
    shop = Shop.at(spark, data_dir)
    return customers.build_cohorts(shop.orders, shop.payments)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late deliveries and the mean, median and p90 days to delivery by month."""
    return fulfilment.summarize_delivery_times(Shop.at(spark, data_dir).orders)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue and reliability metrics for each seller."""
    shop = Shop.at(spark, data_dir)
    return fulfilment.compute_seller_metrics(shop.orders, shop.items)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, open and overdue orders for each day."""
    return fulfilment.compute_daily_backlog(Shop.at(spark, data_dir).orders)


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.compute_pair_lift(Shop.at(spark, data_dir).items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linking pairs that co-occur in at least two orders."""
    return baskets.assign_product_families(Shop.at(spark, data_dir).items)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each product in the co-purchase graph."""
    return baskets.compute_product_pagerank(Shop.at(spark, data_dir).items)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets that appear in at least five orders and have at least 0.1% support."""
    return baskets.mine_category_itemsets(Shop.at(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and category, then estimate distinct customers at each subtotal level."""
    sketches = Lake.at(spark, lake_root).dataset("gold", "customer_sketches")
    sketches.replace(estimates.customer_sketches(Shop.at(spark, data_dir)))
    return estimates.estimate_customer_subtotals(sketches.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value by month."""
    shop = Shop.at(spark, data_dir)
    return estimates.estimate_order_value_quantiles(shop.orders, shop.payments)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of item rows."""
    return estimates.find_frequent_products(Shop.at(spark, data_dir).items)
