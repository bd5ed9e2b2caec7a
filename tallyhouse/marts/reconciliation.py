"""Mart reconciliation reports: excluded orders, variant differences and restatements from catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.text import exprs
from tallyhouse.marts.orders import with_purchase_dates, delivered, payment_totals
from tallyhouse.marts.sales import (
    ENGLISH_NAME,
    sum_measures,
    bills,
    dim_products,
    convert_units_to_sales,
    count_units_per_bill,
    with_category,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import get_latest_records, drop_null_keys
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.tables import PRODUCTS, TRANSLATION


def summarize_exclusions(shop: Shop) -> DataFrame:
    """Count orders and sum their payments by month and outcome.

    The outcome is the first exclusion reason that applies, or else whether the order is fully or partly included.
    """
    translated_products = dim_products(shop).selectExpr(
        "product_id", "true AS translated"
    )
    translation_coverage = (
        lookup_join(shop.items, translated_products, "product_id", "left")
        .groupBy("order_id")
        .agg(*exprs("count(*) AS item_count", "count(translated) AS translated_count"))
    )
    outcome_expr = """CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                      WHEN item_count IS NULL THEN 'no_items'
                      WHEN payment_count IS NULL THEN 'no_payments'
                      WHEN translated_count = 0 THEN 'no_category'
                      WHEN translated_count < item_count THEN 'partly_included'
                      ELSE 'included' END"""
    return (
        with_purchase_dates(shop.orders)
        .join(translation_coverage, "order_id", "left")
        .join(payment_totals(shop.payments), "order_id", "left")
        .groupBy("monthly", expr(f"{outcome_expr} AS outcome"))
        .agg(expr("count(*) AS order_count"), sum_money("paid").alias("amount_paid"))
    )


def compare_mart_variants(shop: Shop) -> DataFrame:
    """Return the months and categories where the inner and left marts differ, computing both in one pass."""
    orders = (
        delivered(shop.orders)
        .join(payment_totals(shop.payments), "order_id", "left")
        .selectExpr(
            "order_id", "monthly", "paid", "payment_count IS NOT NULL AS has_payment"
        )
    )
    product_totals = sum_measures(
        convert_units_to_sales(count_units_per_bill(shop.items), orders),
        "monthly",
        "product_id",
        "has_payment",
    )
    keys_not_null = "monthly IS NOT NULL AND category IS NOT NULL"
    difference_expr = """CASE WHEN left_bills IS NULL THEN 'only_inner'
                         WHEN inner_bills IS NULL THEN 'only_left' ELSE 'values' END"""
    return (
        with_category(product_totals, dim_products(shop))
        .groupBy("monthly", "category")
        .agg(
            *exprs(
                "sum(sales) FILTER (WHERE has_payment) AS inner_sales",
                "sum(bills) FILTER (WHERE has_payment) AS inner_bills",
                f"if({keys_not_null}, coalesce(sum(sales), 0), NULL) AS left_sales",
                f"if({keys_not_null}, sum(bills), NULL) AS left_bills",
            )
        )
        .filter(
            "inner_sales IS DISTINCT FROM left_sales OR inner_bills IS DISTINCT FROM left_bills"
        )
        .selectExpr(
            "monthly",
            "category",
            f"{difference_expr} AS difference",
            "double(inner_sales) AS inner_sales",
            "inner_bills",
            "double(left_sales) AS left_sales",
            "left_bills",
        )
    )


def compute_recategorised_sales(shop: Shop, product_changes: DataFrame) -> DataFrame:
    """Return the sales and bills that move between categories when the catalogue changes are applied."""
    latest_changes = get_latest_records(
        drop_null_keys(product_changes, PRODUCTS.key), PRODUCTS.key
    )
    updated_products = dim_products(
        Shop(FrameSource({PRODUCTS: latest_changes, TRANSLATION: shop.translation})),
        "left",
    )
    category_changes = (
        updated_products.withColumnRenamed(ENGLISH_NAME, "new_category")
        .join(
            dim_products(shop).withColumnRenamed(ENGLISH_NAME, "old_category"),
            "product_id",
            "left",
        )
        .filter("old_category IS DISTINCT FROM new_category")
    )
    return (
        lookup_join(
            sum_measures(bills(shop), "monthly", "product_id"),
            category_changes,
            "product_id",
        )
        .groupBy("monthly", "old_category", "new_category")
        .agg(
            *exprs(
                "double(coalesce(sum(sales), 0)) AS moved_sales",
                "sum(bills) AS moved_bills",
            )
        )
    )


def find_missing_translations(shop: Shop) -> DataFrame:
    """Return categories with no English name, counting the products and units this excludes from reports."""
    reason_expr = """CASE WHEN product_category_name IS NULL THEN 'no_category'
                     WHEN listed THEN 'null_english' ELSE 'no_translation' END"""
    product_totals = shop.items.groupBy("product_id").agg(
        *exprs("count(*) AS units", "sum(price) AS price")
    )
    return (
        shop.products.join(
            shop.translation.selectExpr("*", "true AS listed"),
            "product_category_name",
            "left",
        )
        .filter(f"{ENGLISH_NAME} IS NULL")
        .join(product_totals, "product_id", "left")
        .groupBy("product_category_name", expr(f"{reason_expr} AS reason"))
        .agg(
            *exprs(
                "count(*) AS product_count", "coalesce(sum(units), 0) AS unit_count"
            ),
            sum_money("price").alias("item_value"),
        )
    )
