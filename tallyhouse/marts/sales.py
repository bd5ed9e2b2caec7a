"""Monthly sales by product category.

The mart is defined on the sales fact, whose grain is one row per item *and* payment of an order. This has
two consequences, both intentionally preserved:

* A payment is counted once per item in its order, so sales overstate revenue. `revenue.py` measures the
  overstatement and provides revenue without the double counting.
* A bill is one product in one order, so an order with two products in a category counts as two bills.

The mart never materializes the fact. A bill's fact rows sum to its units times the order's payment total, so
items and payments are pre-aggregated separately and the cost stays linear in the input size.

There are two variants. In `"inner"`, orders must have a payment, and null months and categories are kept as
groups. In `"left"`, unpaid orders count as bills, null sales become 0, and null groups are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.bands import BILL_BANDS, Bands
from tallyhouse.functions.money import as_double, safe_divide
from tallyhouse.functions.text import exprs
from tallyhouse.marts.orders import PURCHASE_TIME, delivered, payment_totals
from tallyhouse.operators.joins import (
    fan_out_join,
    build_fan_out_sql,
    lookup_join,
    build_bucketed_grids_sql,
)
from tallyhouse.operators.reshape import pivot_totals
from tallyhouse.sources.shop import Shop

Variant = Literal["inner", "left"]

ENGLISH_NAME = "product_category_name_english"
MEASURES = ("sales", "bills")
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASE_TIME,
    "product_id",
    "payment_value",
    "order_status",
)
_FACT_ITEMS = ("order_id", "order_item_id", "product_id", "seller_id")
_FACT_PAYMENTS = ("order_id", "payment_sequential", "payment_value")


def months_between(first: str, last: str) -> list[str]:
    """Return the `yyyy-MM` months from `first` to `last`, inclusive."""
    years = range(int(first[:4]), int(last[:4]) + 1)
    months = (f"{year:04d}-{month:02d}" for year in years for month in range(1, 13))
    return [month for month in months if first <= month <= last]


# Months included in the pivot report.
REPORT_MONTHS = tuple(months_between("2016-10", "2018-08"))


def dim_products(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Build the product dimension with English category names. `"left"` keeps untranslated products."""
    joined = shop.products.join(shop.translation, "product_category_name", variant)
    return joined.select("product_id", ENGLISH_NAME)


def with_category(
    df: DataFrame, product_dim: DataFrame, variant: Variant = "inner"
) -> DataFrame:
    """Join the product dimension to add the English category name as `category`."""
    return lookup_join(
        df,
        product_dim.withColumnRenamed(ENGLISH_NAME, "category"),
        "product_id",
        variant,
    )


def fact_sales(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Build the sales fact, one row per order item and payment. `"left"` keeps orders that lack either."""
    items = shop.items.select(*_FACT_ITEMS)
    payments = shop.payments.select(*_FACT_PAYMENTS)
    return fan_out_join(shop.orders, items, payments, "order_id", variant).select(
        *FACT_COLUMNS
    )


def build_fact_view_sql(
    spark: SparkSession, orders_table: str, items_table: str, payments_table: str
) -> str:
    """Build the SQL for a view of the inner fact. The view detects and salts skewed orders on every read.

    A view cannot materialize its salt grids to give Spark size statistics, so they are bucketed to a size
    that can always be broadcast.
    """
    child_tables = {items_table: _FACT_ITEMS, payments_table: _FACT_PAYMENTS}
    return f"""WITH grids AS ({build_bucketed_grids_sql(items_table, payments_table, "order_id")})
               SELECT {", ".join(FACT_COLUMNS)}
               FROM ({build_fan_out_sql(spark, orders_table, child_tables, "grids", "order_id", "inner", pooled=True)})"""


def billed_orders(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Return the orders eligible for the mart, with their purchase day, month and payment total (`paid`)."""
    orders = delivered(shop.orders).join(
        payment_totals(shop.payments), "order_id", variant
    )
    return orders.select("order_id", "daily", "monthly", "paid")


def count_units_per_bill(items: DataFrame) -> DataFrame:
    """Count `units` per order and product, with `bills` set to 1 on each row."""
    return items.groupBy("order_id", "product_id").agg(
        *exprs("count(*) AS units", "1L AS bills")
    )


def convert_units_to_sales(unit_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Join unit counts to the output of `billed_orders` and compute `sales` as `units * paid`."""
    return (
        lookup_join(unit_counts, orders, "order_id")
        .withColumn("sales", expr("units * paid"))
        .drop("units", "paid")
    )


def bills(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Return one row per delivered order and product, with `daily`, `monthly`, exact `sales` and `bills`."""
    return convert_units_to_sales(
        count_units_per_bill(shop.items), billed_orders(shop, variant)
    )


def aggregate_bills_from_fact(fact: DataFrame) -> DataFrame:
    """Aggregate a materialized sales fact into the same rows that `bills` returns."""
    measures = exprs("sum(payment_value) AS sales", "1L AS bills")
    return (
        delivered(fact)
        .groupBy("order_id", "product_id", "daily", "monthly")
        .agg(*measures)
    )


def sum_measures(
    df: DataFrame, *group_columns: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures per group. Sales stay null if all values in the group are null."""
    return df.groupBy(*group_columns).agg(
        *exprs(*[f"sum({name}) AS {name}" for name in measures])
    )


def aggregate_category_totals(
    bills_df: DataFrame,
    product_dim: DataFrame,
    period: str = "monthly",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate exact `sales` and `bills` by period and category.

    Bills are pre-aggregated to one row per product and period so that best sellers do not skew the join.
    """
    product_totals = sum_measures(bills_df, period, "product_id", measures=measures)
    return sum_measures(
        with_category(product_totals, product_dim),
        period,
        "category",
        measures=measures,
    )


def aggregate_shop_totals(shop: Shop, period: str = "monthly") -> DataFrame:
    """Return the category totals for the inner mart. See `aggregate_category_totals`."""
    return aggregate_category_totals(bills(shop), dim_products(shop), period)


def clean_totals(totals: DataFrame, period: str = "monthly") -> DataFrame:
    """Drop rows with a null period or category and fill null sales with 0."""
    return totals.dropna(subset=[period, "category"]).withColumn(
        "sales", expr("coalesce(sales, 0)")
    )


def format_mart(totals: DataFrame, variant: Variant = "inner") -> DataFrame:
    """Project monthly totals to the mart's output schema, adding the value per bill."""
    if variant == "left":
        return format_mart(clean_totals(totals)).withColumnRenamed(
            "category", ENGLISH_NAME
        )
    return totals.select(
        "monthly",
        "category",
        as_double("sales").alias("total_sales"),
        col("bills").alias("total_bills"),
        safe_divide("sales", "bills").alias("values_per_bills"),
    )


def build_monthly_mart(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Compute delivered sales, bills and value per bill for each month and category."""
    return format_mart(
        aggregate_category_totals(bills(shop, variant), dim_products(shop)), variant
    )


def aggregate_daily_product_sales(shop: Shop, variant: Variant = "inner") -> DataFrame:
    """Aggregate sales and bills by day and product, a finer grain than the mart, and add the category."""
    totals = sum_measures(bills(shop, variant), "daily", "monthly", "product_id")
    daily_totals = with_category(totals, dim_products(shop), variant)
    if variant == "left":
        return daily_totals.filter("daily IS NOT NULL").selectExpr(
            "daily",
            "product_id",
            "double(coalesce(sales, 0)) AS sales",
            "bills",
            f"category AS {ENGLISH_NAME}",
        )
    sales = as_double("sales").alias("sales")
    value_per_bill = safe_divide("sales", "bills").alias("values_per_bills")
    return daily_totals.select(
        "daily", "product_id", "monthly", "category", sales, "bills", value_per_bill
    )


def build_banded_view_sql(mart_table: str, bands: Bands = BILL_BANDS) -> str:
    """Build the SQL for a view that assigns each row of a mart table a `class` based on its bill count."""
    return f"SELECT *, {bands.as_sql('total_bills')} AS class FROM {mart_table}"


def pivot_bills_by_month(
    mart: DataFrame, months: Sequence[str] = REPORT_MONTHS
) -> DataFrame:
    """Pivot the mart's bill counts to one row per category and one column per month."""
    return pivot_totals(mart, ["category"], "monthly", months, "total_bills")
