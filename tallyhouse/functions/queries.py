"""Row-level queries on the shop tables, one for each expression and projection used by the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import money, times
from tallyhouse.functions.bands import BILL_BANDS
from tallyhouse.marts.orders import PURCHASE_TIME, with_purchase_dates, filter_by_status
from tallyhouse.operators.conform import parse_timestamps, to_warehouse_schema
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import ITEM_CHANGES, ITEMS, ORDERS, PAYMENTS


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's customer, ID, purchase time and status. Other columns are pruned from the scan."""
    orders = Shop.at(spark, data_dir).orders
    return orders.selectExpr(
        "customer_id",
        "order_id",
        f"{PURCHASE_TIME} AS purchased",
        "order_status AS status",
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform item changes to the column names, order and types of the warehouse item table."""
    return to_warehouse_schema(Shop.at(spark, data_dir).read(ITEM_CHANGES), ITEMS)


def append_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `line_total` (price plus freight) to each item."""
    return Shop.at(spark, data_dir).items.selectExpr(
        "*", "price + freight_value AS line_total"
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders."""
    return filter_by_status(Shop.at(spark, data_dir).orders)


def filter_day(
    spark: SparkSession, data_dir: str, day: date = date(2017, 11, 24)
) -> DataFrame:
    """Return the orders purchased on `day`."""
    return Shop.at(spark, data_dir).orders.filter(
        times.within_days(PURCHASE_TIME, day, day)
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamp columns of the orders table. Invalid values become null."""
    return parse_timestamps(Shop.at(spark, data_dir).orders, ORDERS.time_columns)


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date of each order."""
    return with_purchase_dates(Shop.at(spark, data_dir).orders).select(
        "order_id", "daily"
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase month of each order."""
    return with_purchase_dates(Shop.at(spark, data_dir).orders).select(
        "order_id", "monthly"
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each payment value to double."""
    return Shop.at(spark, data_dir).payments.select(
        *PAYMENTS.key, money.as_double("payment_value").alias("amount")
    )


def row_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's value per installment, or null if it has no installments."""
    installment = money.safe_divide("payment_value", "payment_installments").alias(
        "installment"
    )
    return Shop.at(spark, data_dir).payments.select(*PAYMENTS.key, installment)


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's value per installment, rounded to cents."""
    return row_ratio(spark, data_dir).withColumn(
        "installment", money.round_to_cents("installment")
    )


def classify_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket payments into classes A to D by value, using the bill thresholds."""
    payments = Shop.at(spark, data_dir).payments
    return payments.select(
        *PAYMENTS.key,
        "payment_value",
        BILL_BANDS.classify("payment_value").alias("class"),
    )
