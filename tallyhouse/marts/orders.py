"""Order transformations shared by most reports: status filters, date columns, and payment and item totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import exprs
from tallyhouse.functions.times import day_of, month_label, parse_time

DELIVERED = "delivered"
PURCHASE_TIME = "order_purchase_timestamp"

# Maps each timestamp column added by `with_timestamps` to its source string column.
ORDER_TIMES = {
    "bought": PURCHASE_TIME,
    "approved": "order_approved_at",
    "handed_over": "order_delivered_carrier_date",
    "arrived": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
}


def filter_by_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return the orders that match `status` exactly, including case and whitespace."""
    return orders.filter(col("order_status") == status)


def with_timestamps(orders: DataFrame) -> DataFrame:
    """Add the `ORDER_TIMES` timestamp columns. Spark only parses those used downstream."""
    return orders.withColumns(
        {name: parse_time(source_column) for name, source_column in ORDER_TIMES.items()}
    )


def with_purchase_dates(orders: DataFrame) -> DataFrame:
    """Add the purchase date `daily` and month `monthly`, both null if the purchase time is missing or unparseable."""
    return orders.withColumn("daily", day_of(PURCHASE_TIME)).withColumn(
        "monthly", month_label("daily")
    )


def delivered(orders: DataFrame) -> DataFrame:
    """Return delivered orders with their purchase date and month."""
    return with_purchase_dates(filter_by_status(orders))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order into `payment_count` and `paid`, which is null if all payment values are null."""
    return payments.groupBy("order_id").agg(
        *exprs("count(*) AS payment_count", "sum(payment_value) AS paid")
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate items per order into `item_count` and `due` (price plus freight, treating nulls as 0)."""
    due_expr = "coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS due"
    return items.groupBy("order_id").agg(*exprs("count(*) AS item_count", due_expr))
