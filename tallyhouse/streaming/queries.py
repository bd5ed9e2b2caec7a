"""Query wrappers for the streaming jobs. Each streams all available data from a directory into a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import ParquetSource, Shop
from tallyhouse.streaming.ingest import BronzeOrderVersions
from tallyhouse.streaming.mart import LiveMart
from tallyhouse.streaming.orders import (
    OrderUpsertJob,
    StalledOrdersJob,
    StatusCountsJob,
)
from tallyhouse.streaming.payments import OrderPaymentJoinJob, PaymentWindowsJob
from tallyhouse.tables import ITEMS, ORDER_CHANGES, ORDERS, PAYMENT_CHANGES


def stream_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table of deduplicated order versions, partitioned by purchase date."""
    return BronzeOrderVersions(Lake.scratch(spark)).drain(
        ParquetSource(spark, data_dir).stream(ORDER_CHANGES)
    )


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each warehouse order, regardless of arrival order."""
    source = ParquetSource(spark, data_dir)
    return OrderUpsertJob(Lake.scratch(spark), source.read(ORDERS)).drain(
        source.stream(ORDER_CHANGES)
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase month and current status."""
    source = ParquetSource(spark, data_dir)
    return StatusCountsJob(Lake.scratch(spark), source.read(ORDERS)).drain(
        source.stream(ORDER_CHANGES)
    )


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders that have not changed for more than two weeks."""
    return StalledOrdersJob(Lake.scratch(spark)).drain(
        ParquetSource(spark, data_dir).stream(ORDER_CHANGES)
    )


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of payment versions by hourly window and payment type."""
    return PaymentWindowsJob(Lake.scratch(spark)).drain(
        ParquetSource(spark, data_dir).stream(PAYMENT_CHANGES)
    )


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new order to the payments made within three days of its purchase."""
    source = ParquetSource(spark, data_dir)
    job = OrderPaymentJoinJob(Lake.scratch(spark), source.read(ORDERS))
    return job.drain(source.stream(ORDER_CHANGES), source.stream(PAYMENT_CHANGES))


def stream_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly category mart from a stream of order items."""
    source = ParquetSource(spark, data_dir)
    return LiveMart(Lake.scratch(spark), Shop(source)).drain(source.stream(ITEMS))
