"""Data quality report queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import checks, profile
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import BASE_TABLES, FEEDS, ORDER_CHANGES, ORDERS


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in every column of the base tables."""
    return profile.profile_columns(Shop.at(spark, data_dir), BASE_TABLES)


def parse_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which timestamp columns of the base tables would pass strict parsing."""
    return profile.profile_timestamps(Shop.at(spark, data_dir), BASE_TABLES)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations that would cause the warehouse to reject a batch."""
    return checks.find_batch_key_violations(Shop.at(spark, data_dir), FEEDS.values())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that reference a missing order or product."""
    return checks.find_orphaned_items(Shop.at(spark, data_dir))


def check_string_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming string values that exceed their declared column width."""
    return checks.check_text_widths(Shop.at(spark, data_dir), FEEDS.values())


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with malformed, missing or out-of-sequence timestamps."""
    return checks.find_timeline_violations(Shop.at(spark, data_dir).orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match the amount due for their items."""
    shop = Shop.at(spark, data_dir)
    return checks.find_payment_mismatches(shop.items, shop.payments)


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing or stale in the batch-loaded warehouse."""
    shop = Shop.at(spark, data_dir)
    return checks.detect_batch_load_drift(shop.orders, shop.read(ORDER_CHANGES), ORDERS)
