"""Batch jobs exposed as queries: each reads a Parquet directory, writes to a scratch lake and returns the result."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.operators.conform import to_warehouse_schema
from tallyhouse.operators.versions import (
    apply_changes,
    get_latest_records,
    drop_null_keys,
)
from tallyhouse.plans import history, sample
from tallyhouse.plans.medallion import LayeredBuild
from tallyhouse.plans.models import RAW_VIEWS, AnalyticsSchema
from tallyhouse.plans.partitions import PARTITION_COLUMN, DailyOrders, date_range
from tallyhouse.plans.refresh import CDC_TABLES, IncrementalMart
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.lake import WAREHOUSE_SCHEMA, Lake
from tallyhouse.sources.shop import ParquetSource, Shop
from tallyhouse.tables import (
    FEEDS,
    ITEM_CHANGES,
    ITEMS,
    LOAD_RUNS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENT_CHANGES,
    PAYMENTS,
    PRODUCT_CHANGES,
    PRODUCTS,
    PROFILE_DOCUMENTS,
    TRANSLATION,
    TableSpec,
)

FIRST_PURCHASE_DAY = date(2016, 9, 1)
PEAK_DAY = date(2017, 11, 24)
SNAPSHOT_DAY = date(2018, 9, 2)
PEAK_DAYS = date_range(date(2017, 11, 22), date(2017, 11, 27))

_ORDERS_BY_PRIORITY = """
SELECT o_custkey AS customer_key, o_orderpriority AS priority, count(*) AS order_count,
       string(date(min(o_orderdate))) AS first_order, string(date(max(o_orderdate))) AS last_order
FROM orders WHERE o_custkey IS NOT NULL AND o_orderpriority IS NOT NULL AND o_orderdate {period}
GROUP BY o_custkey, o_orderpriority"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five source tables into bronze and report each table's path, row count and column count."""
    pipeline = _create_medallion_pipeline(spark, data_dir)
    pipeline.bronze()
    return pipeline.bronze_report()


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders table through bronze into the warehouse, unchanged."""
    pipeline = _create_medallion_pipeline(spark, data_dir)
    target = pipeline.lake.dataset("warehouse", ORDERS.name, WAREHOUSE_SCHEMA)
    pipeline.replicate(ORDERS, target)
    return target.read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze and silver layers and return the sales fact table."""
    pipeline = _create_medallion_pipeline(spark, data_dir)
    pipeline.bronze()
    pipeline.silver()
    return pipeline.lake.dataset("silver", "fact_sales").read()


def medallion_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and return the mart published to the warehouse."""
    return _create_medallion_pipeline(spark, data_dir).run().read()


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and return the number of rows written by each step."""
    pipeline = _create_medallion_pipeline(spark, data_dir)
    pipeline.run()
    return pipeline.log.read().select("layer", "table_name", "row_count")


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full analytics schema and return the row count of each view and table."""
    schema = _create_analytics_schema(spark, data_dir)
    return schema.report(schema.build())


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders from the catalog via the bronze pass-through view."""
    return _build_single_model(spark, data_dir, RAW_VIEWS[ORDERS])


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the product dimension view and its dependencies."""
    return _build_single_model(spark, data_dir, "dim_products")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the pivot report table and its dependencies."""
    return _build_single_model(spark, data_dir, "bills_pivot_by_month")


def daily_partition_load(
    spark: SparkSession, data_dir: str, day: date = PEAK_DAY
) -> DataFrame:
    """Load one purchase day twice to simulate a retry, then return the warehouse orders."""
    loader = DailyOrders(Lake.scratch(spark))
    orders_df = Shop.at(spark, data_dir).orders
    loader.load_day(orders_df, day)
    loader.load_day(orders_df, day)
    return loader.warehouse.read()


def partition_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_PURCHASE_DAY,
    end_date: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Backfill a range of purchase days and return the warehouse orders with their partition dates."""
    loader = DailyOrders(Lake.scratch(spark))
    loader.backfill(Shop.at(spark, data_dir).orders, start_date, end_date)
    return loader.warehouse.read().join(
        loader.bronze.read().select("order_id", PARTITION_COLUMN), "order_id", "left"
    )


def overlapping_day_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six days, three concurrently, into a warehouse seeded with all other orders, and return daily counts."""
    loader = DailyOrders(Lake.scratch(spark))
    shop = Shop.at(spark, data_dir)
    is_peak_day = (
        f"date({PURCHASE_TIME}) BETWEEN '{PEAK_DAYS[0]}' AND '{PEAK_DAYS[-1]}'"
    )
    loader.warehouse.replace(
        to_warehouse_schema(shop.orders, ORDERS).filter(f"({is_peak_day}) IS NOT TRUE")
    )
    loader.runs.replace(shop.read(LOAD_RUNS))
    loader.load_separately(shop, PEAK_DAYS)
    return loader.stored_by_day(SNAPSHOT_DAY)


def partition_catchup(
    spark: SparkSession, data_dir: str, end_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load and report the days that have no runs or whose latest run did not succeed."""
    loader = DailyOrders(Lake.scratch(spark))
    shop = Shop.at(spark, data_dir)
    loader.runs.replace(shop.read(LOAD_RUNS))
    return loader.catch_up(shop.orders, end_date)


def partition_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days, then reload and report the partitions affected by order changes."""
    loader = DailyOrders(Lake.scratch(spark))
    shop = Shop.at(spark, data_dir)
    loader.load_all(shop.orders)
    return loader.rerun_changed(shop.orders, shop.read(ORDER_CHANGES))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the snapshot, then refresh it incrementally with all changes."""
    shop = Shop.at(spark, data_dir)
    mart = IncrementalMart(Lake.scratch(spark), shop)
    mart.build()
    mart.refresh({spec: shop.read(FEEDS[spec]) for spec in CDC_TABLES})
    return mart.read()


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each changed payment and return the payments table."""
    shop = Shop.at(spark, data_dir)
    table = Lake.scratch(spark).warehouse(PAYMENTS)
    table.replace(shop.payments)
    table.upsert(
        get_latest_records(
            drop_null_keys(shop.read(PAYMENT_CHANGES), PAYMENTS.key), PAYMENTS.key
        )
    )
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all order changes without key matching or deduplication, and return the orders table."""
    shop = Shop.at(spark, data_dir)
    table = Lake.scratch(spark).dataset("warehouse", ORDERS.name, WAREHOUSE_SCHEMA)
    table.replace(shop.orders)
    table.append(shop.read(ORDER_CHANGES))
    return table.read()


def order_status_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 status history of each order."""
    shop = Shop.at(spark, data_dir)
    table = Lake.at(spark, lake_root).dataset("silver", "order_status_history")
    table.replace(history.build_status_history(shop.orders, shop.read(ORDER_CHANGES)))
    return table.read()


def category_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current item with its product's category as of the sale and its current category."""
    shop = Shop.at(spark, data_dir)
    items_df = apply_changes(shop.items, shop.read(ITEM_CHANGES), ITEMS.key)
    return history.get_categories_at_sale(
        items_df, shop.products, shop.read(PRODUCT_CHANGES)
    )


def order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the shop data and return its orders with item and payment counts."""
    return sample.compute_order_sizes(
        sample.write_sample(Shop.at(spark, data_dir), Lake.scratch(spark))
    )


def _create_medallion_pipeline(spark: SparkSession, data_dir: str) -> LayeredBuild:
    return LayeredBuild(ParquetSource(spark, data_dir), Lake.scratch(spark))


def _create_analytics_schema(spark: SparkSession, data_dir: str) -> AnalyticsSchema:
    parquet_source = ParquetSource(spark, data_dir)
    source_schema = CatalogSchema.scratch(spark, "shop")
    source_schema.register(parquet_source, RAW_VIEWS)
    return AnalyticsSchema(
        source_schema, parquet_source.read(TRANSLATION), CatalogSchema.scratch(spark)
    )


def _build_single_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    schema = _create_analytics_schema(spark, data_dir)
    schema.build(model_name)
    return schema.target.table(model_name).read()
