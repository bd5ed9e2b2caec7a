"""Queries that round-trip data through the lake, using a directory of Parquet tables as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import ITEM_CHANGES, ORDER_CHANGES, PAYMENTS


def parquet_roundtrip(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the order items, overwrite the dataset with its own contents, and read it back by name."""
    lake = Lake.at(spark, lake_root)
    dataset = lake.dataset("bronze", "bronze_order_items")
    dataset.replace(Shop.at(spark, data_dir).items)
    dataset.replace(dataset.read())
    return lake.dataset("bronze", "bronze_order_items").read()


def csv_roundtrip(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the order changes as CSV files with headers, and read them back losslessly."""
    dataset = Lake.at(spark, lake_root).dataset(
        "exports", ORDER_CHANGES.name, file_format="csv"
    )
    dataset.replace(Shop.at(spark, data_dir).read(ORDER_CHANGES))
    return dataset.read()


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item changes partitioned by batch, and read them back."""
    dataset = Lake.scratch(spark).dataset(
        "bronze", ITEM_CHANGES.name, partition_by="batch_no"
    )
    dataset.replace(Shop.at(spark, data_dir).read(ITEM_CHANGES))
    return dataset.read()


def lake_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments to the bronze layer and read them with their declared schema, as a downstream job would."""
    lake = Lake.scratch(spark)
    lake.dataset("bronze", PAYMENTS.name).replace(Shop.at(spark, data_dir).payments)
    return lake.layer("bronze").read(PAYMENTS)
