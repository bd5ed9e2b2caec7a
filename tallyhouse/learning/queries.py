"""Model queries: each fits a model on a directory of Parquet tables, stores it in a scratch lake and scores it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.learning.forecast import forecast_bills
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop


def category_bills_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual bills per category over a three-month horizon."""
    return forecast_bills(Shop.at(spark, data_dir))
