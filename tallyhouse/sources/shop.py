"""Sources for the shop tables, and targets that jobs publish to."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.text import quoted
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.sources.files import Folder
from tallyhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION, TableSpec

_MAX_BATCH_BYTES_PER_CORE = 256 * 2**20


def create_file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Create a file stream reader that accepts late-arriving files and sizes micro-batches to the cluster."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(
            _MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return spark.readStream.options(**defaults | options)


class Source(Protocol):
    """Interface for reading a declared table from a directory, lake layer, catalog or database."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema. Raise an error if a column is missing."""


class Target(Protocol):
    """Interface for a lake, catalog or database table that supports a full overwrite."""

    def read(self) -> DataFrame:
        """Read the published rows."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the schema and data and return the row count. A failure leaves the existing table intact."""


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one Parquet file or subdirectory per table: `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.spark.read.parquet(self.path(spec)), spec.schema)

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query that references this directory's tables without the `.parquet` suffix."""
        tokens = set(re.findall(r"\w+", sql.lower())) | set(
            re.findall(r"`([^`]+)`", sql.lower())
        )
        files = (
            name
            for name in Folder(self.spark, self.folder).names()
            if name.endswith(".parquet")
        )
        ctes = [
            f"{quoted(name)} AS (SELECT * FROM parquet.{quoted(f'{self.folder}/{file}')})"
            for file in files
            if (name := file.removesuffix(".parquet")).lower() in tokens
        ]
        return self.spark.sql(
            f"WITH {', '.join(ctes)} SELECT * FROM (\n{sql}\n)" if ctes else sql
        )

    def stream(self, spec: TableSpec, **options: str) -> DataFrame:
        """Read the table as a file stream. `maxBytesPerTrigger` or `maxFilesPerTrigger` sets the batch size."""
        # A file stream can only read a single file through a glob pattern.
        return (
            create_file_stream_reader(self.spark, **options)
            .schema(spec.schema)
            .parquet(f"{self.folder}/{{{spec.name}.parquet}}")
        )


@dataclass(frozen=True)
class FrameSource:
    """A source backed by caller-supplied DataFrames."""

    frames: Mapping[TableSpec, DataFrame]

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.frames[spec], spec.schema)


class Shop:
    """The five base tables of a source, each loaded lazily on first access."""

    def __init__(self, source: Source) -> None:
        self.source = source

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a `Shop` backed by the Parquet tables in `data_dir`."""
        return cls(ParquetSource(spark, data_dir))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.source.read(spec)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.read(PAYMENTS)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @cached_property
    def translation(self) -> DataFrame:
        return self.read(TRANSLATION)
