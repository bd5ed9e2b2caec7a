"""Register tables and views in the Spark catalog so that SQL users can query them by name."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import LoadError
from tallyhouse.functions.text import quoted, string_literal
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.sources.formats import write_and_count
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lake import LakeLayer
from tallyhouse.sources.published import StorageLayout
from tallyhouse.sources.shop import ParquetSource, Source
from tallyhouse.tables import TableSpec
from tallyhouse.workspace import new_temp_path


class CatalogSchema:
    """A catalog schema, created if it does not exist. Table data is stored under `location`."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self._queries: dict[str, str] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {string_literal(location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "analytics") -> CatalogSchema:
        """Create an empty, uniquely named schema in the session's shared temporary directory."""
        return cls(
            spark, f"{prefix}_{uuid.uuid4().hex[:12]}", new_temp_path(spark, prefix)
        )

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, self.qualified(name), f"{self.location}/{name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.spark.sql(self.query_of(spec)), spec.schema)

    def query_of(self, spec: TableSpec) -> str:
        """Return the SQL query that reads a table registered in this schema."""
        return self._queries.get(
            spec.name, f"SELECT * FROM {self.qualified(spec.name)}"
        )

    def register(self, source: Source, tables: Iterable[TableSpec]) -> None:
        """Register tables in the catalog. Parquet files, including the lake's, are used in place; others are copied.

        A keyed table's directory holds multiple versions of a row. It is registered as `<table>_files`, and the
        query from `query_of` merges the versions on read.
        """
        for spec in tables:
            self._queries.pop(spec.name, None)
            lake_table = source.open(spec) if isinstance(source, LakeLayer) else None
            if isinstance(source, ParquetSource):
                self.table(spec.name).point_at(
                    source.path(spec), source.read(spec).schema
                )
            elif isinstance(lake_table, KeyedTable):
                files_table = replace(
                    self.table(f"{spec.name}_files"),
                    options={"recursiveFileLookup": "true"},
                )
                files_table.point_at(lake_table.path, lake_table.file_schema())
                self._queries[spec.name] = lake_table.view_over(files_table.name)
            elif lake_table and lake_table.layout == StorageLayout():
                self.table(spec.name).point_at(
                    lake_table.path, lake_table.read().schema
                )
            else:
                self.table(spec.name).replace(source.read(spec))

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. If the query fails analysis, the existing view is left unchanged."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.table(name).read()


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table. Each write goes to a new directory, which becomes the table location once complete."""

    spark: SparkSession
    name: str
    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> int:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows_written = write_and_count(df, path)
        self.point_at(path, df.schema)
        return rows_written

    def point_at(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files under the table's name.

        A managed table with the same name raises `LoadError`, because dropping it would delete its files. A schema
        change requires recreating the table; the previous definition is restored if that fails.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._create(path, schema)
        elif self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise LoadError(f"{self.name} exists and is not an external table")
        elif self.read().schema.simpleString() == schema.simpleString():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {string_literal(path)}"
            )
        else:
            table_metadata = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
            )
            previous_definition = table_metadata["location"], self.read().schema
            self.spark.sql(f"DROP TABLE {self.name}")
            try:
                self._create(path, schema)
            except Exception:
                self._create(*previous_definition)
                raise

    def _create(self, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self.name, path, "parquet", schema.toNullable(), **self.options
        )
