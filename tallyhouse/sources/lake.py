"""Data lake access: datasets addressed by layer, schema and table, and the run logs of the jobs that write them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import conform_to_schema, utc_now, to_warehouse_schema
from tallyhouse.operators.constraints import require_valid_keys
from tallyhouse.session import create_local_df
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.published import retry_on_conflict
from tallyhouse.tables import TableSpec
from tallyhouse.workspace import new_temp_path

LAKE_SCHEMA = "ecom"
WAREHOUSE_SCHEMA = "public"


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def dataset_path(layer: str, table: str, schema: str = LAKE_SCHEMA) -> str:
    """Return a dataset's path relative to the lake root, stripping any `<layer>_` prefix from the table name."""
    parts = (layer, schema, table.removeprefix(f"{layer}_"))
    if not all(part.replace("-", "_").isidentifier() for part in parts):
        raise ValueError(f"not a dataset name: {parts}")
    return "/".join(parts)


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at a directory on any file system that Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the session's shared directory."""
        return cls(spark, new_temp_path(spark, "lake"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at `root`, or a temporary lake if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def path(self, layer: str, table: str, schema: str = LAKE_SCHEMA) -> str:
        return f"{self.root}/{dataset_path(layer, table, schema)}"

    def dataset(
        self,
        layer: str,
        table: str,
        schema: str = LAKE_SCHEMA,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sorted_by: str | None = None,
        compressed: bool = False,
    ) -> Dataset:
        return Dataset(
            self.spark,
            self.path(layer, table, schema),
            partition_by,
            file_format,
            sorted_by,
            compressed,
        )

    def keyed_table(
        self,
        layer: str,
        table: str,
        key: Sequence[str],
        schema: str = LAKE_SCHEMA,
        sorted_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(layer, table, schema), key, sorted_by=sorted_by
        )

    def warehouse(self, spec: TableSpec) -> KeyedTable:
        """Return the warehouse table for `spec`, ready for upserts on its declared key.

        An unkeyed copy left by replication is cast and migrated to a keyed table, provided its keys pass validation.
        """
        table = self.keyed_table("warehouse", spec.name, spec.key, WAREHOUSE_SCHEMA)

        def migrate_to_keyed_table() -> None:
            with table.reading_to_write() as commit:
                if commit.number and not commit.layout.key:
                    replica_df = to_warehouse_schema(
                        self.open("warehouse", spec.name, WAREHOUSE_SCHEMA).read(), spec
                    )
                    require_valid_keys(replica_df, spec.key)
                    table.replace(replica_df, after=commit)

        retry_on_conflict(migrate_to_keyed_table)
        return table

    def open(
        self, layer: str, table: str, schema: str = LAKE_SCHEMA
    ) -> Dataset | KeyedTable:
        """Open a dataset or keyed table using the key, partitioning and format recorded in its latest commit."""
        layout = self.dataset(layer, table, schema).last_commit().layout
        if layout.key:
            return self.keyed_table(layer, table, layout.key, schema)
        return self.dataset(
            layer,
            table,
            schema,
            layout.partition_by,
            layout.file_format,
            compressed=layout.compressed,
        )

    def layer(self, name: str) -> LakeLayer:
        return LakeLayer(self, name)

    def run_log(self, job: str, run_id: str | None = None) -> RunLog:
        """Return the log for a new run of `job`, or for an existing run if `run_id` is given."""
        return RunLog(self.spark, f"{self.root}/runs/{job}/{run_id or new_run_id()}")

    def run_ids(self, job: str) -> list[str]:
        """List the logged run IDs for `job`. Generated IDs sort by start time."""
        return Folder(self.spark, f"{self.root}/runs/{job}").names()


@dataclass(frozen=True)
class LakeLayer:
    """A table source backed by one layer of the lake."""

    lake: Lake
    name: str

    def open(self, spec: TableSpec) -> Dataset | KeyedTable:
        return self.lake.open(
            self.name,
            spec.name,
            WAREHOUSE_SCHEMA if self.name == "warehouse" else LAKE_SCHEMA,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.open(spec).read(), spec.schema)


class RunLog:
    """A log of a run's completed steps and their row counts, persisted as one file per step.

    Opening the log of an incomplete run starts its next attempt.
    """

    SCHEMA = "layer string, table_name string, row_count bigint, written_by int, finished_at string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.attempt = 1 + max(
            (entry["written_by"] for entry in self.entries()), default=0
        )

    def finished(self, layer: str, table: str) -> bool:
        return self._folder.has(f"{layer}.{table}.json")

    def record(self, layer: str, table: str, row_count: int) -> None:
        entry = {
            "layer": layer,
            "table_name": table,
            "row_count": row_count,
            "written_by": self.attempt,
            "finished_at": utc_now().isoformat(),
        }
        self._folder.create_json(f"{layer}.{table}.json", entry)

    def entries(self) -> list[dict[str, Any]]:
        return [self._folder.read_json(name) for name in self._folder.names()]

    def read(self) -> DataFrame:
        return create_local_df(self._spark, self.entries(), self.SCHEMA)
