"""Medallion pipeline: source, bronze, silver, gold, warehouse.

Each step reads the previous step's output, overwrites its own dataset and then logs its row count. Rerunning
the pipeline with the same `run_id` resumes it, skipping the steps that the run log marks as finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.marts import sales
from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.operators.conform import to_warehouse_schema
from tallyhouse.operators.constraints import require_parseable_timestamps
from tallyhouse.session import create_local_df, run_concurrently
from tallyhouse.sources.jdbc import DatabaseTable
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lake import Lake, dataset_path
from tallyhouse.sources.shop import Shop, Source, Target
from tallyhouse.tables import BASE_TABLES, TableSpec

MART = "sales_values_by_category"


class LayeredBuild:
    """A single pipeline run. If `strict`, unparseable purchase timestamps fail the run before gold is written."""

    JOB = "layered_build"

    def __init__(
        self,
        source: Source,
        lake: Lake,
        run_id: str | None = None,
        strict: bool = False,
    ) -> None:
        self.source = source
        self.lake = lake
        self.strict = strict
        self.log = lake.run_log(self.JOB, run_id)

    def run(self, warehouse: Target | None = None) -> Target:
        """Run all nine steps and publish the mart to `warehouse`, which defaults to the lake's `gold` schema."""
        warehouse = warehouse or self.lake.dataset("warehouse", MART, schema="gold")
        self.bronze()
        self.silver()
        self.gold()
        self._step(
            "warehouse", MART, self.lake.dataset("gold", MART).read, warehouse.replace
        )
        return warehouse

    def bronze(self, tables: Sequence[TableSpec] = BASE_TABLES) -> None:
        """Ingest full, unmodified snapshots of the source tables."""

        def ingest_table(spec: TableSpec) -> None:
            self._step("bronze", spec.name, lambda: self.source.read(spec))

        run_concurrently(self.lake.spark, ingest_table, tables)

    def silver(self) -> None:
        """Build the product dimension and sales fact tables, keeping unmatched rows in both."""
        shop = Shop(self.lake.layer("bronze"))
        models = {"dim_products": sales.dim_products, "fact_sales": sales.fact_sales}

        def build_model(name: str) -> None:
            self._step("silver", name, lambda: models[name](shop, "left"))

        run_concurrently(self.lake.spark, build_model, models)

    def gold(self) -> None:
        """Build the left-join variant of the monthly sales mart."""
        self._step("gold", MART, self._mart)

    def replicate(self, spec: TableSpec, target: Target) -> None:
        """Ingest one table into bronze and overwrite the schema and data of `target` with that snapshot."""
        self.bronze([spec])
        self._step(
            "warehouse",
            spec.name,
            self.lake.dataset("bronze", spec.name).read,
            target.replace,
        )

    def upsert(self, spec: TableSpec, table: KeyedTable | DatabaseTable) -> None:
        """Ingest one table into bronze, then cast and upsert all rows into `table`. Deletes are not propagated."""
        self.bronze([spec])
        table.create_if_missing(spec.typed().schema)
        bronze_dataset = self.lake.dataset("bronze", spec.name)
        self._step(
            "warehouse",
            spec.name,
            lambda: to_warehouse_schema(bronze_dataset.read(), spec),
            table.upsert,
        )

    def bronze_report(self) -> DataFrame:
        """Return the path, row count and column count of each bronze snapshot in this run."""
        bronze_entries = [
            entry
            | {
                "dataset_path": dataset_path("bronze", entry["table_name"]),
                "column_count": len(
                    self.lake.dataset("bronze", entry["table_name"])
                    .last_commit()
                    .schema
                ),
            }
            for entry in self.log.entries()
            if entry["layer"] == "bronze"
        ]
        schema = (
            "table_name string, dataset_path string, row_count bigint, column_count int"
        )
        return create_local_df(self.lake.spark, bronze_entries, schema)

    def _mart(self) -> DataFrame:
        fact_df = self.lake.dataset("silver", "fact_sales").read()
        if self.strict:
            require_parseable_timestamps(fact_df, PURCHASE_TIME)
        dimension_df = self.lake.dataset("silver", "dim_products").read()
        return sales.format_mart(
            sales.aggregate_category_totals(
                sales.aggregate_bills_from_fact(fact_df), dimension_df
            ),
            "left",
        )

    def _step(
        self,
        layer: str,
        table: str,
        build_df: Callable[[], DataFrame],
        write: Callable[[DataFrame], int] | None = None,
    ) -> None:
        """Run a step and log its row count, unless already finished. `write` defaults to overwriting the lake dataset."""
        if not self.log.finished(layer, table):
            write = write or self.lake.dataset(layer, table).replace
            self.log.record(layer, table, write(build_df()))
