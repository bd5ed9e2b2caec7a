"""Exactly-once ingestion of incoming files and change records into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from tallyhouse.functions.text import any_null
from tallyhouse.functions.times import day_of
from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.sources import exports
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.runner import (
    StreamJob,
    build_batch_metadata,
    is_batch_pending,
    deduplicate_stream,
)
from tallyhouse.tables import ORDER_CHANGES, PAYMENTS


class PaymentFiles(StreamJob):
    """Loads payment exports from a landing directory into a typed table, quarantining bad lines with their source."""

    name = "payment_files"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.loaded = lake.dataset("bronze", self.name)
        self.refused = lake.dataset("rejected", self.name)

    def watch(self, landing_dir: str, **options: str) -> DataFrame:
        """Return the job's input stream: the lines of the payment exports in `landing_dir`."""
        return exports.stream_lines(
            self.lake.spark, landing_dir, [f"{PAYMENTS.name}.csv"], **options
        )

    def set_up(self) -> None:
        self.loaded.create_if_missing(
            StructType([*StructType.fromDDL("folder string"), *PAYMENTS.schema])
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return exports.with_read_order(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = f"CASE WHEN malformed THEN 'malformed' WHEN {any_null(PAYMENTS.key)} THEN 'null_key' END"
        records = exports.parse_records(
            exports.with_line_numbers(batch_df), PAYMENTS.schema
        )
        records = records.selectExpr("*", f"{rejection_reason} AS outcome")
        if is_batch_pending(self.refused, batch_id):
            rejected_lines = records.filter("outcome IS NOT NULL").select(
                *exports.LINE_COLUMNS, "outcome"
            )
            self.refused.append(rejected_lines, build_batch_metadata(batch_id))
        if is_batch_pending(self.loaded, batch_id):
            self.loaded.append(
                records.filter("outcome IS NULL"), build_batch_metadata(batch_id)
            )

    def read(self) -> DataFrame:
        return self.loaded.read()


class BronzeOrderVersions(StreamJob):
    """Ingests deduplicated order versions, partitioned by purchase date. Rows with a null order ID are quarantined."""

    name = "order_versions"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.versions = lake.dataset("bronze", self.name, partition_by="partition_day")
        self.set_aside = lake.dataset("rejected", self.name)

    def set_up(self) -> None:
        self.versions.create_if_missing(
            ORDER_CHANGES.schema.add("partition_day", DateType())
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        return deduplicate_stream(changes, ["change_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.set_aside, batch_id):
            self.set_aside.append(
                batch_df.filter("order_id IS NULL"), build_batch_metadata(batch_id)
            )
        if is_batch_pending(self.versions, batch_id):
            versions = batch_df.filter("order_id IS NOT NULL").withColumn(
                "partition_day", day_of(PURCHASE_TIME)
            )
            self.versions.append(versions, build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        return self.versions.read()
