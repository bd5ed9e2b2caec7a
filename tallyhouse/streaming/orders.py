"""Streaming jobs that consume the order change feed.

Each job uses a stateful aggregation to track the latest version of each order and emit it whenever a change
for that order arrives. Stale or duplicate versions therefore never reach the tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.marts.orders import with_purchase_dates
from tallyhouse.operators.conform import parse_timestamps, to_warehouse_schema
from tallyhouse.operators.joins import build_key_prefilter
from tallyhouse.operators.versions import get_latest_records, upsert, drop_null_keys
from tallyhouse.sources.lake import WAREHOUSE_SCHEMA, Lake
from tallyhouse.streaming.runner import (
    StreamJob,
    build_batch_metadata,
    is_batch_pending,
)
from tallyhouse.tables import ORDERS

FINAL_STATUSES = ("delivered", "canceled", "unavailable")


class OrderUpsertJob(StreamJob):
    """Upserts order changes into a typed warehouse table initialized from `snapshot`."""

    name = "live_orders"
    output_mode = "update"

    def __init__(self, lake: Lake, snapshot: DataFrame) -> None:
        super().__init__(lake)
        self.snapshot = snapshot
        self.table = lake.keyed_table(
            "warehouse", self.name, ORDERS.key, WAREHOUSE_SCHEMA
        )
        self.set_aside = lake.keyed_table("rejected", self.name, ["change_id"])

    def set_up(self) -> None:
        if not self.table.exists():
            null_changed_at = "cast(NULL AS timestamp_ntz) AS changed_at"
            self.table.replace(
                to_warehouse_schema(self.snapshot, ORDERS).selectExpr(
                    "*", null_changed_at
                )
            )

    def transform(self, changes: DataFrame) -> DataFrame:
        # Key rows with a null order ID by change ID, so each is quarantined instead of collapsing into one group.
        keyed_changes = changes.selectExpr(
            "*", "if(order_id IS NULL, change_id, NULL) AS stray_id"
        )
        return get_latest_records(keyed_changes, ["order_id", "stray_id"]).drop(
            "stray_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.set_aside, batch_id):
            self.set_aside.merge(
                batch_df.filter("order_id IS NULL"), build_batch_metadata(batch_id)
            )
        if is_batch_pending(self.table, batch_id):
            self.table.merge(
                parse_timestamps(
                    batch_df.filter("order_id IS NOT NULL"), ORDERS.time_columns
                ),
                build_batch_metadata(batch_id),
            )

    def read(self) -> DataFrame:
        return self.table.read()


class StatusCountsJob(StreamJob):
    """Counts orders by purchase month and current status. A changed order is subtracted from its previous group."""

    name = "status_counts"
    output_mode = "update"

    def __init__(self, lake: Lake, snapshot: DataFrame) -> None:
        super().__init__(lake)
        self.snapshot = snapshot
        self.groups = lake.keyed_table(
            "silver", "order_groups", ORDERS.key, sorted_by="order_id"
        )
        self.counts = lake.dataset("gold", self.name)

    def set_up(self) -> None:
        if not self.counts.exists():
            self.groups.replace(
                with_purchase_dates(self.snapshot).select(
                    "order_id", "monthly", "order_status"
                )
            )
            self.counts.replace(_sum_counts(_to_count_deltas(self.groups.read(), 1)))

    def transform(self, changes: DataFrame) -> DataFrame:
        versions = with_purchase_dates(drop_null_keys(changes, ORDERS.key))
        return get_latest_records(
            versions.select(
                "order_id", "monthly", "order_status", "changed_at", "change_id"
            ),
            ORDERS.key,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the counts first, because they depend on each order's group before this batch.
        if is_batch_pending(self.counts, batch_id):
            previous_groups = (
                self.groups.read()
                .filter(build_key_prefilter(batch_df, "order_id"))
                .join(batch_df, "order_id", "left_semi")
            )
            deltas = _to_count_deltas(batch_df, 1).union(
                _to_count_deltas(previous_groups, -1)
            )
            self.counts.replace(
                _sum_counts(self.counts.read().union(deltas)),
                build_batch_metadata(batch_id),
            )
        if is_batch_pending(self.groups, batch_id):
            self.groups.merge(batch_df, build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        return self.counts.read()


def _to_count_deltas(orders: DataFrame, delta: int) -> DataFrame:
    return orders.selectExpr("monthly", "order_status", f"{delta}L AS order_count")


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("monthly", "order_status").agg(
        expr("sum(order_count) AS order_count")
    )
    return totals.filter("order_count > 0")


class StalledOrdersJob(StreamJob):
    """Maintains an alert for each open order that has not changed for longer than `inactivity_timeout`.

    Inactivity is measured in event time (the maximum `changed_at` seen so far), never processing time. Only open
    orders are stored in the tracking table, so batch cost scales with their number rather than the full history.
    """

    name = "stalled_orders"
    output_mode = "update"

    def __init__(
        self, lake: Lake, inactivity_timeout: timedelta = timedelta(days=14)
    ) -> None:
        super().__init__(lake)
        self.patience = inactivity_timeout
        self.watched = lake.dataset("silver", "unfinished_orders")
        self.alerts = lake.dataset("gold", self.name)

    def set_up(self) -> None:
        schema = "order_id string, order_status string, last_changed_at timestamp_ntz"
        self.watched.create_if_missing(StructType.fromDDL(schema))
        self.alerts.create_if_missing(
            StructType.fromDDL(f"{schema}, stalled_since timestamp_ntz")
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        # Keep rows with a null order ID, as a single group, because they also advance event time.
        return get_latest_records(
            changes.select("order_id", "order_status", "changed_at", "change_id"),
            ORDERS.key,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.watched, batch_id):
            batch_max_time = batch_df.selectExpr("string(max(changed_at))").first()[0]
            max_event_time = max(
                filter(None, (batch_max_time, self.watched.note.get("clock"))),
                default=None,
            )
            updates = drop_null_keys(batch_df, ORDERS.key).withColumnRenamed(
                "changed_at", "last_changed_at"
            )
            tracked_orders = upsert(self.watched.read(), updates, ORDERS.key)
            open_orders = tracked_orders.filter(
                f"(order_status IN {FINAL_STATUSES}) IS NOT TRUE"
            )
            self.watched.replace(
                open_orders, build_batch_metadata(batch_id) | {"clock": max_event_time}
            )
        deadline = f"last_changed_at + INTERVAL {int(self.patience.total_seconds())} SECONDS AS stalled_since"
        current_event_time = lit(self.watched.note["clock"]).cast("timestamp_ntz")
        self.alerts.replace(
            self.watched.read()
            .selectExpr("*", deadline)
            .filter(col("stalled_since") < current_event_time)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
