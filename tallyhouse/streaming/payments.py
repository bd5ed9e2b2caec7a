"""Streaming jobs that consume the payment change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, window
from pyspark.sql.types import StructType

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.times import parse_time
from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.operators.joins import semi_join, lookup_join, build_key_prefilter
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.versions import (
    CHANGE_ORDER,
    get_earliest_records,
    drop_null_keys,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.runner import (
    StreamJob,
    build_batch_metadata,
    is_batch_pending,
    deduplicate_stream,
)
from tallyhouse.tables import ORDERS, PAYMENTS


class PaymentWindowsJob(StreamJob):
    """Aggregates payment versions by hourly window and type. Late-arriving versions update their stored window."""

    name = "payment_windows"
    output_mode = "update"

    # A null payment type is a valid group, so it is wrapped in a struct to keep the merge key non-null.
    _SCHEMA = """window_start timestamp_ntz, window_end timestamp_ntz, kind struct<payment_type: string>,
                 version_count bigint, total_value decimal(28, 2), max_value decimal(18, 2)"""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.windows = lake.keyed_table("gold", self.name, ["window_start", "kind"])

    def set_up(self) -> None:
        self.windows.create_if_missing(StructType.fromDDL(self._SCHEMA))

    def transform(self, changes: DataFrame) -> DataFrame:
        versions = changes.select(
            "change_id", "changed_at", "payment_type", "payment_value"
        )
        return (
            deduplicate_stream(versions, ["change_id"])
            .groupBy(
                window("changed_at", "1 hour"), struct("payment_type").alias("kind")
            )
            .agg(
                expr("count(*) AS version_count"),
                sum_money("payment_value").alias("total_value"),
                expr("max(payment_value) AS max_value"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.windows, batch_id):
            self.windows.merge(batch_df, build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        measure_columns = ("version_count", "total_value", "max_value")
        return self.windows.read().select(
            "window_start", "window_end", "kind.payment_type", *measure_columns
        )


class OrderPaymentJoinJob(StreamJob):
    """Joins each new order to the payments made within `payment_window` of its purchase. Either stream may lag.

    Only the earliest version of an order or payment counts, and versions may arrive out of order. A stream-stream
    join cannot retract matches it has emitted, so matches are recomputed for the orders affected by each batch.
    """

    name = "payment_matches"
    output_mode = "update"

    _EVENT_KEY = ("kind", "order_id", "payment_sequential")
    _SCHEMA = """order_id string, purchased_at timestamp_ntz, payment_count bigint, amount_paid decimal(28, 2),
                 first_paid_at timestamp_ntz"""

    def __init__(
        self,
        lake: Lake,
        existing_orders: DataFrame,
        payment_window: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(lake)
        self.old_orders = existing_orders
        self.limit = payment_window
        self.events = lake.keyed_table(
            "silver", "new_order_events", self._EVENT_KEY, sorted_by="order_id"
        )
        self.old_ids = lake.dataset("silver", "old_order_ids", sorted_by="order_id")
        self.matches = lake.keyed_table("gold", self.name, ORDERS.key)

    def set_up(self) -> None:
        if not self.old_ids.exists():
            self.old_ids.replace(self.old_orders.select("order_id"))
        self.matches.create_if_missing(StructType.fromDDL(self._SCHEMA))

    def transform(
        self, order_changes: DataFrame, payment_changes: DataFrame
    ) -> DataFrame:
        purchased_at = parse_time(PURCHASE_TIME).alias("purchased_at")
        orders = order_changes.select(
            "order_id", expr("0 AS payment_sequential"), *CHANGE_ORDER, purchased_at
        )
        payments = payment_changes.select(*PAYMENTS.key, *CHANGE_ORDER, "payment_value")
        events = union_with_label({"order": orders, "payment": payments}, "kind")
        return get_earliest_records(
            drop_null_keys(events, self._EVENT_KEY), self._EVENT_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_filter = build_key_prefilter(batch_df, "order_id")
        if is_batch_pending(self.events, batch_id):
            existing_ids = semi_join(
                self.old_ids.read().filter(key_filter), batch_df, "order_id"
            )
            self.events.merge(
                lookup_join(batch_df, existing_ids, "order_id", "left_anti"),
                build_batch_metadata(batch_id),
            )
        if is_batch_pending(self.matches, batch_id):
            events = semi_join(
                self.events.read().filter(key_filter), batch_df, "order_id"
            )
            self.matches.merge(self._matched(events), build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        return self.matches.read()

    def _matched(self, events: DataFrame) -> DataFrame:
        orders = events.filter("kind = 'order'").select("order_id", "purchased_at")
        deadline = f"purchased_at + INTERVAL {int(self.limit.total_seconds())} SECONDS"
        # Keep the order event alongside its payments so that an unpaid order still produces a row.
        return (
            lookup_join(events.drop("purchased_at"), orders, "order_id")
            .filter(f"kind = 'order' OR changed_at BETWEEN purchased_at AND {deadline}")
            .groupBy("order_id", "purchased_at")
            .agg(
                expr("count_if(kind = 'payment') AS payment_count"),
                sum_money("payment_value").alias("amount_paid"),
                expr("min(if(kind = 'payment', changed_at, NULL)) AS first_paid_at"),
            )
        )
