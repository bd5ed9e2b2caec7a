"""Incremental updates to the monthly category mart from a stream of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.marts import sales
from tallyhouse.operators.joins import build_key_prefilter
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop
from tallyhouse.streaming.runner import (
    StreamJob,
    build_batch_metadata,
    is_batch_pending,
)
from tallyhouse.workspace import ScratchSpace

_BILL_KEY = ["order_id", "product_id"]


class LiveMart(StreamJob):
    """Adds each batch of items to the stored totals of the inner-join mart. The other `shop` tables are static.

    Every unit adds its order's payment total to sales, but only the first unit of a product in an order counts as a
    bill. There are nearly as many bills as items, so seen bills are tracked in a table instead of the state store.
    That table and the orders table are both sorted by order ID, so a small batch reads only a few pages of each.
    """

    name = "live_mart"

    def __init__(self, lake: Lake, shop: Shop) -> None:
        super().__init__(lake)
        self.shop = shop
        self.orders = lake.dataset("silver", "billed_orders", sorted_by="order_id")
        self.seen = lake.keyed_table(
            "silver", "seen_bills", _BILL_KEY, sorted_by="order_id"
        )
        self.totals = lake.dataset("gold", self.name)

    def set_up(self) -> None:
        if not self.orders.exists():
            self.orders.replace(sales.billed_orders(self.shop).drop("daily"))
        self.seen.create_if_missing(
            StructType.fromDDL("order_id string, product_id string")
        )
        schema = "monthly string, category string, sales decimal(38, 2), bills bigint"
        self.totals.create_if_missing(StructType.fromDDL(schema))

    def transform(self, items: DataFrame) -> DataFrame:
        return items.select(_BILL_KEY)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return sales.count_units_per_bill(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the totals first, because they depend on the bills seen before this batch.
        if is_batch_pending(self.totals, batch_id):
            with ScratchSpace(self.lake.spark) as scratch:
                deltas = sales.with_category(
                    scratch.store(self._product_totals(batch_df)),
                    sales.dim_products(self.shop),
                )
                partial_totals = self.totals.read().unionByName(
                    deltas.drop("product_id")
                )
                self.totals.replace(
                    sales.sum_measures(partial_totals, "monthly", "category"),
                    build_batch_metadata(batch_id),
                )
        if is_batch_pending(self.seen, batch_id):
            self.seen.merge(batch_df, build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        return sales.format_mart(self.totals.read())

    def _product_totals(self, units: DataFrame) -> DataFrame:
        key_filter = build_key_prefilter(units, "order_id")
        seen_bills = (
            self.seen.read()
            .filter(key_filter)
            .join(units, _BILL_KEY, "left_semi")
            .selectExpr("*", "true AS seen")
        )
        bill_sales = sales.convert_units_to_sales(
            units, self.orders.read().filter(key_filter)
        ).join(seen_bills, _BILL_KEY, "left")
        return sales.sum_measures(
            bill_sales.withColumn("bills", expr("if(seen, 0, bills)")),
            "monthly",
            "product_id",
        )
