"""Incremental refresh of the monthly mart from order, item and payment changes.

Sales and bills are additive across orders, so a refresh subtracts the changed orders' previous contributions, adds
their current ones, and overwrites only the monthly partitions with a nonzero delta. The snapshot and change logs
are sorted by order ID, so a small refresh reads only a few Parquet pages. A larger refresh scans them in full,
but shuffles little more than the rows of the changed orders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.marts import sales
from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.joins import (
    semi_join,
    lookup_join,
    build_key_prefilter,
    split_by_candidate_keys,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.versions import (
    CHANGE_ORDER,
    get_latest_records,
    drop_null_keys,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.tables import FEEDS, ITEMS, ORDERS, PAYMENTS, TableSpec
from tallyhouse.workspace import ScratchSpace

CDC_TABLES = (ORDERS, ITEMS, PAYMENTS)

# Each table's key columns, plus the other columns the mart reads.
_COLUMNS = {
    ORDERS: (*ORDERS.key, "order_status", PURCHASE_TIME),
    ITEMS: ITEMS.key,
    PAYMENTS: (*PAYMENTS.key, "payment_value"),
}

# `priced_bills` counts the bills with non-null sales, to distinguish a zero total from a null one.
_MEASURES = (*sales.MEASURES, "priced_bills")


class IncrementalMart:
    """Maintains the inner-join mart over `snapshot` and all later changes. The snapshot's products must not change.

    Changes may arrive out of order or more than once; the latest version per key wins. They are stored in one
    change log per table, and the mart commits the last applied batch ID of each log along with its data.
    """

    def __init__(self, lake: Lake, snapshot: Shop) -> None:
        self.spark = lake.spark
        self.snapshot = snapshot
        self.totals = lake.dataset(
            "gold", "monthly_category_totals", partition_by="monthly"
        )
        self.ledgers = {
            spec: _get_order_sorted_dataset(lake, FEEDS[spec].name)
            for spec in CDC_TABLES
        }
        self.bases = {
            spec: _get_order_sorted_dataset(lake, f"{spec.name}_snapshot")
            for spec in CDC_TABLES
        }

    def read(self) -> DataFrame:
        sales_expr = "if(priced_bills > 0, sales, NULL) AS sales"
        return sales.format_mart(
            self.totals.read().selectExpr("monthly", "category", sales_expr, "bills")
        )

    def build(self) -> None:
        """Write the initial mart and the snapshot columns it depends on, unless they already exist."""
        missing_specs = [spec for spec, base in self.bases.items() if not base.exists()]
        run_concurrently(self.spark, self._store_base, missing_specs)
        for spec, change_log in self.ledgers.items():
            change_log.create_if_missing(FEEDS[spec].schema.add("delivery", "integer"))
        if not self.totals.exists():
            self.totals.replace(
                self._category_totals(_compute_bill_deltas(self.snapshot, 1))
            )

    def refresh(self, changes: Mapping[TableSpec, DataFrame]) -> list[str | None]:
        """Log `changes`, keyed by base table, and apply all pending batches, including any from an interrupted refresh.

        Returns the months whose partitions were overwritten.
        """
        self.build()
        run_concurrently(
            self.spark, lambda spec: self._receive(spec, changes[spec]), changes
        )
        latest_batch_ids = {
            spec.name: log.note.get("deliveries", 0)
            for spec, log in self.ledgers.items()
        }
        if all(
            self._included(spec) == latest_batch_ids[spec.name] for spec in CDC_TABLES
        ):
            return []
        with ScratchSpace(self.spark) as scratch:
            deltas_df = scratch.store(self._difference(scratch))
            months = [
                month for (month,) in deltas_df.select("monthly").distinct().collect()
            ]
            combined_df = self.totals.read(months).unionByName(deltas_df)
            updated_df = sales.sum_measures(
                combined_df, "monthly", "category", measures=_MEASURES
            )
            self.totals.replace_partitions(
                updated_df.filter("bills > 0"), months, latest_batch_ids
            )
        return months

    def _store_base(self, spec: TableSpec) -> None:
        self.bases[spec].replace(self.snapshot.read(spec).select(*_COLUMNS[spec]))

    def _receive(self, spec: TableSpec, changes_df: DataFrame) -> None:
        """Append the changes to the change log as its next batch, skipping change IDs it already contains."""
        change_log = self.ledgers[spec]
        valid_df = drop_null_keys(
            conform_to_schema(changes_df, FEEDS[spec].schema), spec.key
        )
        batch_id = change_log.note.get("deliveries", 0) + 1
        candidates_df = change_log.read().filter(
            build_key_prefilter(valid_df, "order_id")
        )
        existing_ids_df = (
            semi_join(candidates_df, valid_df, "change_id")
            .select("change_id")
            .distinct()
        )
        new_changes_df = lookup_join(
            valid_df, existing_ids_df, "change_id", "left_anti"
        )
        change_log.append(
            new_changes_df.selectExpr("*", f"{batch_id} AS delivery"),
            {"deliveries": batch_id},
        )

    def _included(self, spec: TableSpec) -> int:
        return self.totals.note.get(spec.name, 0)

    def _difference(self, scratch: ScratchSpace) -> DataFrame:
        """Compute the deltas that the pending batches contribute to each mart row."""
        pending_dfs = {
            spec: self.ledgers[spec].read().filter(f"delivery > {self._included(spec)}")
            for spec in self.ledgers
        }
        order_ids_df = union_all(df.select("order_id") for df in pending_dfs.values())
        changed_orders_df = scratch.store(order_ids_df.distinct(), "zstd")
        key_prefilter = build_key_prefilter(changed_orders_df, "order_id")

        def materialize_previous_state(spec: TableSpec) -> DataFrame:
            applied_df = (
                self.ledgers[spec].read().filter(f"delivery <= {self._included(spec)}")
            )
            df = (
                self.bases[spec]
                .read()
                .unionByName(applied_df, allowMissingColumns=True)
                .filter(key_prefilter)
            )
            candidates_df, _ = split_by_candidate_keys(
                df.select(*_COLUMNS[spec], *CHANGE_ORDER),
                changed_orders_df,
                ["order_id"],
            )
            return scratch.store(
                get_latest_records(
                    lookup_join(
                        candidates_df, changed_orders_df, "order_id", "left_semi"
                    ),
                    spec.key,
                ),
                "zstd",
            )

        before_dfs, after_dfs = {}, {}
        for spec, df in zip(
            CDC_TABLES,
            run_concurrently(self.spark, materialize_previous_state, CDC_TABLES),
            strict=True,
        ):
            before_dfs[spec] = _pad_missing_columns(df, spec)
            after_dfs[spec] = _pad_missing_columns(
                get_latest_records(
                    df.union(pending_dfs[spec].select(*df.columns)), spec.key
                ),
                spec,
            )
        bill_deltas_df = _compute_bill_deltas(Shop(FrameSource(after_dfs)), 1).union(
            _compute_bill_deltas(Shop(FrameSource(before_dfs)), -1)
        )
        return self._category_totals(bill_deltas_df).filter(
            " OR ".join(f"{measure} <> 0" for measure in _MEASURES)
        )

    def _category_totals(self, bill_deltas_df: DataFrame) -> DataFrame:
        return sales.aggregate_category_totals(
            bill_deltas_df, sales.dim_products(self.snapshot), measures=_MEASURES
        )


def _get_order_sorted_dataset(lake: Lake, table: str) -> Dataset:
    return lake.dataset("silver", table, sorted_by="order_id", compressed=True)


def _pad_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add null placeholders for the table columns that the mart does not read."""
    return df.withColumns(
        {name: lit(None) for name in spec.columns if name not in _COLUMNS[spec]}
    )


def _compute_bill_deltas(shop: Shop, sign: int) -> DataFrame:
    return sales.bills(shop).selectExpr(
        "monthly",
        "product_id",
        f"{sign} * coalesce(sales, 0) AS sales",
        f"{sign} * bills AS bills",
        f"if(sales IS NULL, 0, {sign} * bills) AS priced_bills",
    )
