"""Data quality checks for declared table constraints and for cross-column and cross-table rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from tallyhouse.functions.text import string_literal
from tallyhouse.marts.orders import (
    ORDER_TIMES,
    item_totals,
    payment_totals,
    with_timestamps,
)
from tallyhouse.operators.constraints import (
    flag_missing_parent,
    find_key_violations,
    build_width_report,
)
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.versions import get_latest_records, drop_null_keys
from tallyhouse.sources.shop import Shop, Source
from tallyhouse.tables import ITEMS, TableSpec


def find_batch_key_violations(source: Source, feeds: Iterable[TableSpec]) -> DataFrame:
    """Find null and duplicate keys in each batch of the feeds. Key columns belonging to other tables are null."""
    reports = {
        feed.name: find_key_violations(source.read(feed), feed.key, ["batch_no"])
        for feed in feeds
    }
    violations_df = union_with_label(reports, "table_name")
    result_columns = ["problem", "row_count"]
    return violations_df.select(
        *[name for name in violations_df.columns if name not in result_columns],
        *result_columns,
    )


def check_text_widths(source: Source, tables: Iterable[TableSpec]) -> DataFrame:
    """Count the values that exceed the declared width of each string column."""
    return union_with_label(
        {
            spec.name: build_width_report(source.read(spec), spec.widths)
            for spec in tables
        },
        "table_name",
    )


def find_orphaned_items(shop: Shop) -> DataFrame:
    """Find items that reference a missing order or product."""
    flagged_df = flag_missing_parent(
        shop.items, shop.orders, "order_id", "missing_order"
    )
    flagged_df = flag_missing_parent(
        flagged_df, shop.products, "product_id", "missing_product"
    )
    return flagged_df.filter("missing_order OR missing_product").select(
        *ITEMS.key, "missing_order", "missing_product"
    )


def find_timeline_violations(orders_df: DataFrame) -> DataFrame:
    """Validate order timestamps and return one row per order and failed check."""
    conditions = {
        "unreadable_time": " OR ".join(
            f"{raw_col} <> '' AND {parsed_col} IS NULL"
            for parsed_col, raw_col in ORDER_TIMES.items()
        ),
        "no_purchase_time": "bought IS NULL",
        "out_of_sequence": """approved < bought OR handed_over < greatest(bought, approved)
                              OR arrived < greatest(bought, approved, handed_over)""",
        "delivered_without_time": "order_status = 'delivered' AND arrived IS NULL",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in conditions.items()
    )
    return (
        with_timestamps(orders_df)
        .selectExpr("order_id", f"explode(array({violations_sql})) AS problem")
        .filter("problem IS NOT NULL")
    )


def find_payment_mismatches(items_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Find order IDs whose payments differ from item price plus freight, including IDs not in the orders table."""
    finding_sql = """CASE WHEN item_count IS NULL THEN 'no_items' WHEN payment_count IS NULL THEN 'no_payments'
                      WHEN paid > due THEN 'overpaid' WHEN paid < due THEN 'underpaid' END"""
    return (
        item_totals(items_df)
        .join(payment_totals(payments_df), "order_id", "full")
        .withColumns(
            {
                amount_col: expr(f"coalesce({amount_col}, 0)")
                for amount_col in ("due", "paid")
            }
        )
        .selectExpr(
            "order_id",
            "cast(due AS decimal(28, 2)) AS amount_due",
            "cast(paid AS decimal(28, 2)) AS amount_paid",
            "cast(paid - due AS decimal(28, 2)) AS difference",
            f"{finding_sql} AS finding",
        )
        .filter("finding IS NOT NULL")
    )


def detect_batch_load_drift(
    snapshot_df: DataFrame, changes_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Find rows that batch loading leaves `missing` or `stale` compared with the latest version of each key.

    A batch load skips rejected batches and lets a late-arriving older version overwrite a newer one. Only keys
    with a change record can drift, so the rest of the snapshot is not compared.
    """
    key_columns = list(spec.key)
    value_columns = [name for name in spec.columns if name not in key_columns]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*key_columns, struct(*value_columns).alias(alias))

    rejected_batches_df = (
        find_key_violations(changes_df, key_columns, ["batch_no"])
        .select("batch_no")
        .distinct()
    )
    loaded_df = get_latest_records(
        changes_df.join(rejected_batches_df, "batch_no", "left_anti"),
        key_columns,
        ["batch_no"],
    )
    changed_columns_sql = ", ".join(
        f"if(truth.{name} <=> stored.{name}, NULL, {string_literal(name)})"
        for name in value_columns
    )
    return (
        pack_values(
            get_latest_records(drop_null_keys(changes_df, key_columns), key_columns),
            "truth",
        )
        .join(pack_values(loaded_df, "loaded"), key_columns, "left")
        .join(pack_values(snapshot_df, "original"), key_columns, "left")
        .withColumn("stored", coalesce("loaded", "original"))
        .filter("truth IS DISTINCT FROM stored")
        .selectExpr(
            *key_columns,
            "if(stored IS NULL, 'missing', 'stale') AS drift",
            f"if(stored IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )
