"""Point-in-time history of orders and products, reconstructing the versions that upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    RangePartitionedWindow,
    as_of_join,
    sum_preceding,
    next_non_null,
    previous_non_null,
)
from tallyhouse.operators.versions import (
    apply_changes,
    get_latest_records,
    drop_null_keys,
    anti_join_by_key,
)
from tallyhouse.tables import ITEMS, ORDERS, PRODUCTS


def build_status_history(
    orders_df: DataFrame, changes_df: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per order status period, bounded by `valid_from` and `valid_to`.

    The snapshot is an order's first version and has no timestamp. Among changes with the same timestamp only the
    last is kept, and a recurring status starts a new period. Orders without changes skip the sort.
    """
    changes_df = drop_null_keys(changes_df, ORDERS.key).select(
        "order_id", "order_status", "changed_at", "change_id"
    )
    changed_ids_df = changes_df.select("order_id").distinct()
    snapshot_df = orders_df.selectExpr(
        "order_id", "order_status", "cast(NULL AS timestamp_ntz) AS changed_at"
    )
    versions_df = snapshot_df.join(changed_ids_df, "order_id", "left_semi").union(
        get_latest_records(changes_df, ["order_id", "changed_at"], ["change_id"]).drop(
            "change_id"
        )
    )
    transitions_df = (
        RangePartitionedWindow(versions_df, ["order_id"], ["changed_at"], ranges)
        .scan(previous=previous_non_null("struct(order_status)"))
        .filter(
            "previous IS NULL OR previous.order_status IS DISTINCT FROM order_status"
        )
        .drop("previous")
    )
    periods_df = RangePartitionedWindow(
        transitions_df, ["order_id"], ["changed_at"], ranges
    ).scan(earlier_periods=sum_preceding("1"), valid_to=next_non_null("changed_at"))
    unchanged_df = anti_join_by_key(snapshot_df, changed_ids_df, ORDERS.key)
    return periods_df.unionByName(unchanged_df, allowMissingColumns=True).selectExpr(
        "order_id",
        "int(coalesce(earlier_periods, 0) + 1) AS version_no",
        "order_status",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def get_categories_at_sale(
    items_df: DataFrame,
    products_df: DataFrame,
    product_changes_df: DataFrame,
    ranges: int | None = None,
) -> DataFrame:
    """Return each item's product category as of the item's creation, along with the current category.

    Items created before the first catalogue change, usually the majority, bypass the as-of join.
    """
    changes_df = drop_null_keys(product_changes_df, PRODUCTS.key)
    versions_df = get_latest_records(
        changes_df, ["product_id", "changed_at"], ["change_id"]
    ).select("product_id", "changed_at", "product_category_name")
    items_df = items_df.select(*ITEMS.key, "created_at")
    first_changed_at = changes_df.selectExpr("string(min(changed_at))").first()[0]
    is_recent = (
        f"created_at >= TIMESTAMP_NTZ '{first_changed_at}'"
        if first_changed_at
        else "false"
    )
    recent_df = as_of_join(
        items_df.filter(is_recent),
        versions_df,
        "product_id",
        "created_at",
        "changed_at",
        ranges,
    )
    current_df = apply_changes(products_df, changes_df, PRODUCTS.key).selectExpr(
        "product_id", "product_category_name AS category_now"
    )
    catalogue_df = current_df.join(
        products_df.selectExpr("product_id", "product_category_name AS at_start"),
        "product_id",
        "left",
    )
    all_items_df = recent_df.unionByName(
        items_df.filter(f"created_at IS NULL OR NOT {is_recent}"),
        allowMissingColumns=True,
    )
    return (
        lookup_join(all_items_df, catalogue_df, "product_id", "left")
        .selectExpr(
            *ITEMS.key,
            "if(version IS NULL, at_start, version.product_category_name) AS category_then",
            "category_now",
        )
        .selectExpr("*", "category_then IS DISTINCT FROM category_now AS recategorised")
    )
