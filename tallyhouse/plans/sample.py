"""A small, referentially consistent sample of the shop data for development and tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.marts.orders import item_totals, payment_totals
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION, TableSpec

_SAMPLE_BUCKETS = 2**40


def is_chosen(rate: float, seed: int) -> Column:
    """Return a deterministic sampling predicate that hashes the order ID and seed. A higher rate selects a superset."""
    if not 0 <= rate <= 1:
        raise ValueError("the rate must be between 0 and 1")
    return expr(
        f"pmod(xxhash64({int(seed)}L, order_id), {_SAMPLE_BUCKETS}) < {int(rate * _SAMPLE_BUCKETS)}"
    )


def write_sample(shop: Shop, lake: Lake, rate: float = 0.1, seed: int = 1) -> Shop:
    """Write the sampled orders and all their items, payments and products to the `sample` layer.

    The sampling predicate is also applied when scanning items and payments, so only sampled rows reach the join.
    """
    sample = Shop(lake.layer("sample"))
    is_sampled = is_chosen(rate, seed)

    def write_tables(tables: dict[TableSpec, DataFrame]) -> None:
        run_concurrently(
            lake.spark,
            lambda spec: lake.dataset("sample", spec.name).replace(tables[spec]),
            tables,
        )

    def filter_to_sampled_orders(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter(is_sampled), sample.orders, "order_id", "left_semi"
        )

    write_tables(
        {ORDERS: shop.orders.filter(is_sampled), TRANSLATION: shop.translation}
    )
    write_tables(
        {
            ITEMS: filter_to_sampled_orders(shop.items),
            PAYMENTS: filter_to_sampled_orders(shop.payments),
        }
    )
    write_tables({PRODUCTS: semi_join(shop.products, sample.items, "product_id")})
    return sample


def compute_order_sizes(shop: Shop) -> DataFrame:
    """Return each order's status, item count and payment count."""
    return (
        shop.orders.join(item_totals(shop.items), "order_id", "left")
        .join(payment_totals(shop.payments), "order_id", "left")
        .select("order_id", "order_status", "item_count", "payment_count")
        .fillna(0)
    )
