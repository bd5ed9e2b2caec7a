"""Market basket analysis. Each order ID in the items table is a basket, regardless of status or size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from tallyhouse.marts.sales import dim_products, with_category
from tallyhouse.operators.graph import connected_components, compute_pagerank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pairs import find_cooccurring_pairs
from tallyhouse.sources.shop import Shop
from tallyhouse.workspace import materialize


def co_purchase_edges(items: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders."""
    return find_cooccurring_pairs(items, "order_id", "product_id")


def compute_pair_lift(items: DataFrame) -> DataFrame:
    """Compute support counts and lift for each co-purchased product pair."""
    basket_count = items.agg(count_distinct("order_id")).scalar()
    return (
        co_purchase_edges(items)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            expr("double(pair_orders)")
            * basket_count
            / expr("double(orders_a) * orders_b"),
        )
    )


def assign_product_families(items: DataFrame) -> DataFrame:
    """Assign each sold product to a family: its connected component in the co-purchase graph.

    A product with no edges forms a family of size 1.
    """
    components = connected_components(co_purchase_edges(items)).toDF(
        "product_id", "family_id"
    )
    families = lookup_join(
        components,
        components.groupBy("family_id").agg(expr("count(*) AS family_size")),
        "family_id",
    )
    return (
        items.select("product_id")
        .distinct()
        .join(families, "product_id", "left")
        .selectExpr(
            "product_id", "coalesce(family_id, product_id) AS family_id", "family_size"
        )
        .fillna({"family_size": 1})
    )


def compute_product_pagerank(items: DataFrame) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting each edge by its order count."""
    edges = co_purchase_edges(items).selectExpr("a", "b", "shared AS weight")
    return compute_pagerank(edges).toDF("product_id", "link_count", "score")


def mine_category_itemsets(
    shop: Shop, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine all frequent itemsets of English category names using parallel FP-growth."""
    # Basket size is bounded by the category lookup table, regardless of the order's item count.
    baskets = materialize(
        with_category(shop.items, dim_products(shop))
        .filter("category IS NOT NULL")
        .groupBy("order_id")
        .agg(expr("collect_set(category) AS items"))
        .drop("order_id")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    # FPGrowth uses ceil(minSupport * basket_count). Subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / basket_count, 1.0))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr(
            "array_join(array_sort(items), '|') AS categories",
            "size(items) AS set_size",
            "freq AS order_count",
            f"freq / {basket_count} AS support",
        )
    )
