"""Top-N product recommendations per customer.

A product's score is the fraction of customers who bought it, plus a bonus for co-purchases with the customer's
latest product (the anchor). The model is a set of ranked lists: one by popularity, and one per product with
co-purchases. For a customer who has bought m products, the top n are within the first m + n entries of their two
lists, so the results are exact without scoring every customer against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_distinct, expr

from tallyhouse.functions.text import exprs
from tallyhouse.learning.store import ModelStore, StoredModel
from tallyhouse.marts.orders import with_timestamps
from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.operators.ordered import RangePartitionedWindow, sum_preceding
from tallyhouse.operators.pairs import find_cooccurring_pairs
from tallyhouse.workspace import materialize

# Co-purchases only partly predict a customer's next order, so affinity is down-weighted, and smoothed towards zero
# for products with few orders.
CO_PURCHASE_WEIGHT = 0.1
PRIOR_ORDERS = 10


def get_purchase_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item for orders that have a customer and a purchase timestamp (`bought`)."""
    valid_orders = (
        with_timestamps(orders).select("order_id", "customer_id", "bought").dropna()
    )
    return lookup_join(items.select("order_id", "product_id"), valid_orders, "order_id")


def fit(store: ModelStore, history: DataFrame) -> StoredModel:
    """Build the ranked lists from the output of `get_purchase_history`. The popularity list has a null `anchor`."""
    customer_count = history.agg(count_distinct("customer_id")).scalar()
    buyer_counts = history.groupBy("product_id").agg(
        expr("count(DISTINCT customer_id) AS buyers")
    )
    popularity = materialize(
        buyer_counts.select(
            "product_id", (col("buyers") / customer_count).alias("score")
        )
    )
    co_purchases = find_cooccurring_pairs(history, "order_id", "product_id").selectExpr(
        f"""inline(array(
            struct(a AS anchor, b AS product_id, shared / (groups_a + {PRIOR_ORDERS}) AS affinity),
            struct(b AS anchor, a AS product_id, shared / (groups_b + {PRIOR_ORDERS}) AS affinity)))"""
    )
    entries = (
        lookup_join(co_purchases, popularity, "product_id")
        .selectExpr(
            "anchor", "product_id", f"score + {CO_PURCHASE_WEIGHT}D * affinity AS score"
        )
        .unionByName(popularity, allowMissingColumns=True)
        .selectExpr("*", "-score AS falling_score")
    )
    ranked = RangePartitionedWindow(
        entries, ["anchor"], ["falling_score", "product_id"]
    ).scan(ahead=sum_preceding("1"))
    return store.save(
        {},
        lists=ranked.selectExpr("anchor", "ahead + 1 AS place", "product_id", "score"),
    )


def recommend_products(
    model: StoredModel, history: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` highest-scoring products that each customer in `history` has not yet bought.

    The best sellers (the first page of the popularity list) are candidates for every customer. They are added after
    the other candidates have been aggregated to one row per customer, so they are never shuffled.
    """
    ranked_lists = model.table("lists")
    best_sellers = ranked_lists.filter(
        f"anchor IS NULL AND {_page_index_expr('place')} = 0"
    )
    profiles = materialize(
        _build_customer_profiles(history, best_sellers, top_n), "zstd"
    )
    purchased = history.select("customer_id", "product_id").distinct()
    unpurchased = _deduplicate_candidates(
        _generate_candidates(profiles, ranked_lists)
    ).join(purchased, ["customer_id", "product_id"], "left_anti")
    personalised = (
        _select_top_candidates(unpurchased, top_n)
        .groupBy("customer_id")
        .agg(_entries("0L").alias("personal"))
    )
    # A sort-merge join leaves the rows partitioned by customer, as the downstream aggregation and ranking require.
    candidates = (
        profiles.join(personalised.hint("merge"), "customer_id", "left")
        .withColumn("common", best_sellers.agg(_entries("place")).scalar())
        .selectExpr(
            "customer_id",
            "depth",
            "owned_places",
            "inline(concat(common, coalesce(personal, array())))",
        )
        .filter("place <= depth AND NOT array_contains(owned_places, place)")
    )
    return _select_top_candidates(_deduplicate_candidates(candidates), top_n)


def evaluate(
    recommendations: DataFrame, later_purchases: DataFrame
) -> dict[str, float | None]:
    """Compute the hit rate: among returning customers with recommendations, the fraction who bought one."""
    recommended = recommendations.groupBy("customer_id").agg(
        expr("collect_list(product_id) AS suggested")
    )
    customer_hits = (
        lookup_join(later_purchases, recommended, "customer_id")
        .groupBy("customer_id")
        .agg(expr("count_if(array_contains(suggested, product_id)) > 0 AS hit"))
    )
    metrics = customer_hits.selectExpr(
        "count(*) AS returning", "count_if(hit) AS hits", "avg(int(hit)) AS hit_rate"
    )
    return metrics.first().asDict()


def _build_customer_profiles(
    history: DataFrame, best_sellers: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's latest product, list `depth` for `top_n` new products, and purchased best-seller ranks."""
    return (
        history.join(
            broadcast(best_sellers.select("product_id", "place")), "product_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            *exprs(
                "max(struct(bought, product_id)).product_id AS anchor",
                f"count(*) + {top_n} AS depth",
                "collect_set(place) AS owned_places",
            )
        )
    )


def _entries(rank_expr: str) -> Column:
    return expr(f"collect_list(struct({rank_expr} AS place, product_id, score))")


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("customer_id", "product_id").agg(
        expr("max(score) AS score")
    )


def _select_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS suggestion_rank"
    return candidates.selectExpr(
        "customer_id", rank_expr, "product_id", "score"
    ).filter(f"suggestion_rank <= {top_n}")


def _generate_candidates(profiles: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Fetch each customer's top `depth` entries from their anchor list and the popularity list (minus its first page).

    Page sizes double, so even a customer with many purchases requests only a few pages. Any page can be a hot key
    requested by most customers, so the join is tiled by customer to handle skew.
    """
    requests = profiles.selectExpr(
        "*", f"explode(sequence(0, {_page_index_expr('depth')})) AS page"
    )
    pages = ranked_lists.selectExpr("*", f"{_page_index_expr('place')} AS page")
    is_best_seller_page = "wanted.anchor IS NULL AND wanted.page = 0"
    pages = pages.selectExpr(
        "struct(anchor, page) AS wanted", "place", "product_id", "score"
    )
    page_keys_expr = (
        "explode(array(struct(NULL AS anchor, page), struct(anchor, page))) AS wanted"
    )
    requests = requests.selectExpr(page_keys_expr, "customer_id", "depth")
    candidates = fan_out_join(
        pages.select("wanted").distinct(),
        requests.filter(f"NOT ({is_best_seller_page})"),
        pages,
        "wanted",
    )
    return candidates.filter("place <= depth")


def _page_index_expr(rank_expr: str) -> str:
    """Build SQL for a rank's page index. Page 0 holds ranks 1-32, and each later page doubles the total covered."""
    return f"length(bin(({rank_expr} - 1) div 16)) - 1"
