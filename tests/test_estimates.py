"""Tests that estimates and samples stay within their documented error bounds relative to exact results."""

import math

import numpy as np
import pytest

from tallyhouse.analytics import estimates, queries
from tallyhouse.analytics.queries_sql import CO_PURCHASE_PAIRS_SQL
from tallyhouse.plans.queries import order_sample
from tallyhouse.plans.sample import is_chosen, write_sample
from tallyhouse.sources.shop import Shop
from tallyhouse.sql_parts import CATEGORIES, DELIVERED_ORDERS, SUBTOTAL_LEVEL
from tests.support import to_multiset, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]


def test_approx_distinct_customers_within_five_percent_at_every_grouping_level(
    spark, folder
):
    exact_counts = fetch_sql_rows(
        folder,
        f"""SELECT {SUBTOTAL_LEVEL}, monthly, category, count(*), count(DISTINCT customer_id)
            FROM (FROM {DELIVERED_ORDERS} JOIN order_items USING (order_id) JOIN {CATEGORIES} USING (product_id)
                  WHERE customer_id IS NOT NULL AND monthly IS NOT NULL AND category IS NOT NULL)
            GROUP BY CUBE (monthly, category) HAVING count(*) > 0""",
    )
    approx_counts = {
        row[:4]: row[4]
        for row in queries.approx_distinct_customers(spark, folder).collect()
    }
    assert approx_counts == {
        row[:4]: pytest.approx(row[4], rel=0.05) for row in exact_counts
    }


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    monthly_values = fetch_sql_rows(
        folder,
        f"""SELECT monthly, list(paid::DOUBLE ORDER BY paid)
            FROM (SELECT monthly, order_id, sum(payment_value) AS paid
                  FROM {DELIVERED_ORDERS} JOIN order_payments USING (order_id) GROUP BY ALL)
            WHERE paid IS NOT NULL GROUP BY monthly""",
    )
    quantiles_by_month = {
        row.monthly: row
        for row in queries.approx_order_value_quantiles(spark, folder).collect()
    }
    assert len(quantiles_by_month) == len(monthly_values)
    for month, values in monthly_values:
        assert quantiles_by_month[month].order_count == len(values)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), quantiles_by_month[month][2:], strict=True
        ):
            min_rank = math.floor((quantile - 0.001) * len(values))
            max_rank = math.ceil((quantile + 0.001) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(report_df, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {
        product: estimate
        for product, estimate, total_units in report_df.collect()
        if total_units == total
    }
    assert {
        p for p, n in exact_counts.items() if n >= 0.005 * total
    } <= approx_counts.keys()
    assert all(
        exact_counts[p] >= 0.004 * total and abs(exact_counts[p] - n) <= 0.001 * total
        for p, n in approx_counts.items()
    )


def test_approx_top_products_finds_all_heavy_hitters(spark, folder):
    exact_counts = dict(
        fetch_sql_rows(
            folder, "SELECT product_id, count(*) FROM order_items GROUP BY ALL"
        )
    )
    assert_heavy_hitters(queries.approx_top_products(spark, folder), exact_counts)


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    # Put the near-threshold products first, where a lossy sketch could evict them.
    product_expr = "CASE WHEN id < 1500 THEN 'just' WHEN id < 2699 THEN 'nearly' ELSE string(id) END AS product_id"
    exact_counts = {"just": 1500, "nearly": 1199} | {
        str(n): 1 for n in range(2699, 300_000)
    }
    assert_heavy_hitters(
        estimates.find_frequent_products(
            spark.range(0, 300_000, 1, 5).selectExpr(product_expr)
        ),
        exact_counts,
    )


def test_centrality_matches_converged_power_iteration(spark, folder):
    edges = fetch_sql_rows(
        folder,
        f"SELECT product_a, product_b, pair_orders FROM ({CO_PURCHASE_PAIRS_SQL})",
    )
    actual = sorted(queries.product_centrality(spark, folder).collect())
    node_index = {
        product: n
        for n, product in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    assert [row.product_id for row in actual] == list(node_index)
    if not edges:
        return
    directed_edges = [
        (node_index[x], node_index[y], weight)
        for a, b, weight in edges
        for x, y in ((a, b), (b, a))
    ]
    src, dst, weights = map(np.array, zip(*directed_edges, strict=True))
    transition_probs = weights / np.bincount(src, weights)[src]
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(200):
        scores = 0.15 / len(node_index) + 0.85 * np.bincount(
            dst, scores[src] * transition_probs
        )
    assert [row.link_count for row in actual] == np.bincount(src).tolist()
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-3)


def test_sample_keeps_about_ten_percent_of_orders_with_all_child_rows(spark, folder):
    all_orders = fetch_sql_rows(
        folder,
        """SELECT order_id, order_status, (SELECT count(*) FROM order_items WHERE order_id = o.order_id),
                  (SELECT count(*) FROM order_payments WHERE order_id = o.order_id)
           FROM shop_orders o""",
    )
    sampled_orders = to_multiset(order_sample(spark, folder))
    assert sampled_orders <= to_multiset(all_orders)
    for status in {row[1] for row in all_orders}:
        total_count, sampled_count = (
            sum(row[1] == status for row in rows)
            for rows in (all_orders, sampled_orders)
        )
        assert abs(sampled_count - total_count / 10) <= 1.5 * math.sqrt(total_count)


def test_sample_preserves_referential_integrity_and_grows_with_rate(
    spark, lake, folders
):
    shop = Shop.at(spark, folders["usual"])
    sample = write_sample(shop, lake)

    def collect_ids(df, column="order_id"):
        return {value for (value,) in df.select(column).collect()}

    assert (
        collect_ids(sample.items) | collect_ids(sample.payments)
        <= collect_ids(sample.orders)
        < collect_ids(shop.orders.filter(is_chosen(0.2, 1)))
    )
    assert collect_ids(sample.orders) != collect_ids(
        shop.orders.filter(is_chosen(0.1, 2))
    )
    assert collect_ids(sample.products, "product_id") == collect_ids(
        sample.items, "product_id"
    ) & collect_ids(shop.products, "product_id")
    assert to_multiset(sample.translation) == to_multiset(shop.translation)
