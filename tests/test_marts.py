import pytest

from tallyhouse.marts import reconciliation, revenue, sales, trends
from tallyhouse.tables import ITEMS, ORDERS
from tests.example_shop import (
    INNER_JOIN_MART,
    LEFT_JOIN_MART,
    TABLES,
    with_purchase_time,
)
from tests.support import to_multiset, create_shop


@pytest.fixture(scope="module")
def shop(spark):
    return create_shop(spark, TABLES)


@pytest.mark.parametrize(
    ("variant", "expected"), [("inner", INNER_JOIN_MART), ("left", LEFT_JOIN_MART)]
)
def test_mart_is_identical_with_and_without_fact_table(shop, variant, expected):
    fact_df = sales.fact_sales(shop, variant)
    dimension_df = sales.dim_products(shop, variant)
    totals_df = sales.aggregate_category_totals(
        sales.aggregate_bills_from_fact(fact_df), dimension_df
    )
    assert to_multiset(sales.build_monthly_mart(shop, variant)) == to_multiset(expected)
    assert to_multiset(sales.format_mart(totals_df, variant)) == to_multiset(expected)


def test_left_join_fact_adds_only_orders_without_items_or_payments(shop):
    inner_rows = to_multiset(sales.fact_sales(shop, "inner"))
    left_rows = to_multiset(sales.fact_sales(shop, "left"))
    assert inner_rows.total() == 11
    assert inner_rows <= left_rows
    assert sorted(row[0] for row in (left_rows - inner_rows).elements()) == ["o3", "o5"]


def test_missing_purchase_time_forms_null_group_only_in_inner_join_mart(spark):
    shop = create_shop(spark, with_purchase_time("o7", ""))
    assert (None, "books", 12.5, 1, 12.5) in to_multiset(
        sales.build_monthly_mart(shop, "inner")
    )
    assert to_multiset(sales.build_monthly_mart(shop, "left")) == to_multiset(
        LEFT_JOIN_MART[1:]
    )


def test_pivot_zero_fills_category_sold_only_outside_report_months(shop):
    pivot = {
        row.category: row.asDict()
        for row in sales.pivot_bills_by_month(sales.build_monthly_mart(shop)).collect()
    }
    zeros = dict.fromkeys(sales.REPORT_MONTHS, 0)
    assert len(zeros) == 23
    assert pivot == {
        "books": {"category": "books", **zeros},
        "home": {"category": "home", **zeros, "2017-01": 3},
    }


def test_subtotals_count_order_with_multiple_bills_once(shop):
    assert to_multiset(
        trends.compute_subtotals(shop).filter("level = 'all'")
    ) == to_multiset([("all", None, None, 77.5, 4, 3)])


def test_subtotals_include_grand_total_for_empty_input(spark):
    assert to_multiset(trends.compute_subtotals(create_shop(spark, {}))) == to_multiset(
        [("all", None, None, None, 0, 0)]
    )


def test_allocation_counts_each_payment_once(shop):
    expected = [
        ("2016-09", "books", 12.5, 1),
        ("2017-01", "home", 35.0, 4),
        ("2017-01", None, 8.0, 2),
    ]
    assert to_multiset(revenue.allocated_sales(shop)) == to_multiset(expected)


def test_orders_are_assigned_first_matching_exclusion_reason(shop):
    outcomes_df = (
        reconciliation.summarize_exclusions(shop).groupBy("outcome").sum("order_count")
    )
    exclusion_counts = dict.fromkeys(
        ["not_delivered", "no_items", "no_payments", "no_category"], 1
    )
    assert dict(outcomes_df.collect()) == {"included": 3, **exclusion_counts}


def test_product_starting_exactly_at_abc_threshold_gets_lower_class(spark):
    prices = {"a": 160, "b": 30, "c": 5, "d": 5, "e": 0}
    items = [("o1", 1, product, "s1", None, price) for product, price in prices.items()]
    classes_df = revenue.abc_classes(
        create_shop(spark, {ORDERS: [("o1", "c1", "delivered")], ITEMS: items})
    )
    assert to_multiset(classes_df) == to_multiset(
        [
            ("a", 160, 1, 0.8, "A"),
            ("b", 30, 2, 0.95, "B"),
            ("c", 5, 3, 0.975, "C"),
            ("d", 5, 4, 1.0, "C"),
        ]
    )
