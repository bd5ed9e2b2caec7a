"""Analytics tests with hand-calculated expected results."""

from datetime import date

import pytest

from tallyhouse.analytics import baskets, fulfilment
from tallyhouse.tables import ITEMS, ORDERS, PRODUCTS, TRANSLATION
from tests.support import to_multiset, create_dataframe, create_shop


def order(purchased_at, delivered_at=None, estimated_delivery=None, status="delivered"):
    return (
        f"{purchased_at} {delivered_at} {estimated_delivery}",
        "c1",
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def test_lead_times_ignore_dst_gap_in_session_timezone(spark):
    orders = [
        order("2017-10-15", "2017-10-16", "2017-10-15"),
        order("2017-10-12", "2017-10-15"),
    ]
    (monthly_summary,) = fulfilment.summarize_delivery_times(
        create_dataframe(spark, ORDERS, [*orders, order("2017-10-02", "2017-10-01")])
    ).collect()
    assert tuple(monthly_summary) == (
        "2017-10",
        2,
        2.0,
        2.0,
        pytest.approx(2.8),
        1,
        1.0,
    )


def test_backlog_fills_date_gaps_and_ends_on_last_purchase_date(spark):
    orders = [
        order("2017-01-01", "2017-01-04 08:00:00", "2017-01-02"),
        order("2017-01-01", "2016-12-30"),
        order("2017-01-05", "2017-03-01", "2016-01-01", status=None),
        order("2017-01-09", status="canceled"),
    ]
    daily_counts = [(2, 1, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (1, 1, 1)]
    expected = [
        (date(2017, 1, day), *counts) for day, counts in enumerate(daily_counts, 1)
    ]
    assert to_multiset(
        fulfilment.compute_daily_backlog(create_dataframe(spark, ORDERS, orders))
    ) == to_multiset(expected)


@pytest.mark.parametrize(("orders", "frequent"), [(7000, True), (7001, False)])
def test_itemset_min_support_threshold_is_inclusive(spark, orders, frequent):
    items = [
        (f"o{n}", 1, product, "s1")
        for n in range(orders)
        for product in ("ab" if n < 7 else "a")
    ]
    lookup_rows = [("a", "a"), ("b", "b")]
    itemsets_df = baskets.mine_category_itemsets(
        create_shop(
            spark, {ITEMS: items, PRODUCTS: lookup_rows, TRANSLATION: lookup_rows}
        )
    )
    assert {row.categories for row in itemsets_df.collect()} == (
        {"a", "b", "a|b"} if frequent else {"a"}
    )
