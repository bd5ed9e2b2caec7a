"""Tests for the incremental jobs: batch sync, daily partition loads and mart refresh."""

import time
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.errors import InvalidKeysError
from tallyhouse.plans.partitions import PARTITION_COLUMN, DailyOrders
from tallyhouse.plans.queries import partition_backfill
from tallyhouse.plans.queries_sql import MART_INCREMENTAL_REFRESH_SQL
from tallyhouse.plans.refresh import CDC_TABLES, IncrementalMart
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.tables import (
    FEEDS,
    LOAD_RUNS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENT_CHANGES,
    PAYMENTS,
)
from tallyhouse.workspace import materialize
from tests.awkward import write_shop_tables
from tests.example_shop import INNER_JOIN_MART, TABLES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    count_scanned_rows,
    count_shuffled_rows,
    create_shop,
    stopping,
    write_parquet,
)

BATCHES = {
    1: [("a", 1), ("c", 1)],
    2: [("a", 2), ("d", 2), ("d", 2)],
    3: [("c", 3), ("d", None)],
    4: [(None, 4)],
}
SYNCED_ROWS = [("a", 1), ("b", 0), ("c", 3), ("d", None)]
LOAD_LOG = [
    (1, 2, True, 1, 1, 3),
    (2, 3, False, 0, 0, 3),
    (3, 2, True, 1, 1, 4),
    (4, 1, False, 0, 0, 4),
]


@pytest.fixture
def extracts(spark):
    rows = [
        (0, batch, "2018-09-03", key, 1, None, None, v)
        for batch, records in BATCHES.items()
        for key, v in records
    ]
    return create_dataframe(spark, PAYMENT_CHANGES, rows)


def assert_synced(sync):
    assert to_multiset(
        sync.table.read().select("order_id", "payment_value")
    ) == to_multiset(SYNCED_ROWS)
    assert to_multiset(sync.log.read().drop("table_name", "problem")) == to_multiset(
        LOAD_LOG
    )


def list_shuffle_files(spark):
    files = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {
        path
        for path in files.mkString("\n").splitlines()
        if "/shuffle_" in path and path.endswith(".data")
    }


def january(day):
    return date(2017, 1, day)


def get_order_days(loader):
    """Return sorted (order_id, day of month) pairs for the bronze table and for the warehouse table."""
    bronze_df = loader.bronze.read().selectExpr("order_id", f"day({PARTITION_COLUMN})")
    warehouse_df = loader.warehouse.read().selectExpr(
        "order_id", "day(order_purchase_timestamp)"
    )
    return sorted(map(tuple, bronze_df.collect())), sorted(
        map(tuple, warehouse_df.collect())
    )


@pytest.fixture
def orders(spark):
    return create_dataframe(spark, ORDERS, TABLES[ORDERS])


JANUARY_ORDERS = [("o1", 5), ("o2", 31), ("o4", 5), ("o5", 6), ("o6", 7)]


def test_backfill_matches_individual_daily_loads(spark, lake, orders):
    backfill_loader = DailyOrders(lake)
    daily_loader = DailyOrders(Lake.scratch(spark))
    backfill_loader.backfill(orders, date(2016, 9, 1), january(31))
    for day in (31, 5, 7, 8, 6, 5):
        daily_loader.load_day(orders, january(day))
    assert (
        get_order_days(backfill_loader)
        == get_order_days(daily_loader)
        == (JANUARY_ORDERS, JANUARY_ORDERS)
    )
    assert backfill_loader.pending_days(january(31)).isEmpty()
    (run_id,) = lake.run_ids(DailyOrders.JOB)
    log_df = lake.run_log(DailyOrders.JOB, run_id).read().select("layer", "row_count")
    assert to_multiset(log_df) == to_multiset([("bronze", 5), ("warehouse", 5)])


def test_backfill_reports_bronze_partition_of_each_order(spark, tmp_path):
    write_parquet(tmp_path / f"{ORDERS.name}.parquet", ORDERS, TABLES[ORDERS][:1])
    with patch("tallyhouse.plans.partitions.day_of", lambda column: lit(january(9))):
        report_df = partition_backfill(spark, str(tmp_path), january(1), january(31))
    assert to_multiset(report_df.select("order_id", PARTITION_COLUMN)) == to_multiset(
        [("o1", january(9))]
    )


def test_reloading_empty_day_clears_bronze_partition_but_keeps_warehouse_rows(
    lake, orders
):
    loader = DailyOrders(lake)
    loader.backfill(orders, january(1), january(31))
    loader.load_day(orders.filter("order_id NOT IN ('o5', 'o6')"), january(6))
    assert get_order_days(loader) == (
        [row for row in JANUARY_ORDERS if row[0] != "o5"],
        JANUARY_ORDERS,
    )


def test_load_day_rejects_dates_before_first_partition_and_duplicate_orders(
    lake, orders
):
    loader = DailyOrders(lake)
    with pytest.raises(ValueError, match="before the first partition"):
        loader.load_day(orders, date(2016, 12, 31))
    with pytest.raises(InvalidKeysError):
        loader.load_day(orders.union(orders), january(5))
    assert get_order_days(loader) == ([], [])


def test_catch_up_records_success_only_after_both_writes(spark, lake, orders):
    loader = DailyOrders(lake, first_day=january(4))
    runs = [
        (1, "2017-01-05", "success"),
        (2, "2017-01-05", "failure"),
        (3, "2017-01-06", "success"),
    ]
    loader.runs.replace(
        create_dataframe(spark, LOAD_RUNS, [*runs, (4, None, "success")])
    )
    with stopping(loader.warehouse, "merge"):
        loader.catch_up(orders, january(6))
    expected = [
        (january(4), "failure", 1, 0),
        (january(5), "failure", 3, 2),
        (january(7), None, 0, 1),
    ]
    assert to_multiset(loader.catch_up(orders, january(7))) == to_multiset(expected)
    assert loader.catch_up(orders, january(7)).isEmpty()
    assert get_order_days(loader) == ([("o1", 5), ("o4", 5), ("o6", 7)],) * 2


def test_killed_rerun_marks_completed_day_as_pending(lake, orders):
    loader = DailyOrders(lake, first_day=january(5))
    loader.load_day(orders, january(5))
    with patch.object(loader.warehouse, "merge", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        loader.load_day(orders, january(5))
    assert to_multiset(loader.pending_days(january(5))) == to_multiset(
        [(january(5), "started", 2)]
    )


def test_concurrent_loads_of_different_days_record_both_runs(lake, orders):
    slow_loader = DailyOrders(lake)
    fast_loader = DailyOrders(lake)
    original_load = slow_loader._load

    def load_after_concurrent_run(*args):
        fast_loader.load_day(orders, january(6))
        original_load(*args)

    with patch.object(slow_loader, "_load", load_after_concurrent_run):
        slow_loader.load_day(orders, january(5))
    runs_df = slow_loader.history().select("run_id", "day_key", "run_status")
    assert to_multiset(runs_df) == to_multiset(
        [(1, "2017-01-05", "success"), (2, "2017-01-06", "success")]
    )
    assert get_order_days(slow_loader) == ([("o1", 5), ("o4", 5), ("o5", 6)],) * 2


def test_daily_load_scans_source_once(spark, lake):
    source_df = create_dataframe(spark, ORDERS, TABLES[ORDERS][:1]).withColumn(
        "order_id", expr("explode(sequence(1, 5000))")
    )
    day_expr = (
        "if(order_id = 1, '2017-01-05', concat('2017-01-0', 1 + 8 * (order_id % 2)))"
    )
    source_df = materialize(
        source_df.withColumn("order_purchase_timestamp", expr(day_expr))
    )
    assert (
        5000
        <= count_scanned_rows(
            spark, lambda: DailyOrders(lake).load_day(source_df, january(5))
        )
        < 5100
    )


def test_order_that_changes_partition_twice_is_not_duplicated(spark, lake, orders):
    loader = DailyOrders(lake)
    loader.backfill(orders, january(1), january(31))
    files_before = loader.bronze.read([january(5)]).inputFiles()
    changes = [
        (n, n, f"2018-09-0{n}", "o5", "c4", "delivered", f"2017-01-1{n}")
        for n in (1, 2)
    ]
    first_report_df = loader.rerun_changed(
        orders, create_dataframe(spark, ORDER_CHANGES, changes[:1])
    )
    second_report_df = loader.rerun_changed(
        orders, create_dataframe(spark, ORDER_CHANGES, changes)
    )
    assert to_multiset(first_report_df) == to_multiset(
        [(january(6), 1, 0, 0), (january(11), 0, 1, 1)]
    )
    assert to_multiset(second_report_df) == to_multiset(
        [(january(11), 1, 0, 0), (january(12), 0, 1, 1)]
    )
    assert (
        get_order_days(loader)
        == ([(order, 12 if order == "o5" else day) for order, day in JANUARY_ORDERS],)
        * 2
    )
    assert loader.bronze.read([january(5)]).inputFiles() == files_before


def test_refresh_rewrites_only_affected_month_partitions(spark, lake):
    mart = IncrementalMart(lake, create_shop(spark, TABLES))
    mart.build()
    files_before = mart.totals.read(["2017-01"]).inputFiles()
    changes = {
        ORDERS: create_dataframe(
            spark,
            ORDER_CHANGES,
            [(1, 1, "2018-09-03", "o7", "c6", "delivered", "2016-10-01")],
        )
    }
    assert sorted(mart.refresh(changes)) == ["2016-09", "2016-10"]
    assert mart.refresh(changes) == mart.refresh({}) == []
    assert mart.refresh(
        {
            PAYMENTS: create_dataframe(
                spark, PAYMENT_CHANGES, [(1, 1, "2018-09-03", "o7", 1)]
            )
        }
    ) == ["2016-10"]
    assert to_multiset(mart.read()) == to_multiset(
        [("2016-10", "books", None, 1, None), INNER_JOIN_MART[1]]
    )
    assert mart.totals.read(["2017-01"]).inputFiles() == files_before


def test_large_refresh_avoids_snapshot_shuffle_and_prunes_unused_columns(spark, lake):
    tables = {
        spec: create_dataframe(spark, spec, rows[:1]) for spec, rows in TABLES.items()
    }
    for spec in CDC_TABLES:
        tables[spec] = tables[spec].withColumn(
            "order_id", expr("explode(sequence(1, 30000))")
        )
    mart = IncrementalMart(lake, Shop(FrameSource(tables)))
    mart.build()
    cancelled_df = create_dataframe(
        spark,
        ORDER_CHANGES,
        [(n, 1, "2018-09-03", str(n), "c1", "canceled") for n in range(1, 301)],
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: mart.refresh({ORDERS: cancelled_df}))
        < 30_000
    )
    assert to_multiset(mart.read()) == to_multiset(
        [("2017-01", "home", 297_000, 29_700, 10)]
    )
    assert mart.bases[ORDERS].read().columns == [
        "order_id",
        "order_status",
        "order_purchase_timestamp",
    ]


def test_refresh_supports_snapshot_stored_with_all_columns(spark, lake):
    shop = create_shop(spark, TABLES)
    for spec in CDC_TABLES:
        lake.dataset("silver", f"{spec.name}_snapshot", sorted_by="order_id").replace(
            shop.read(spec)
        )
    mart = IncrementalMart(lake, shop)
    assert mart.refresh(
        {
            ORDERS: create_dataframe(
                spark, ORDER_CHANGES, [(1, 1, "2018-09-03", "o7", "c6", "canceled")]
            )
        }
    )
    assert to_multiset(mart.read()) == to_multiset([INNER_JOIN_MART[1]])


def test_out_of_order_and_interrupted_refreshes_match_full_rebuild(
    spark, lake, tmp_path
):
    data_dir = write_shop_tables(tmp_path / "shop", seed=2)
    shop = Shop.at(spark, data_dir)

    def read_batches(batch_numbers):
        return {
            spec: shop.read(FEEDS[spec]).filter(f"batch_no IN {batch_numbers}")
            for spec in CDC_TABLES
        }

    mart = IncrementalMart(lake, shop)
    mart.refresh(read_batches((5, 6)))
    with stopping(mart.totals, "replace_partitions"):
        mart.refresh(read_batches((1, 2)))
    IncrementalMart(lake, shop).refresh(read_batches((3, 4, 5)))
    assert_matches_sql(mart.read(), data_dir, MART_INCREMENTAL_REFRESH_SQL)
