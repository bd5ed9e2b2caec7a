"""Scalability tests for scan pruning, broadcast limits and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    expr,
    input_file_name,
    spark_partition_id,
)

from tallyhouse.cli import STREAMS
from tallyhouse.functions.queries import filter_day
from tallyhouse.functions.times import within_days
from tallyhouse.learning import recommend
from tallyhouse.marts import revenue, sales, trends
from tallyhouse.operators.joins import (
    fan_out_join,
    lookup_join,
    build_bucketed_grids_sql,
)
from tallyhouse.operators.ordered import RangePartitionedWindow
from tallyhouse.operators.versions import apply_changes
from tallyhouse.plans import history, queries_sql
from tallyhouse.plans.refresh import IncrementalMart
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.tables import (
    ITEM_CHANGES,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCT_CHANGES,
)
from tallyhouse.workspace import materialize
from tests.example_shop import TABLES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    create_dataframe,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
)

# Make Spark treat small tables as large: disable auto-broadcast, use many partitions and split skewed ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def shop(spark, folders):
    return Shop.at(spark, folders["usual"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "xxhash64(id) AS v"
    )


def get_max_partition_fraction(df, partition_expr):
    sizes = [
        size
        for _, size in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_mart_pushes_down_filters_prunes_columns_and_avoids_python_udfs(shop):
    plan = get_executed_plan(sales.build_monthly_mart(shop))
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search(
        "customer_id|seller_id|price|payment_type|product_weight_g", plan
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("as_if_large")
def test_mart_does_not_force_broadcast_joins(shop):
    assert "Broadcast" not in get_executed_plan(sales.build_monthly_mart(shop))


def test_mart_aggregates_forty_billion_fact_rows_without_materializing_them(spark):
    tables = {
        spec: create_dataframe(spark, spec, rows[:1]) for spec, rows in TABLES.items()
    }
    for spec in (ITEMS, PAYMENTS):
        tables[spec] = tables[spec].withColumn(
            spec.key[1], expr("explode(sequence(1, 200000))")
        )
    assert to_multiset(
        sales.build_monthly_mart(Shop(FrameSource(tables)))
    ) == to_multiset([("2017-01", "home", 4e11, 1, 4e11)])


def test_date_filter_is_pushed_down_to_files_and_databases(spark, folders, database):
    table = database.table("orders", key=["order_purchase_timestamp"])
    table.replace(create_dataframe(spark, ORDERS, TABLES[ORDERS]))
    day = date(2017, 11, 24)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for df in (
            filter_day(spark, folders["usual"]),
            table.read().filter(within_days(table.key[0], day, day)),
        ):
            assert (
                "GreaterThanOrEqual(order_purchase_timestamp,2017-11-24)"
                in get_executed_plan(df)
            )


def test_partition_pruning_applies_across_appends(spark, lake):
    dataset = lake.dataset("bronze", "parts", partition_by="part")
    for _ in range(2):
        dataset.append(spark.range(6).selectExpr("id", "int(id % 3) AS part"))
    assert re.search(
        r"PartitionFilters: \[.*part#\d+ = 1",
        get_executed_plan(dataset.read().filter("part = 1")),
    )


def test_small_upsert_does_not_rewrite_or_shuffle_table(spark, lake):
    table = lake.keyed_table("warehouse", "big", ["id"])
    table.replace(spark.range(100_000).selectExpr("id", "0 AS v"))
    snapshot_files = set(table.read().inputFiles())
    table.upsert(spark.range(5).selectExpr("id", "1 AS v"))
    assert snapshot_files < set(table.read().inputFiles())
    assert "hashpartitioning" not in get_executed_plan(table.read().filter("v = 1"))


def test_top_products_applies_group_limit_before_shuffle(shop):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(trends.get_top_products(shop)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_splits_hot_key_that_skews_plain_join(hot_rows):
    max_df = hot_rows.groupBy("k").agg(F.max("v").alias("top"))
    plain_join_df, lookup_join_df = (
        df.filter("v <= top")
        for df in (hot_rows.join(max_df, "k"), lookup_join(hot_rows, max_df, "k"))
    )
    assert get_max_partition_fraction(plain_join_df, spark_partition_id()) > 1 / 3
    assert get_max_partition_fraction(lookup_join_df, spark_partition_id()) < 0.1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_limit", ["-1", "1g"])
def test_fan_out_join_distributes_single_key_across_tasks(spark, broadcast_limit):
    first_df, second_df = (
        spark.range(0, 900, 1, 1).selectExpr("int(id div 900) AS k", f"id AS {name}")
        for name in "ab"
    )
    joined_df = fan_out_join(
        create_dataframe(spark, "k int", [(0,)]), first_df, second_df, "k", tile_rows=30
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.15


@pytest.fixture
def spread_wide(spark):
    """Disable auto-broadcast and use 40 shuffle partitions, keeping Spark's default skew and coalescing thresholds."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        },
    ):
        yield


@pytest.mark.usefixtures("spread_wide")
def test_fan_out_join_splits_every_key_when_many_are_hot(spark):
    first_df, second_df = (
        spark.range(12 * 12_000).selectExpr("id div 12 AS k", f"id AS {name}")
        for name in "ab"
    )
    joined_df = fan_out_join(
        spark.range(12_000).toDF("k"), first_df, second_df, "k", tile_rows=2
    )
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("k")
        .agg(count_distinct("task").alias("tasks"))
    )
    assert joined_df.count() == 144 * 12_000
    assert task_counts_df.filter("tasks > 1").count() == 12_000


@pytest.mark.usefixtures("spread_wide")
def test_fact_view_distributes_large_order_across_tasks(spark):
    schema = CatalogSchema.scratch(spark)
    for spec in (ORDERS, ITEMS, PAYMENTS):
        seed_df = create_dataframe(spark, spec, TABLES[spec][:1])
        table_df = (
            seed_df
            if spec is ORDERS
            else seed_df.withColumn(spec.key[1], expr("explode(sequence(1, 5001))"))
        )
        schema.table(spec.name).replace(table_df)
    query = sales.build_fact_view_sql(
        spark, *(schema.qualified(spec.name) for spec in (ORDERS, ITEMS, PAYMENTS))
    )
    assert (
        get_max_partition_fraction(
            schema.publish_view("fact", query), spark_partition_id()
        )
        < 0.15
    )


def publish_fact_view(spark, *dfs):
    schema = CatalogSchema.scratch(spark)
    table_names = [spec.name for spec in (ORDERS, ITEMS, PAYMENTS)]
    for name, df in zip(table_names, dfs, strict=True):
        schema.table(name).replace(df)
    return schema.publish_view(
        "fact", sales.build_fact_view_sql(spark, *map(schema.qualified, table_names))
    )


def test_fact_view_shuffles_each_table_once_after_counting_child_rows(spark):
    dfs = [
        create_dataframe(spark, spec, [(f"o{n}",) for n in range(1000)])
        for spec in (ORDERS, ITEMS, PAYMENTS)
    ]
    assert (
        0
        < count_shuffled_rows(spark, publish_fact_view(spark, *dfs).collect)
        <= 2 * 1000 + 3 * 1000
    )


@pytest.mark.parametrize("slots", [1, 2**16])
def test_fact_view_matches_plain_join_regardless_of_grid_bucket_collisions(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("tallyhouse.operators.joins.GRID_SLOTS", slots)
    hot_key_sizes = {
        "wide": (110, 420),
        "tall": (420, 110),
        "stray": (210, 210),
        None: (210, 210),
    }
    sizes = (
        hot_key_sizes
        | {"unpaid": (2, 0), "bare": (0, 2), "": (1, 1)}
        | {f"o{n}": (2, 3) for n in range(30)}
    )
    orders_df = create_dataframe(
        spark, ORDERS, [(key,) for key in [*sizes, "tall", "o1"] if key != "stray"]
    )
    items_df = create_dataframe(
        spark,
        ITEMS,
        [
            (key, n // 2, f"p{n // 2}")
            for key, size in sizes.items()
            for n in range(size[0])
        ],
    )
    payments_df = create_dataframe(
        spark,
        PAYMENTS,
        [
            (key, n, None, None, n)
            for key, size in sizes.items()
            for n in range(size[1])
        ],
    )
    expected_df = (
        orders_df.join(items_df, "order_id")
        .join(payments_df, "order_id")
        .select(*sales.FACT_COLUMNS)
    )
    assert to_multiset(
        publish_fact_view(spark, orders_df, items_df, payments_df)
    ) == to_multiset(expected_df)
    grids_df = spark.sql(
        build_bucketed_grids_sql("{items}", "{payments}", "order_id"),
        items=items_df,
        payments=payments_df,
    )
    assert grids_df.count() == min(slots, 3)


@pytest.mark.usefixtures("spread_wide")
def test_recommendation_candidates_from_hot_pages_are_distributed_across_tasks(spark):
    customers_df = spark.range(200_000).selectExpr(
        "id AS customer_id", "'best' AS anchor", "40L AS depth"
    )
    rankings_df = spark.range(1, 65).selectExpr(
        "explode(array('best', NULL)) AS anchor", "id AS place", "id AS product_id"
    )
    candidates_df = recommend._generate_candidates(
        customers_df, rankings_df.selectExpr("*", "1D AS score")
    )
    assert (
        get_max_partition_fraction(
            candidates_df.filter("place > 32"), spark_partition_id()
        )
        < 0.15
    )


@pytest.mark.parametrize("name", ["live_mart", "status_counts", "payment_matches"])
def test_small_micro_batch_avoids_full_table_scans(spark, lake, folders, name):
    shop, (create_job, specs) = Shop.at(spark, folders["large"]), STREAMS[name]
    job = create_job(lake, shop)
    feeds = [shop.read(spec) for spec in specs]
    job.set_up()
    full_batch_df = materialize(job.prepare(job.transform(*feeds)))
    job.apply(full_batch_df, 0)
    small_batch_df = materialize(full_batch_df.limit(3))
    # The mart also looks up product categories in a dimension table that does not grow with sales volume.
    dimension_row_count = shop.products.count() if name == "live_mart" else 0
    assert (
        0
        < count_scanned_rows(spark, lambda: job.apply(small_batch_df, 1))
        - dimension_row_count
        < 0.1 * shop.orders.count()
    )


def test_small_incremental_refresh_avoids_full_table_scans(spark, lake, folders):
    shop = Shop.at(spark, folders["large"])
    mart = IncrementalMart(lake, shop)
    changes_df = shop.read(ORDER_CHANGES)
    mart.refresh({ORDERS: changes_df.filter("batch_no < 8")})
    small_batch_df = materialize(changes_df.filter("batch_no = 8").limit(3))
    stored_row_count = shop.orders.count() + shop.items.count() + shop.payments.count()
    assert (
        0
        < count_scanned_rows(spark, lambda: mart.refresh({ORDERS: small_batch_df}))
        < 0.1 * stored_row_count
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(lake, hot_rows):
    dataset = lake.dataset("bronze", "parts", partition_by="part")
    dataset.replace(hot_rows.selectExpr("v", "int(k % 20) AS part"))
    assert get_max_partition_fraction(dataset.read(), input_file_name()) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_sorted_across_multiple_range_partitions(hot_rows):
    assert (
        get_max_partition_fraction(
            RangePartitionedWindow(hot_rows, ["k"], ["v"]).rows, input_file_name()
        )
        < 0.1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", [sales.fact_sales, revenue.abc_classes])
def test_result_is_recomputed_identically_after_executor_loss(spark, shop, report):
    df = report(shop)
    expected = to_multiset(df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(df) == expected


def test_histories_match_reference_sql_when_hot_keys_span_many_range_partitions(
    spark, folders
):
    folder = folders["awkward"]
    shop = Shop.at(spark, folder)
    status_history_df = history.build_status_history(
        shop.orders, shop.read(ORDER_CHANGES), ranges=60
    )
    assert_matches_sql(status_history_df, folder, queries_sql.ORDER_STATUS_HISTORY_SQL)
    items_df = apply_changes(shop.items, shop.read(ITEM_CHANGES), ITEMS.key)
    categories_at_sale_df = history.get_categories_at_sale(
        items_df, shop.products, shop.read(PRODUCT_CHANGES), ranges=60
    )
    assert_matches_sql(
        categories_at_sale_df, folder, queries_sql.CATEGORY_AT_SALE_TIME_SQL
    )
