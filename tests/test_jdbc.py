"""Tests for JDBC sources and sinks, using a Derby database embedded in the Spark JVM."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.errors import InvalidKeysError, LoadError
from tallyhouse.plans.medallion import LayeredBuild
from tallyhouse.plans.partitions import DailyOrders, read_orders_between
from tallyhouse.sources.jdbc import Database, DatabaseTable
from tallyhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION
from tests.example_shop import LEFT_JOIN_MART, TABLES
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    inject_task_failure,
    create_dataframe,
)

LEDGER_SCHEMA = "order_id string, position int, note string"
KEY_COLUMNS = ["order_id", "position"]
EXISTING_ROWS = [("o1", 1, "a"), ("o1", 2, ""), ("o2", 1, None)]


@pytest.fixture
def table(spark, database):
    table = database.table("Ledger", "shop", KEY_COLUMNS)
    table.replace(create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS))
    return table


def list_table_names(database):
    names_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return sorted(name for (name,) in names_df.collect())


def test_partitioned_read_balances_edge_case_and_skewed_keys_without_gaps_or_overlap(
    spark, database
):
    edge_case_keys = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "it's",
        "back\\slash",
        "é",
        "😀",
        "line\nbreak",
        "%",
    ]
    rows = [(key, n, None) for key in edge_case_keys for n in range(40)] + [
        ("hot", n, "x") for n in [None, *range(400)]
    ]
    table = database.table("ledger", key=KEY_COLUMNS)
    table.replace(create_dataframe(spark, LEDGER_SCHEMA, rows))
    partition_counts_df = table.read().groupBy(spark_partition_id()).count()
    assert to_multiset(table.read()) == to_multiset(rows)
    assert partition_counts_df.count() == database.connections
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(rows) / 4


@pytest.mark.parametrize("connections", [1, 2, 50])
def test_query_returns_each_row_once_for_any_connection_count(
    database, table, connections
):
    query = f'SELECT "order_id", "position" * 2 AS "twice" FROM {table.qualified} WHERE "position" > 0'
    result_df = replace(database, connections=connections).query(
        query, split_by=["twice"]
    )
    assert to_multiset(result_df) == to_multiset([("o1", 2), ("o1", 4), ("o2", 2)])


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def jvm_zone(request, spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_zone")
def test_database_preserves_wall_clock_timestamps(spark, database):
    timestamps = [
        "2017-01-01 00:00:00.000001",
        "2017-07-01 23:59:59.5",
        "2017-11-05 01:30:00.25",
    ]
    table = database.table("times")
    table.replace(
        create_dataframe(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    )
    stored_df = database.query(
        f'SELECT "at", CAST("at" AS VARCHAR(30)) AS "shown" FROM {table.qualified}'
    )
    assert to_multiset(stored_df) == to_multiset(
        (datetime.fromisoformat(ts), ts) for ts in timestamps
    )


def test_upsert_matches_keys_exactly_and_is_idempotent(spark, table):
    batch = [("o1", 1, None), ("o2 ", 1, "padded"), ("O2", 1, "upper")]
    for _ in range(2):
        assert table.upsert(create_dataframe(spark, LEDGER_SCHEMA, batch)) == 3
        assert to_multiset(table.read()) == to_multiset(batch + EXISTING_ROWS[1:])


def test_upsert_without_key_replaces_all_rows(spark, table):
    replace(table, key=()).upsert(
        create_dataframe(spark, LEDGER_SCHEMA, [("o9", 1, "x")] * 2)
    )
    assert to_multiset(table.read()) == to_multiset([("o9", 1, "x")] * 2)


def test_rejected_and_failed_loads_preserve_target_and_leave_no_staging_table(
    spark, database, table
):
    database.execute(f'ALTER TABLE {table.qualified} ADD CHECK ("position" > 0)')
    with pytest.raises(InvalidKeysError):
        table.upsert(create_dataframe(spark, LEDGER_SCHEMA, [("o1", 1, "x")] * 2))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.merge(
            inject_task_failure(
                create_dataframe(spark, LEDGER_SCHEMA, [("o1", 1, "x")])
            ),
            row_count=1,
        )
    # Deleting the first row succeeds and must be rolled back when inserting the second row fails.
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.upsert(
            create_dataframe(spark, LEDGER_SCHEMA, [("o1", 1, "x"), ("o1", -1, "x")])
        )
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)
    assert list_table_names(database) == ["Ledger"]


def test_staging_is_reloaded_when_task_retry_duplicates_rows(spark, table, monkeypatch):
    original_fill = DatabaseTable._fill
    duplicate_flags = iter([True, False, True, True, True])

    def fill_with_duplicates(staging, df):
        return original_fill(staging, df.union(df) if next(duplicate_flags) else df)

    monkeypatch.setattr(DatabaseTable, "_fill", fill_with_duplicates)
    table.upsert(create_dataframe(spark, LEDGER_SCHEMA, [("o3", 1, "x")]))
    with pytest.raises(LoadError, match="staging"):
        table.upsert(create_dataframe(spark, LEDGER_SCHEMA, [("o4", 1, "x")]))
    assert to_multiset(table.read()) == to_multiset([*EXISTING_ROWS, ("o3", 1, "x")])


def test_daily_read_samples_only_that_day_and_explicit_bounds_skip_sampling(
    spark, database
):
    database.create_tables([ORDERS])
    database.warehouse(ORDERS).upsert(create_dataframe(spark, ORDERS, TABLES[ORDERS]))
    day = date(2017, 1, 5)
    with patch.object(
        Database, "_even_cuts", autospec=True, side_effect=Database._even_cuts
    ) as sampling_spy:
        assert to_multiset(
            read_orders_between(database, day, day).select("order_id")
        ) == to_multiset([("o1",), ("o4",)])
        partitioned_df = database.scan(
            database.warehouse(ORDERS).qualified, ORDERS.key, cuts=[("o3",), ("o6",)]
        )
    assert [database.count(call.args[1]) for call in sampling_spy.call_args_list] == [2]
    assert to_multiset(
        partitioned_df.groupBy(spark_partition_id()).count()
    ) == to_multiset([(0, 2), (1, 3), (2, 2)])


@pytest.mark.parametrize(
    ("key", "enforce_keys", "enforced"),
    [(["position"], None, True), (KEY_COLUMNS, None, False), (KEY_COLUMNS, True, True)],
)
def test_created_table_enforces_key_when_compared_exactly_or_requested(
    spark, database, key, enforce_keys, enforced
):
    table = replace(database, enforce_keys=enforce_keys).table("ledger", key=key)
    duplicates_df = create_dataframe(spark, LEDGER_SCHEMA, EXISTING_ROWS[:1] * 2)
    table.create_if_missing(duplicates_df.schema)
    with (
        pytest.raises(Py4JJavaError, match="duplicate key")
        if enforced
        else nullcontext()
    ):
        table.merge(duplicates_df)


def test_declared_table_populates_audit_columns_on_external_inserts(database):
    database.create_tables([PRODUCTS, ORDERS, ITEMS])
    for spec, key_values in {
        PRODUCTS: "'p'",
        ORDERS: "'o'",
        ITEMS: "'o', 1, 'p', 's'",
    }.items():
        columns = ", ".join(map(database.quote, spec.key))
        database.execute(
            f"INSERT INTO {database.warehouse(spec).qualified} ({columns}) VALUES ({key_values})"
        )
    assert None not in database.read(ITEMS).select(*ITEMS.audit_columns).first()


def test_declared_tables_enforce_foreign_keys_and_serve_as_pipeline_sources(
    spark, lake, database
):
    specs = [TRANSLATION, PRODUCTS, ORDERS, ITEMS, PAYMENTS]
    database.create_tables(specs)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.warehouse(ITEMS).upsert(create_dataframe(spark, ITEMS, TABLES[ITEMS]))
    database.create_tables(specs)
    for spec in specs:
        database.warehouse(spec).upsert(create_dataframe(spark, spec, TABLES[spec]))

    gold_table = LayeredBuild(database, lake).run(
        database.table("sales_values_by_category", "gold")
    )
    assert to_multiset(gold_table.read()) == to_multiset(LEFT_JOIN_MART)

    loader = DailyOrders(lake, replace(database, default_schema="warehouse"))
    loader.load_day(database.read(ORDERS), date(2017, 1, 5))
    loaded_df = loader.warehouse.read().select("order_id", "order_purchase_timestamp")
    assert to_multiset(loaded_df) == to_multiset(
        [("o1", datetime(2017, 1, 5, 10)), ("o4", datetime(2017, 1, 5, 11))]
    )
