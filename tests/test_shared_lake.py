"""Tests for jobs that share a lake: concurrent writers, successive loads and downstream models."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime
from threading import Barrier
from unittest.mock import patch

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.operators.versions import apply_changes, sharing_changes
from tallyhouse.plans.models import AnalyticsSchema
from tallyhouse.plans.partitions import DailyOrders
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.tables import ORDERS, PAYMENT_CHANGES, PAYMENTS
from tests.example_shop import INNER_JOIN_MART, TABLES
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    create_dataframe,
    count_scanned_rows,
    create_shop,
    stopping,
    write_parquet,
)

LEDGER_SCHEMA = "order_id string, amount int"
DAYS = [date(2017, 1, day) for day in (5, 6, 7)]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))

    def try_commit(writer_id):
        with suppress(ConcurrentWriteError):
            folder.create_json("commit.json", writer_id)
            return writer_id

    with patch.object(folder, "has", return_value=False), ThreadPoolExecutor(8) as pool:
        successful_writers = [
            writer_id for writer_id in pool.map(try_commit, range(1, 9)) if writer_id
        ]
    assert successful_writers == [folder.read_json("commit.json")]


def test_concurrent_runs_succeed_despite_warehouse_write_conflicts(spark, lake):
    loader = DailyOrders(lake)
    barrier = Barrier(len(DAYS), timeout=120)
    original_write = KeyedTable._write

    def write_with_conflict(table, previous_commit, *args):
        if previous_commit.number == 1:
            barrier.wait()
        return original_write(table, previous_commit, *args)

    with patch.object(KeyedTable, "_write", write_with_conflict):
        loader.load_separately(create_shop(spark, TABLES), DAYS)
    loaded_days_df = loader.stored_by_day(DAYS[-1]).filter("successful_runs > 0")
    assert to_multiset(loaded_days_df) == to_multiset(
        [(DAYS[0], 2, 2, 1), (DAYS[1], 1, 1, 1), (DAYS[2], 1, 1, 1)]
    )
    assert to_multiset(loader.history().select("run_id", "run_status")) == to_multiset(
        (n, "success") for n in (1, 2, 3)
    )


def test_failed_daily_load_does_not_block_other_days(spark, lake):
    loader = DailyOrders(lake)
    original_load = loader._load

    def fail_on_first_day(orders_df, days):
        if days == DAYS[:1]:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_load(orders_df, days)

    with patch.object(loader, "_load", fail_on_first_day), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        loader.load_separately(create_shop(spark, TABLES), DAYS, at_once=2)
    expected_statuses = zip(
        map(str, DAYS), ["failure", "success", "success"], strict=True
    )
    assert to_multiset(loader.history().select("day_key", "run_status")) == to_multiset(
        expected_statuses
    )


def test_rewrite_preserves_both_batches_when_concurrent_writer_replaces_its_files(
    spark, lake
):
    slow_writer, fast_writer = (
        lake.keyed_table("warehouse", "ledger", ["order_id"]) for _ in range(2)
    )
    slow_writer.replace(create_dataframe(spark, LEDGER_SCHEMA, [("o1", 1)]))
    original_snapshot = slow_writer._snapshot

    def snapshot_after_concurrent_upsert(*args):
        fast_writer.upsert(create_dataframe(spark, LEDGER_SCHEMA, [("o3", 3)]))
        return original_snapshot(*args)

    with patch.object(slow_writer, "_snapshot", snapshot_after_concurrent_upsert):
        assert (
            slow_writer.upsert(create_dataframe(spark, LEDGER_SCHEMA, [("o2", 2)])) == 1
        )
    assert to_multiset(slow_writer.read()) == to_multiset(
        [("o1", 1), ("o2", 2), ("o3", 3)]
    )


def test_failed_write_preserves_uncommitted_files_of_concurrent_writer(spark, lake):
    successful_writer = lake.dataset("bronze", "ledger")
    failing_writer = lake.dataset("bronze", "ledger")
    original_commit = successful_writer._commits.create_json

    def commit_after_concurrent_failure(*args):
        with stopping(failing_writer._commits, "create_json"):
            failing_writer.replace(create_dataframe(spark, LEDGER_SCHEMA, [("o2", 2)]))
        original_commit(*args)

    with patch.object(
        successful_writer._commits, "create_json", commit_after_concurrent_failure
    ):
        successful_writer.replace(create_dataframe(spark, LEDGER_SCHEMA, [("o1", 1)]))
    assert (
        to_multiset(successful_writer.read())
        == to_multiset(spark.read.parquet(successful_writer.path))
        == to_multiset([("o1", 1)])
    )


def test_empty_shared_change_feed_is_noop(spark):
    base_df = create_dataframe(spark, PAYMENTS, [("o1", 1), (None, 1)] * 2)
    changes_df = create_dataframe(spark, PAYMENT_CHANGES, [])
    with sharing_changes(changes_df, PAYMENTS.key):
        assert to_multiset(
            apply_changes(base_df, changes_df, PAYMENTS.key)
        ) == to_multiset(base_df)


def test_catalog_reads_keyed_table_in_place_and_reflects_later_writes(spark, lake):
    table = lake.warehouse(PAYMENTS)
    schema = CatalogSchema.scratch(spark)
    table.replace(
        create_dataframe(spark, PAYMENTS, [("o1", n, "old") for n in range(20)])
    )
    schema.register(lake.layer("warehouse"), [PAYMENTS])
    steps = [
        lambda: table.upsert(
            create_dataframe(spark, PAYMENTS, [("o1", 1, "new"), ("o2", 1, "new")])
        ),
        lambda: table.delete(create_dataframe(spark, PAYMENTS, [("o1", 1), ("o1", 2)])),
        lambda: table.upsert(
            create_dataframe(spark, PAYMENTS, [("o1", 2, "back"), ("o2", 1)])
        ),
        table.compact,
    ]
    for step in steps:
        step()
        spark.catalog.refreshTable(schema.qualified(f"{PAYMENTS.name}_files"))
        assert to_multiset(schema.read(PAYMENTS)) == to_multiset(table.read())
    assert Folder(spark, schema.location).names() == []


def test_catalog_scans_keyed_table_snapshot_once(spark, lake):
    table = lake.warehouse(PAYMENTS)
    schema = CatalogSchema.scratch(spark)
    table.replace(
        create_dataframe(spark, PAYMENTS, [("o1", n, "old") for n in range(1000)])
    )
    table.upsert(
        create_dataframe(spark, PAYMENTS, [("o1", 1, "new"), ("o2", 1, "new")])
    )
    schema.register(lake.layer("warehouse"), [PAYMENTS])
    assert 1000 < count_scanned_rows(spark, schema.read(PAYMENTS).collect) < 1010


@pytest.mark.parametrize("registered_after", range(4))
def test_catalog_preserves_null_and_duplicate_keys_regardless_of_registration_time(
    spark, lake, registered_after
):
    table = lake.warehouse(PAYMENTS)
    schema = CatalogSchema.scratch(spark)
    unchanged_rows = [
        (None, 1, "old"),
        ("o1", None, "old"),
        ("o1", 1, "old"),
        ("", 1, None),
    ] * 2
    incoming_rows = [(None, 1, "new"), ("o2", 1, "new")]
    steps = [
        lambda: table.create_if_missing(PAYMENTS.schema),
        lambda: table.replace(create_dataframe(spark, PAYMENTS, [])),
        lambda: table.replace(
            create_dataframe(spark, PAYMENTS, unchanged_rows + [("o2", 1, "old")] * 2)
        ),
        lambda: table.merge(create_dataframe(spark, PAYMENTS, incoming_rows)),
    ]
    for step_index, step in enumerate(steps):
        step()
        if step_index == registered_after:
            schema.register(lake.layer("warehouse"), [PAYMENTS])
    spark.catalog.refreshTable(schema.qualified(f"{PAYMENTS.name}_files"))
    assert to_multiset(
        schema.read(PAYMENTS).select(PAYMENTS.columns[:3])
    ) == to_multiset(unchanged_rows + incoming_rows)


def test_models_accept_source_tables_with_string_timestamps(spark, lake):
    for spec, rows in TABLES.items():
        lake.dataset("source", spec.name).replace(create_dataframe(spark, spec, rows))
    schema = AnalyticsSchema.over(lake.layer("source"), lake, "over_text")
    schema.build("sales_by_category")
    assert to_multiset(schema.target.table("sales_by_category").read()) == to_multiset(
        INNER_JOIN_MART
    )


def test_custom_table_loads_all_columns_to_bronze_and_declared_columns_to_warehouse(
    lake, tmp_path
):
    write_parquet(
        tmp_path / "visits.parquet", ORDERS, [("o1", "c1", "new", "2017-01-05")]
    )
    schema_args = "--key order_id --columns order_purchase_timestamp order_id --times order_purchase_timestamp"
    main(
        f"load-query seen {tmp_path} --table visits {schema_args} --lake {lake.root}".split()
    )
    assert lake.open("bronze", "seen").read().columns == ORDERS.columns
    assert to_multiset(lake.open("warehouse", "seen", "public").read()) == to_multiset(
        [(datetime(2017, 1, 5), "o1")]
    )
    run_log_df = (
        lake.run_log("load_extract", *lake.run_ids("load_extract"))
        .read()
        .select("layer", "row_count")
    )
    assert to_multiset(run_log_df) == to_multiset([("bronze", 1), ("warehouse", 1)])
