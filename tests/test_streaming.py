"""Check that streaming jobs match batch results in any arrival order and recover from failures between writes."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import STREAMS
from tallyhouse.errors import LoadError
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import ParquetSource, Shop
from tallyhouse.streaming import queries_sql
from tallyhouse.streaming.ingest import BronzeOrderVersions, PaymentFiles
from tallyhouse.streaming.orders import StalledOrdersJob
from tallyhouse.streaming.payments import OrderPaymentJoinJob
from tallyhouse.streaming.runner import build_batch_metadata, is_batch_pending
from tallyhouse.tables import ORDER_CHANGES, ORDERS, PAYMENT_CHANGES
from tests.awkward import write_shop_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    running_ahead,
    stopping,
    write_lines,
    write_parquet,
)

# For each job: its reference SQL, and the table attribute and method used for the last write of a micro-batch.
JOBS = {
    "order_versions": (queries_sql.STREAM_BRONZE_ORDERS_SQL, "versions", "append"),
    "live_orders": (queries_sql.STREAM_UPSERT_ORDERS_SQL, "table", "merge"),
    "status_counts": (queries_sql.STREAM_STATUS_COUNTS_SQL, "groups", "merge"),
    "stalled_orders": (queries_sql.STREAM_STALLED_ORDERS_SQL, "alerts", "replace"),
    "payment_windows": (queries_sql.STREAM_PAYMENT_WINDOWS_SQL, "windows", "merge"),
    "payment_matches": (queries_sql.STREAM_ORDER_PAYMENT_MATCH_SQL, "matches", "merge"),
    "live_mart": (queries_sql.STREAM_SALES_BY_CATEGORY_SQL, "totals", "replace"),
}


@pytest.fixture(scope="module")
def interrupted_run(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    folder = write_shop_tables(root / "shop", seed=3)

    def run_with_failures(name):
        (create_job, specs), (reference_sql, table_attr, write_method) = (
            STREAMS[name],
            JOBS[name],
        )
        lake = Lake(spark, str(root / name / "lake"))
        source = ParquetSource(spark, str(root / name / "inbox"))

        def prepare_run(chunk_index):
            for spec in specs:
                arrow_table = pq.read_table(f"{folder}/{spec.name}.parquet")
                shuffled_indices = random.Random(0).sample(
                    range(arrow_table.num_rows), arrow_table.num_rows
                )
                Path(source.path(spec)).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    arrow_table.take(shuffled_indices[chunk_index::3]),
                    f"{source.path(spec)}/{chunk_index}.parquet",
                )
            return create_job(lake, Shop.at(spark, folder)), [
                source.stream(spec) for spec in specs
            ]

        job, streams = prepare_run(0)
        with stopping(getattr(job, table_attr), write_method, once_done=True):
            job.drain(*streams)
        job, streams = prepare_run(1)
        with stopping(getattr(job, table_attr), write_method):
            job.drain(*streams)
        job, streams = prepare_run(2)
        assert_matches_sql(job.drain(*streams), folder, reference_sql)
        if hasattr(job, "set_aside"):
            null_key_sql = "SELECT DISTINCT * FROM order_changes WHERE order_id IS NULL"
            assert_matches_sql(job.set_aside.read(), folder, null_key_sql)

    with running_ahead(request, run_with_failures) as get_result:
        yield get_result


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_events_and_restarts_do_not_change_result(interrupted_run, name):
    interrupted_run(name=name)


def test_alerts_fire_on_event_time_and_clear_on_newer_version(spark, lake, tmp_path):
    source = ParquetSource(spark, str(tmp_path))

    def ingest_and_get_alerts(*rows):
        write_parquet(
            Path(source.path(ORDER_CHANGES)) / f"{rows[0][0]}.parquet",
            ORDER_CHANGES,
            rows,
        )
        return to_multiset(StalledOrdersJob(lake).drain(source.stream(ORDER_CHANGES)))

    assert not ingest_and_get_alerts(
        (1, 1, "2018-09-03", "o1"), (2, 1, "2018-09-17", "o2", None, "delivered")
    )
    expected_alerts = to_multiset(
        [("o1", None, datetime(2018, 9, 3), datetime(2018, 9, 17))]
    )
    assert (
        ingest_and_get_alerts(
            (3, 2, "2018-09-17 00:00:00.000001"),
            (4, 2, "2018-09-02", "o1", None, "canceled"),
        )
        == expected_alerts
    )
    assert not ingest_and_get_alerts((5, 3, "2018-09-04", "o1", None, "shipped"))


def test_late_arriving_first_order_version_retracts_payment_match(
    spark, lake, tmp_path
):
    source = ParquetSource(spark, str(tmp_path))

    def ingest_and_get_matches(filename, orders, payments):
        write_parquet(
            Path(source.path(ORDER_CHANGES)) / filename, ORDER_CHANGES, orders
        )
        write_parquet(
            Path(source.path(PAYMENT_CHANGES)) / filename, PAYMENT_CHANGES, payments
        )
        job = OrderPaymentJoinJob(lake, create_dataframe(spark, ORDERS, []))
        matches_df = job.drain(
            source.stream(ORDER_CHANGES), source.stream(PAYMENT_CHANGES)
        )
        return to_multiset(matches_df.select("payment_count", "amount_paid"))

    payments = [
        (1, 1, "2018-09-08", "o1", 1, None, 1, 7),
        (2, 1, "2018-09-08 00:00:00.000001", "o1", 2, None, 1, 9),
    ]
    assert not ingest_and_get_matches("1.parquet", [], payments)
    assert ingest_and_get_matches(
        "2.parquet", [(2, 2, "2018-09-06", "o1", None, None, "2018-09-05")], []
    ) == to_multiset([(1, 7)])
    assert ingest_and_get_matches(
        "3.parquet", [(1, 3, "2018-09-04", "o1", None, None, "2018-09-04")], []
    ) == to_multiset([(0, 0)])


def test_payment_files_are_loaded_exactly_once_across_restart(lake, tmp_path):
    landing_dir = tmp_path / "drop"
    write_lines(
        landing_dir / "a" / "order_payments.csv",
        "header",
        "o1,1,voucher,1,5",
        "o1,1,voucher,1,5",
        "o2,,voucher,1,5",
    )
    write_lines(landing_dir / "a" / "products.csv", "header", "o9,1,voucher,1,5")
    job = PaymentFiles(lake)
    with stopping(job.loaded, "append"):
        job.drain(job.watch(str(landing_dir)))
    write_lines(
        landing_dir / "b" / "order_payments.csv", "o0,1,header,1,1", "", "o3,1,,,"
    )
    job = PaymentFiles(lake)
    loaded_df = job.drain(job.watch(str(landing_dir))).select("folder", "order_id")
    rejected_df = job.refused.read().select("folder", "line_no", "outcome")
    assert to_multiset(loaded_df) == to_multiset(
        [("a", "o1"), ("a", "o1"), ("b", "o3")]
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("a", 4, "null_key"), ("b", 2, "malformed")]
    )


def test_streaming_job_leaves_session_config_unchanged(spark, lake, folders):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    changes_df = ParquetSource(session, folders["awkward"]).stream(ORDER_CHANGES)
    BronzeOrderVersions(Lake(session, lake.root)).drain(changes_df)
    assert session.conf.getAll == original_conf
    assert (
        "RocksDB"
        in Path(
            lake.root, "checkpoints", BronzeOrderVersions.name, "offsets", "0"
        ).read_text()
    )


def test_stale_checkpoint_raises_load_error(spark, lake):
    dataset = lake.dataset("gold", "totals")
    dataset.replace(spark.range(1), build_batch_metadata(4))
    assert [is_batch_pending(dataset, batch_id) for batch_id in (4, 5)] == [False, True]
    with pytest.raises(LoadError, match="checkpoint"):
        is_batch_pending(dataset, 0)
