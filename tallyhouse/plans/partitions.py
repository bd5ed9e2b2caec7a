"""Partitioned order loads by purchase day: single-day loads, backfills, outage catch-up and reruns after changes.

Loading any set of days takes one source read, one key validation, one partitioned write and one upsert. The days
are held in a list on the driver, whose size is bounded by the date range rather than the data volume.

Loads of different days may run concurrently, within or across applications. A conflicting write is retried against
the latest commit, so the result is the same as running the loads sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType

from tallyhouse.functions.text import exprs
from tallyhouse.functions.times import day_of, within_days
from tallyhouse.marts.orders import PURCHASE_TIME
from tallyhouse.operators.conform import conform_to_schema, utc_now, to_warehouse_schema
from tallyhouse.operators.constraints import require_valid_keys
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.versions import get_latest_records, upsert, drop_null_keys
from tallyhouse.session import create_local_df, run_concurrently
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.published import retry_on_conflict
from tallyhouse.sources.shop import Source
from tallyhouse.tables import LOAD_RUNS, ORDERS
from tallyhouse.workspace import ScratchSpace, materialize

# The first purchase day that has a partition.
FIRST_DAY = date(2017, 1, 1)
PARTITION_COLUMN = "partition_day"


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def read_orders_between(source: Source, start_date: date, end_date: date) -> DataFrame:
    """Read the orders, pushing the date filter down to a database source. Other sources are returned unfiltered."""
    if isinstance(source, Database):
        return source.read(
            ORDERS,
            where=f"{source.quote(PURCHASE_TIME)} BETWEEN '{start_date}' AND '{end_date} 23:59:59'",
        )
    return source.read(ORDERS)


class DailyOrders:
    """Loads orders into daily bronze partitions, upserts them into the warehouse and tracks the run history.

    The warehouse table is stored in `database` if one is given, and otherwise in the lake.
    """

    JOB = "daily_orders"

    def __init__(
        self, lake: Lake, database: Database | None = None, first_day: date = FIRST_DAY
    ) -> None:
        self.lake = lake
        self.first_day = first_day
        self.bronze = lake.dataset(
            "bronze", f"{ORDERS.name}_daily", partition_by=PARTITION_COLUMN
        )
        self.warehouse = (database or lake).warehouse(ORDERS)
        self.runs = lake.dataset("logs", LOAD_RUNS.name)
        self.bronze.create_if_missing(ORDERS.schema.add(PARTITION_COLUMN, DateType()))
        self.warehouse.create_if_missing(ORDERS.typed().schema)
        self.runs.create_if_missing(LOAD_RUNS.schema)

    def load_day(self, orders_df: DataFrame, day: date) -> None:
        """Load one day. Reloading it overwrites its partition."""
        self.load_days(orders_df, [day])

    def backfill(self, orders_df: DataFrame, start_date: date, end_date: date) -> None:
        """Load a range of days, skipping those before the first partition."""
        self.load_days(orders_df, date_range(max(start_date, self.first_day), end_date))

    def load_separately(
        self, source: Source, days: Iterable[date], at_once: int = 3
    ) -> None:
        """Load each day in a separate run, up to `at_once` concurrently. A failed run does not stop the others."""

        def load_partition(day: date) -> None:
            self.load_day(read_orders_between(source, day, day), day)

        run_concurrently(self.lake.spark, load_partition, sorted(set(days)), at_once)

    def load_all(self, orders_df: DataFrame) -> None:
        """Load every day that has orders, from the first partition onward."""
        self.load_days(
            orders_df,
            self._days_of(
                orders_df.select(day_of(PURCHASE_TIME).alias(PARTITION_COLUMN))
            ),
        )

    def load_days(self, orders_df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days`, clearing any with no orders, and upsert them into the warehouse.

        Warehouse rows are never deleted: an order removed from the source or moved out of these days keeps its old row.
        Each day gets an entry in the run history, which is marked successful only after both writes complete.
        """
        days = sorted(set(days))
        if not days:
            return
        if days[0] < self.first_day:
            raise ValueError(
                f"{days[0]} is before the first partition, {self.first_day}"
            )
        with self._recorded(days):
            self._load(orders_df, days)

    def history(self) -> DataFrame:
        """Return the latest state of each run. The run history is append-only, with separate start and end rows."""
        return get_latest_records(self.runs.read(), ["run_id"], ["ended_at"])

    def stored_by_day(self, end_date: date) -> DataFrame:
        """Count the bronze rows, warehouse rows and successful runs for each day through `end_date`."""
        dfs_to_count = {
            "bronze_rows": self.bronze.read().selectExpr(
                f"string({PARTITION_COLUMN}) AS day_key"
            ),
            "warehouse_rows": self.warehouse.read().selectExpr(
                f"string(date({PURCHASE_TIME})) AS day_key"
            ),
            "successful_runs": self.history()
            .filter("run_status = 'success'")
            .select("day_key"),
        }
        calendar_df = self._calendar(date_range(self.first_day, end_date)).withColumn(
            "day_key", expr(f"string({PARTITION_COLUMN})")
        )
        return (
            calendar_df.join(
                _count_rows_by_key("day_key", dfs_to_count), "day_key", "left"
            )
            .drop("day_key")
            .fillna(0)
        )

    def pending_days(self, end_date: date) -> DataFrame:
        """Return the days through `end_date` that have no runs or whose latest run did not succeed."""
        runs_by_day = self.history().groupBy("day_key")
        return (
            self._calendar(date_range(self.first_day, end_date))
            .withColumn("day_key", expr(f"string({PARTITION_COLUMN})"))
            .join(
                runs_by_day.agg(
                    *exprs("max_by(run_status, run_id) AS status", "count(*) AS runs")
                ),
                "day_key",
                "left",
            )
            .filter("status IS DISTINCT FROM 'success'")
            .selectExpr(
                PARTITION_COLUMN,
                "status AS last_status",
                "coalesce(runs, 0) AS earlier_runs",
            )
        )

    def catch_up(self, orders_df: DataFrame, end_date: date) -> DataFrame:
        """Load the `pending_days` and return them with their resulting bronze row counts."""
        pending_df = materialize(self.pending_days(end_date))
        days = self._days_of(pending_df)
        self.load_days(orders_df, days)
        row_counts_df = (
            self.bronze.read(days)
            .groupBy(PARTITION_COLUMN)
            .agg(expr("count(*) AS row_count"))
        )
        return materialize(
            pending_df.join(row_counts_df, PARTITION_COLUMN, "left").fillna(
                {"row_count": 0}
            )
        )

    def rerun_changed(self, orders_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Reload the old and new partitions of each changed order.

        Returns the affected days with their bronze row counts before and after, and their warehouse row counts after.
        """
        latest_changes_df = get_latest_records(
            drop_null_keys(changes_df, ORDERS.key), ORDERS.key
        )
        bronze_before_df = self.bronze.read()
        old_partitions_df = bronze_before_df.join(
            latest_changes_df, "order_id", "left_semi"
        ).select(PARTITION_COLUMN)
        days = self._days_of(
            old_partitions_df.union(latest_changes_df.select(day_of(PURCHASE_TIME)))
        )
        dfs_to_count = {
            "bronze_before": materialize(
                self.bronze.read(days).select(PARTITION_COLUMN)
            )
        }
        self.load_days(upsert(orders_df, latest_changes_df, ORDERS.key), days)
        dfs_to_count["bronze_after"] = self.bronze.read(days).select(PARTITION_COLUMN)
        dfs_to_count["warehouse_after"] = self.warehouse.read().selectExpr(
            f"date({PURCHASE_TIME}) AS {PARTITION_COLUMN}"
        )
        return materialize(
            self._calendar(days)
            .join(
                _count_rows_by_key(PARTITION_COLUMN, dfs_to_count),
                PARTITION_COLUMN,
                "left",
            )
            .fillna(0)
        )

    def _load(self, orders_df: DataFrame, days: Sequence[date]) -> None:
        extract_df = (
            conform_to_schema(orders_df, ORDERS.schema)
            .filter(within_days(PURCHASE_TIME, days[0], days[-1]))
            .withColumn(PARTITION_COLUMN, day_of(PURCHASE_TIME))
        )
        if days != date_range(days[0], days[-1]):
            extract_df = extract_df.join(
                self._calendar(days), PARTITION_COLUMN, "left_semi"
            )
        log = self.lake.run_log(self.JOB)
        with ScratchSpace(self.lake.spark) as scratch:
            extract_df = scratch.store(extract_df)
            require_valid_keys(extract_df, ORDERS.key)
            log.record(
                "bronze",
                ORDERS.name,
                retry_on_conflict(
                    lambda: self.bronze.replace_partitions(extract_df, days)
                ),
            )
        updates_df = to_warehouse_schema(self.bronze.read(days), ORDERS)
        log.record(
            "warehouse",
            ORDERS.name,
            retry_on_conflict(lambda: self.warehouse.merge(updates_df)),
        )

    @contextmanager
    def _recorded(self, days: Sequence[date]) -> Iterator[None]:
        """Track one run per day in the run history. Runs are logged as started first, so a killed run stays pending."""
        runs = [{"day_key": str(day), "started_at": utc_now()} for day in days]
        first_run_id = retry_on_conflict(
            lambda: self._record(runs, run_status="started")
        )
        try:
            yield
        except Exception:
            retry_on_conflict(
                lambda: self._record(
                    runs, first_run_id, run_status="failure", ended_at=utc_now()
                )
            )
            raise
        retry_on_conflict(
            lambda: self._record(
                runs, first_run_id, run_status="success", ended_at=utc_now()
            )
        )

    def _record(
        self,
        runs: Sequence[dict],
        first_run_id: int | None = None,
        **status_fields: object,
    ) -> int:
        """Append a row per run and return the first run ID. New IDs are allocated unless `first_run_id` is given."""
        with self.runs.reading_to_write() as commit:
            last_run_id = (
                commit.note.get("last_run_id")
                or self.runs.read().selectExpr("max(run_id)").first()[0]
                or 0
            )
            start_id = first_run_id or last_run_id + 1
            records = [
                run | status_fields | {"run_id": run_id}
                for run_id, run in enumerate(runs, start_id)
            ]
            runs_df = create_local_df(
                self.lake.spark, records, LOAD_RUNS.schema
            ).coalesce(1)
        self.runs.append(
            runs_df,
            {"last_run_id": max(last_run_id, records[-1]["run_id"])},
            after=commit,
        )
        return start_id

    def _calendar(self, days: Sequence[date]) -> DataFrame:
        return create_local_df(
            self.lake.spark,
            [{PARTITION_COLUMN: day} for day in days],
            f"{PARTITION_COLUMN} date",
        )

    def _days_of(self, df: DataFrame) -> list[date]:
        days_df = (
            df.filter(f"{PARTITION_COLUMN} >= DATE '{self.first_day}'")
            .select(PARTITION_COLUMN)
            .distinct()
        )
        return sorted(day for (day,) in days_df.collect())


def _count_rows_by_key(key: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by `key`, returning one count column per labeled DataFrame."""
    count_exprs = exprs(
        *[f"count_if(place = '{label}') AS {label}" for label in dfs_by_label]
    )
    return union_with_label(dfs_by_label, "place").groupBy(key).agg(*count_exprs)
