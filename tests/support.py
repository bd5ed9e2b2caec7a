"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from types import ModuleType
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.session import create_local_df
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.tables import BASE_TABLES, TableSpec

INJECTED_FAILURE_MESSAGE = "failure made up for the test"

Query = Callable[[SparkSession, str], DataFrame]


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"this test reads stored tables: set TEST_DATA_DIR to the folder that holds {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_records(rows: Iterable[tuple | dict], schema: StructType) -> list[dict]:
    """Convert rows to dicts, filling omitted columns with None and coercing decimals and timestamp strings."""

    def coerce_value(value: Any, data_type: DataType) -> Any:
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
            return datetime.fromisoformat(value)
        return value

    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    )
    return [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in row_dicts
    ]


def create_dataframe(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = (
        spec_or_ddl.schema
        if isinstance(spec_or_ddl, TableSpec)
        else StructType.fromDDL(spec_or_ddl)
    )
    return create_local_df(spark, _to_records(rows, schema), schema)


def write_parquet(path: Path, spec: TableSpec, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            _to_records(rows, spec.schema), to_arrow_schema(spec.schema)
        ),
        path,
    )


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file without a trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def create_shop(spark: SparkSession, tables: dict[TableSpec, list]) -> Shop:
    return Shop(
        FrameSource(
            {
                spec: create_dataframe(spark, spec, tables.get(spec, []))
                for spec in BASE_TABLES
            }
        )
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails the Spark task when the DataFrame is evaluated."""
    return df.repartition(1).where(
        f"assert_true(spark_partition_id() < 0, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
    )


@contextmanager
def stopping(
    owner: object, method: str, after: int = 0, once_done: bool = False
) -> Iterator[None]:
    """Inject and expect a failure after `after` successful calls. With `once_done`, run the method before raising."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_fail(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) < after:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of rows its stages read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` with automatic broadcast joins disabled and return the number of rows shuffled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return sum(
            stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job)
        )


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list[Any]:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "measured")
    try:
        job()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in run_sql(data_dir, sql).columns),
            strict=True,
        )
    )


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Query, str]]:
    """Pair queries with their reference SQL by name (`some_query` with `SOME_QUERY_SQL`), skipping unmatched ones."""
    return {
        name: (query, getattr(sql_module, f"{name.upper()}_SQL"))
        for name, query in vars(query_module).items()
        if callable(query) and hasattr(sql_module, f"{name.upper()}_SQL")
    }


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, non-nested types and rows match DuckDB, ignoring row order and floating-point error."""
    actual_table = result_df.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert actual_table.column_names == expected_table.column_names
    for actual, expected in zip(
        actual_table.schema, expected_table.schema, strict=True
    ):
        assert (
            pa.types.is_nested(actual.type) or actual.type == expected.type
        ), f"{actual} is not {expected}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual, expected in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table), strict=True
    ):
        assert all(map(_values_match, actual, expected)), f"{actual} is not {expected}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run `check` concurrently with the parameters of every selected test that uses the fixture.

    Single-threaded planning dominates the runtime of small queries. Each test only waits for its own result.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            frozenset(case.items()): pool.submit(check, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
