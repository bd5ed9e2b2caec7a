"""SparkSession creation and session utilities shared by the jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Input = TypeVar("Input")
Result = TypeVar("Result")

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let AQE choose a shuffled hash join over a sort-merge join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing Python call sites costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job uses one session and repeats similar plans, so compile the generated code once and reuse it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for a job. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**_JOB_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_local_defaults(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, as streaming state is never coalesced at runtime."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": num_cores} if is_local_mode(spark) else {}


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session, and unset them on exit.

    Settings are reference-counted: if contexts overlap across threads, a setting stays until the last one exits.
    """
    with _conf_lock:
        applied_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in applied_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few control records, such as log entries, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Input], Result],
    inputs: Iterable[Input],
    max_workers: int | None = None,
) -> list[Result]:
    """Run `func` on each input using up to `max_workers` threads, so small tables do not queue behind large ones.

    All calls finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in inputs
        ]
    return [future.result() for future in futures]
