"""Temporary storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import defaults, is_local_mode
from tallyhouse.sources.files import Folder


@cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may do without it."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_temporary_root().name}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, using the session's codec by default.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(
        rows.sparkSession, rows, new_temp_path(rows.sparkSession, "step"), compression
    )


class ScratchSpace:
    """Context manager that works like `materialize` but deletes its temporary tables on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = new_temp_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        scratch_dir = Folder(self._spark, self.path)
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        return _materialize_to_parquet(
            self._spark, rows, f"{self.path}/{uuid.uuid4().hex}", compression
        )


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    # The upstream shuffle files are no longer needed once the table is written.
    with defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
