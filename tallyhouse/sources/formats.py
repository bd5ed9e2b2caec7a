"""File formats and the read and write options needed for lossless round trips."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

_OBSERVATION_WAIT_SECONDS = 60
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "1000000"}
# Higher compression levels are much slower and barely reduce file size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    **_FILE_SIZE_OPTIONS,
}


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files at `path` directly, as an external reader would."""
        return spark.read.load(path, self.name, schema, **self.read_options)

    def compressed(self) -> FileFormat:
        """Return a copy that uses a codec readers auto-detect. Gzip files are not splittable, so their size is capped."""
        compression_options = (
            {"compression": "zstd"} if self.name == "parquet" else _GZIP_OPTIONS
        )
        return replace(
            self, write_options={**self.write_options, **compression_options}
        )


_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}
_RFC_4180 = {"header": "true", "escape": '"', "lineSep": "\n", **_TIMESTAMP_OPTIONS}

PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json", {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}, _TIMESTAMP_OPTIONS
)

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if `nullValue` is
# a sentinel that never occurs in the data. Multiline CSV files are not splittable, so their size is capped.
CSV = FileFormat(
    "csv",
    {
        **_RFC_4180,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_FILE_SIZE_OPTIONS,
    },
    {**_RFC_4180, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON, CSV)}


def parquet_with_bloom_filter(column: str) -> FileFormat:
    """Return a Parquet format tuned for lookups on data sorted by `column`.

    Lookups skip row groups using a Bloom filter and skip pages using their min/max statistics.
    """
    options = {
        "parquet.page.row.count.limit": "256",
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return FileFormat(PARQUET.name, options)


def write_and_count(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: str | None = None,
) -> int:
    """Write `df` to a new directory and return the row count, computed in the same pass.

    Partitions are rebalanced first: a small one becomes a single file, and a skewed one is split across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    observation = Observation()
    writer = df.observe(observation, expr("count(*) AS written")).write
    writer.save(
        path, file_format.name, partitionBy=partition_by, **file_format.write_options
    )
    if _is_reported(observation):
        return observation.get["written"]
    return file_format.read(df.sparkSession, path, df.schema).count()


def _is_reported(observation: Observation) -> bool:
    """Wait for the observed metrics and return whether they arrived before the timeout.

    Metrics are delivered through Spark's listener bus, which drops events under load; `get` would then block forever.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return False
        time.sleep(0.005)
    return True
