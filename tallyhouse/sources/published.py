"""A file commit protocol that keeps failed or partial writes invisible to readers.

Spark's overwrite mode clears a directory before writing to it. Here, each write is staged under a hidden path and
moved into the table directory once complete. A numbered commit file then lists the table's contents, and
superseded files are moved to a hidden directory:

    <table>/write_id=00000002-<random>-part-*.parquet                       unpartitioned, unkeyed dataset
    <table>/write_id=00000002-<random>/[<column>=<value>/]part-*.parquet    partitioned dataset or keyed table
    <table>/_commits/00000002.json
    <table>/_staged/...  and  <table>/_retired/...

Readers that list the directory see a single version, except briefly between the two moves; readers that use the
commit log always do. Superseded files are deleted only on request, and only by the writer that created them.
A table can be overwritten with data derived from itself, but this invalidates DataFrames of the old version.
When two writers conflict, one fails and can retry with `retry_on_conflict`.
"""

from __future__ import annotations

import random
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import ConcurrentWriteError, LoadError
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.session import defaults, create_local_df
from tallyhouse.sources.files import Folder
from tallyhouse.sources.formats import (
    FORMATS,
    FileFormat,
    parquet_with_bloom_filter,
    write_and_count,
)

WRITE_ID = "write_id"

_STAGED, _RETIRED = "_staged", "_retired"
_RANDOM_DIGITS = 12
_ATTEMPTS, _PAUSE_SECONDS = 60, 0.05

CommitMetadata = Mapping[str, Any]
Validator = Callable[[DataFrame], object]
Result = TypeVar("Result")


def retry_on_conflict(write_fn: Callable[[], Result]) -> Result:
    """Retry a write on commit conflicts, with jittered backoff. Each attempt must start from the latest commit."""
    for attempt in range(1, _ATTEMPTS):
        with suppress(ConcurrentWriteError):
            return write_fn()
        time.sleep(random.uniform(0, attempt * _PAUSE_SECONDS))
    return write_fn()


@dataclass(frozen=True)
class StorageLayout:
    """A table's file format, partitioning and key. Compressed and uncompressed files read alike and can coexist."""

    file_format: str = "parquet"
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    compressed: bool = field(default=False, compare=False)


@dataclass(frozen=True)
class Commit:
    """A committed table version. `note` holds job metadata that is committed together with the data.

    `folders` lists the active writes or their partitions; `dropped` lists those removed since the previous commit.
    """

    number: int
    layout: StorageLayout
    schema: StructType
    folders: Sequence[str]
    note: CommitMetadata
    dropped: Sequence[str] = ()

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Commit:
        layout = StorageLayout(**data["layout"] | {"key": tuple(data["layout"]["key"])})
        return cls(
            **{**data, "layout": layout, "schema": StructType.fromJson(data["schema"])}
        )

    def to_json(self) -> dict[str, Any]:
        return vars(self) | {
            "layout": asdict(self.layout),
            "schema": self.schema.jsonValue(),
        }


_EMPTY_COMMIT = Commit(0, StorageLayout(), StructType(), (), {})


class TransactionalTable:
    """Base class that manages the data files and commit log of datasets and keyed tables.

    Writing files `sorted_by` a column enables data skipping for selective filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StorageLayout,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.sorted_by = sorted_by
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/_commits")
        self._seen = _EMPTY_COMMIT
        self._own_writes: set[str] = set()

    def last_commit(self) -> Commit:
        """Return the latest commit. Its number is 0 if nothing has been committed."""
        if self._commits.has(_commit_name(self._seen.number + 1)):
            self._seen = Commit.from_json(self._commits.read_last_json())
        return self._seen

    def exists(self) -> bool:
        return self.last_commit().number > 0

    @property
    def note(self) -> CommitMetadata:
        return self.last_commit().note

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with this schema if the table has no commits yet."""
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self._publish(_EMPTY_COMMIT, schema, [], {})

    @contextmanager
    def reading_to_write(self) -> Iterator[Commit]:
        """Yield the latest commit. Re-raise Spark failures as `ConcurrentWriteError` if the table has since changed."""
        commit = self.last_commit()
        try:
            yield commit
        except (PySparkException, Py4JJavaError) as error:
            if self.last_commit().number == commit.number:
                raise
            raise ConcurrentWriteError(
                f"{self.path} changed while it was being read"
            ) from error

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders of the table. For keyed tables, `write_id` increases with each write."""
        schema = StructType([*schema, StructField(WRITE_ID, StringType())])
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [f"{self.path}/{self._pattern(folder)}" for folder in folders]
        file_format = self._format
        # By default, Spark launches one task for each directory it has to list.
        listing_tasks = str(max(self.spark.sparkContext.defaultParallelism, 16))
        with defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            df = self.spark.read.load(
                paths,
                file_format.name,
                schema,
                basePath=self.path,
                **file_format.read_options,
            )
        return conform_to_schema(df, schema) if self.layout.partition_by else df

    def superseded(self) -> list[str]:
        """List the paths of earlier versions and abandoned writes that are eligible for retention cleanup."""
        next_prefix = _write_prefix(self.last_commit().number + 1)
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in (_RETIRED, _STAGED)
            for name in Folder(self.spark, f"{self.path}/{subdir}").names()
            if name < next_prefix
        ]

    def expire_own_versions(self) -> None:
        """Delete superseded files created by this writer. Files from other runs remain listed by `superseded`."""
        for name in Folder(self.spark, f"{self.path}/{_RETIRED}").names():
            if _parse_write_folder(name) in self._own_writes:
                self._remove_own(f"{_RETIRED}/{name}")

    @property
    def _format(self) -> FileFormat:
        return FORMATS[self.layout.file_format]

    @property
    def _is_plain(self) -> bool:
        return not (self.layout.partition_by or self.layout.key)

    def _pattern(self, folder: str) -> str:
        return f"{folder}*" if self._is_plain else folder

    def _current(self) -> Commit:
        """Return the latest commit, raising `LoadError` if its layout is incompatible with this table's."""
        commit = self.last_commit()
        if commit.number and commit.layout != self.layout:
            raise LoadError(
                f"{self.path} was published as {commit.layout}, not as {self.layout}"
            )
        return commit

    def _published(self) -> Commit:
        commit = self._current()
        if not commit.number:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return commit

    def _write(
        self, previous: Commit, df: DataFrame, check: Validator | None = None
    ) -> tuple[list[str], int]:
        """Stage `df` without committing and validate the staged data with `check`. Return the folders and row count."""
        write_id = (
            _write_prefix(previous.number + 1) + uuid.uuid4().hex[:_RANDOM_DIGITS]
        )
        path = f"{self.path}/{_STAGED}/{write_id}"
        file_format = self._format
        self._own_writes.add(write_id)
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
            file_format = parquet_with_bloom_filter(self.sorted_by)
        if self.layout.compressed:
            file_format = file_format.compressed()
        try:
            row_count = write_and_count(df, path, file_format, self.layout.partition_by)
            if check:
                check(file_format.read(self.spark, path, df.schema))
        except Exception:
            self._discard([write_id])
            raise
        if not self.layout.partition_by:
            return [write_id], row_count
        if not row_count:
            self._discard([write_id])
        return [
            f"{write_id}/{name}" for name in Folder(self.spark, path).names()
        ], row_count

    def _discard(self, staged_folders: Sequence[str]) -> None:
        """Delete staging directories just created by `_write`."""
        for write_id in set(map(_parse_write_folder, staged_folders)):
            self._remove_own(f"{_STAGED}/{write_id}")

    def _publish(
        self,
        previous: Commit,
        schema: StructType,
        folders: Sequence[str],
        metadata: CommitMetadata,
    ) -> None:
        dropped = sorted(set(previous.folders) - set(folders))
        commit = Commit(
            previous.number + 1,
            self.layout,
            schema.toNullable(),
            list(folders),
            dict(metadata),
            dropped,
        )
        new_writes = set(map(_parse_write_folder, folders)) - set(
            map(_parse_write_folder, previous.folders)
        )
        try:
            for write_id in new_writes:
                self._reveal(write_id)
            self._commits.create_json(_commit_name(commit.number), commit.to_json())
            self._seen = commit
        finally:
            self._retire(self.last_commit(), previous.dropped, new_writes)

    def _reveal(self, write_id: str) -> None:
        staging_dir = f"{_STAGED}/{write_id}"
        if not self._is_plain:
            self._root.move(staging_dir, write_id)
            return
        for name in Folder(self.spark, f"{self.path}/{staging_dir}").names():
            self._root.move(f"{staging_dir}/{name}", f"{write_id}-{name}")
        self._discard([write_id])

    def _retire(
        self, commit: Commit, previously_dropped: Sequence[str], new_writes: set[str]
    ) -> None:
        """Move files not referenced by `commit` to `_retired`, including orphans of interrupted or conflicting writes.

        A concurrent writer's files for the next commit are left in place because they may still be committed.
        """
        active_writes = set(map(_parse_write_folder, commit.folders))
        next_prefix = _write_prefix(commit.number + 1)
        visible_names = (
            name for name in self._root.names() if name.startswith(f"{WRITE_ID}=")
        )
        candidates = (
            name
            for name in visible_names
            if name < next_prefix or _parse_write_folder(name) in new_writes
        )
        dropped_partitions = (
            folder
            for folder in (*previously_dropped, *commit.dropped)
            if _parse_write_folder(folder) in active_writes
        )
        for name in {
            *(
                name
                for name in candidates
                if _parse_write_folder(name) not in active_writes
            ),
            *filter(self._root.has, dropped_partitions),
        }:
            try:
                self._root.move(name, f"{_RETIRED}/{name.replace('/', '-')}")
            except (OSError, Py4JJavaError):
                # A concurrent writer may have already moved it.
                if self._root.has(name):
                    raise

    def _remove_own(self, name: str) -> None:
        target = Folder(self.spark, f"{self.path}/{name}")
        target.file_system.delete(target.hadoop_path, True)


def _parse_write_folder(name: str) -> str:
    return name[: len(_write_prefix(0)) + _RANDOM_DIGITS]


def _commit_name(number: int) -> str:
    return f"{number:08d}.json"


def _write_prefix(number: int) -> str:
    return f"{WRITE_ID}={number:08d}-"
