"""A stored table without a primary key that supports overwrite, append and partition overwrite."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import suppress
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConcurrentWriteError, LoadError
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.sources.published import (
    WRITE_ID,
    Commit,
    StorageLayout,
    CommitMetadata,
    TransactionalTable,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of fragments a partition can have before an append triggers compaction.
MAX_FRAGMENTS = 12


class Dataset(TransactionalTable):
    """A table of Parquet, CSV or JSON files at `path`, optionally partitioned by a date, month or numeric column.

    Every write is atomic and returns the number of rows written. A `compressed` dataset uses gzip for CSV and
    JSON, and Zstandard for Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sorted_by: str | None = None,
        compressed: bool = False,
    ) -> None:
        if sorted_by and (partition_by or file_format != "parquet"):
            raise ValueError("only a Parquet dataset without partitions can be sorted")
        super().__init__(
            spark,
            path,
            StorageLayout(file_format, partition_by, compressed=compressed),
            sorted_by,
        )

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the committed rows. If `partitions` is given, all others are pruned before file listing."""
        commit = self._published()
        selected_partitions = None if partitions is None else self._names(partitions)
        folders = [
            folder
            for folder in commit.folders
            if selected_partitions is None
            or _parse_partition(folder) in selected_partitions
        ]
        return self.scan(folders, commit.schema).drop(WRITE_ID)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Overwrite the schema, data and commit metadata."""
        base_commit = self.last_commit()
        folders, rows_written = self._write(base_commit, df)
        self._publish(base_commit, df.schema, folders, metadata or {})
        return rows_written

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        after: Commit | None = None,
    ) -> int:
        """Append rows, conformed to the dataset's schema by column name, without upserting or deduplicating.

        If `after` is given, it is the commit the rows were derived from, and the append fails if a newer one exists.
        Once a partition exceeds `MAX_FRAGMENTS`, only the smaller half of its fragments is compacted, which limits
        write amplification.
        """
        base_commit = after or self._current()
        df = conform_to_schema(df, base_commit.schema) if base_commit.number else df
        new_folders, rows_written = self._write(base_commit, df)
        if not rows_written:
            self._discard(new_folders)
        folders = (
            [*base_commit.folders, *new_folders]
            if rows_written
            else base_commit.folders
        )
        self._publish(
            base_commit, df.schema, folders, {**base_commit.note, **(metadata or {})}
        )
        # The rows are already committed, so on a write conflict compaction is left to the next append.
        with suppress(ConcurrentWriteError), self.reading_to_write() as commit:
            fragmented_partitions = [
                fragments
                for fragments in _group_by_partition(commit.folders)
                if len(fragments) > MAX_FRAGMENTS
            ]
            sorted_by_size = (
                sorted(
                    fragments,
                    key=lambda fragment: self._root.size(self._pattern(fragment)),
                )
                for fragments in fragmented_partitions
            )
            self._merge(
                commit,
                [
                    fragment
                    for fragments in sorted_by_size
                    for fragment in fragments[: -MAX_FRAGMENTS // 2]
                ],
            )
        return rows_written

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        metadata: CommitMetadata | None = None,
    ) -> int:
        """Atomically overwrite `partitions`, by default those in `df`. A listed partition with no new rows is emptied."""
        if not self.layout.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        base_commit = self._current()
        df = conform_to_schema(df, base_commit.schema) if base_commit.number else df
        new_folders, rows_written = self._write(base_commit, df)
        written_partitions = set(map(_parse_partition, new_folders))
        target_partitions = (
            written_partitions if partitions is None else self._names(partitions)
        )
        if not written_partitions <= target_partitions:
            self._discard(new_folders)
            raise LoadError(
                f"rows for {self.path} lie outside the partitions being replaced"
            )
        retained_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition(folder) not in target_partitions
        ]
        self._publish(
            base_commit,
            df.schema,
            retained_folders + new_folders,
            {**base_commit.note, **(metadata or {})},
        )
        return rows_written

    def compact(self) -> int:
        """Compact each partition that has multiple fragments into fewer, larger files."""
        commit = self._published()
        fragmented_partitions = (
            fragments
            for fragments in _group_by_partition(commit.folders)
            if len(fragments) > 1
        )
        return self._merge(
            commit,
            [fragment for fragments in fragmented_partitions for fragment in fragments],
        )

    def _merge(self, commit: Commit, fragments: Sequence[str]) -> int:
        if not fragments:
            return 0
        folders, rows_written = self._write(
            commit, self.scan(fragments, commit.schema).drop(WRITE_ID).hint("rebalance")
        )
        self._publish(
            commit,
            commit.schema,
            sorted(set(commit.folders) - set(fragments)) + folders,
            commit.note,
        )
        return rows_written

    def _names(self, partitions: Iterable[Any]) -> set[str]:
        column = self.layout.partition_by
        if not column:
            raise ValueError(f"{self.path} has no partitions")
        return {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }


def _group_by_partition(folders: Sequence[str]) -> Iterable[list[str]]:
    fragments_by_partition = defaultdict(list)
    for folder in folders:
        fragments_by_partition[_parse_partition(folder)].append(folder)
    return fragments_by_partition.values()


def _parse_partition(folder: str) -> str:
    return unquote(folder.partition("/")[2])
