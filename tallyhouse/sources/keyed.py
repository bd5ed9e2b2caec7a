"""A merge-on-read table with one row per key, where upsert and delete writes scale with batch size, not table size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.functions.text import column_list, quoted, string_literal
from tallyhouse.operators.conform import conform_to_schema, require_columns
from tallyhouse.operators.constraints import require_valid_keys
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.sources.published import (
    WRITE_ID,
    Validator,
    Commit,
    StorageLayout,
    CommitMetadata,
    TransactionalTable,
)

_TOMBSTONE_COLUMN = "_deleted"


class KeyedTable(TransactionalTable):
    """A base snapshot plus increments, merged at read time with an anti-join and a union.

    While the increments are small, Spark broadcasts their keys and avoids shuffling the snapshot. They are
    compacted into one increment when there are more than `max_increments`, and into a new snapshot when their
    row count exceeds `rewrite_share` times that of the current snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_increments: int = 24,
        rewrite_share: float = 0.5,
        sorted_by: str | None = None,
    ) -> None:
        if not key:
            raise ValueError("a keyed table needs a key")
        super().__init__(spark, path, StorageLayout(key=tuple(key)), sorted_by)
        self.key = list(key)
        self.max_increments = max_increments
        self.rewrite_share = rewrite_share

    def read(self) -> DataFrame:
        return self._rows(self._published())

    def file_schema(self) -> StructType:
        """Return the combined schema of the data files, including the tombstone column."""
        return _with_tombstones(self._published().schema)

    def view_over(self, files_table: str) -> str:
        """Return SQL equivalent to `read` over a catalog table of all data files. It stays correct after later loads.

        The oldest write supersedes nothing, so excluding it by name lets Spark skip its files when looking for newer
        versions. A snapshot written afterwards is scanned like an increment until the SQL is regenerated.
        """
        oldest_write = min(
            (name for name in self._root.names() if name.startswith(f"{WRITE_ID}=")),
            default="",
        )
        join_condition = " AND ".join(
            f"stored.{name} = later.{name}" for name in map(quoted, self.key)
        )
        folder_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        writes_subquery = f"(SELECT *, {folder_expr} AS {WRITE_ID} FROM {files_table})"
        return f"""
            SELECT {column_list(self._published().schema.names)} FROM {writes_subquery} stored
            LEFT ANTI JOIN (SELECT * FROM {writes_subquery} WHERE {WRITE_ID} <> {string_literal(oldest_write)}) later
            ON {join_condition} AND stored.{WRITE_ID} < later.{WRITE_ID}
            WHERE {_TOMBSTONE_COLUMN} IS NULL"""

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        after: Commit | None = None,
    ) -> int:
        """Commit `df`, which must have unique keys, as a new snapshot. Fails if `after` is not the latest commit."""
        return self._snapshot(after or self.last_commit(), df, metadata or {})

    def upsert(
        self, batch_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        """Upsert whole rows by key, rejecting a batch with null or duplicate keys.

        Keys are validated on the staged files, after casting to the table's types, so the batch is computed only once.
        """
        require_columns(batch_df, self.key)
        return self.merge(
            batch_df,
            metadata,
            check=lambda staged_df: require_valid_keys(staged_df, self.key),
        )

    def merge(
        self,
        batch_df: DataFrame,
        metadata: CommitMetadata | None = None,
        check: Validator | None = None,
    ) -> int:
        """Upsert a batch whose keys are already validated, or validate it with a custom `check`."""
        previous = self._current()
        if previous.number:
            batch_df = conform_to_schema(batch_df, previous.schema)
        write_fn = (
            self._increment if previous.note.get("snapshot_rows") else self._snapshot
        )
        return write_fn(
            previous, batch_df, {**previous.note, **(metadata or {})}, check
        )

    def delete(self, batch_df: DataFrame) -> int:
        """Delete the rows whose key is in `batch_df` and return the deleted row count."""
        require_columns(batch_df, self.key)
        previous = self._published()
        deletes_df = self.read().join(
            batch_df.select(*self.key).distinct(), self.key, "left_semi"
        )
        return self._increment(
            previous,
            deletes_df.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN)),
            previous.note,
        )

    def compact(self) -> int:
        """Compact all increments into a new snapshot and return the number of rows rewritten."""
        commit = self._published()
        return (
            self._snapshot(commit, self._rows(commit), commit.note)
            if len(commit.folders) > 1
            else 0
        )

    def _rows(self, commit: Commit) -> DataFrame:
        snapshot_df = self.scan(commit.folders[:1], commit.schema).drop(WRITE_ID)
        if len(commit.folders) <= 1:
            return snapshot_df
        increments_df = self._increments(commit)
        unchanged_df = conform_to_schema(
            snapshot_df.join(increments_df, self.key, "left_anti"), commit.schema
        )
        return unchanged_df.union(
            increments_df.filter(f"{_TOMBSTONE_COLUMN} IS NULL").drop(_TOMBSTONE_COLUMN)
        )

    def _snapshot(
        self,
        previous: Commit,
        df: DataFrame,
        metadata: CommitMetadata,
        check: Validator | None = None,
    ) -> int:
        folders, row_count = self._write(previous, df, check)
        self._publish(
            previous,
            df.schema,
            folders,
            {**metadata, "snapshot_rows": row_count, "increment_rows": 0},
        )
        return row_count

    def _increment(
        self,
        previous: Commit,
        df: DataFrame,
        metadata: CommitMetadata,
        check: Validator | None = None,
    ) -> int:
        new_folders, row_count = self._write(previous, df, check)
        if not row_count:
            self._discard(new_folders)
        folders = [*previous.folders, *new_folders] if row_count else previous.folders
        increment_rows = metadata.get("increment_rows", 0) + row_count
        self._publish(
            previous,
            previous.schema,
            folders,
            {**metadata, "increment_rows": increment_rows},
        )
        # The batch is already committed, so a compaction that hits a write conflict is deferred to the next batch.
        with suppress(ConcurrentWriteError), self.reading_to_write() as commit:
            if increment_rows > self.rewrite_share * metadata.get("snapshot_rows", 0):
                self.compact()
            elif len(commit.folders) - 1 > self.max_increments:
                self._fold_increments(commit)
        return row_count

    def _fold_increments(self, commit: Commit) -> None:
        compacted_folders, row_count = self._write(commit, self._increments(commit))
        self._publish(
            commit,
            commit.schema,
            [commit.folders[0], *compacted_folders],
            {**commit.note, "increment_rows": row_count},
        )

    def _increments(self, commit: Commit) -> DataFrame:
        """Return the latest record for each key across the increments, including tombstones."""
        folders = commit.folders[1:]
        df = self.scan(folders, _with_tombstones(commit.schema))
        return (
            get_latest_records(df, self.key, [WRITE_ID]) if len(folders) > 1 else df
        ).drop(WRITE_ID)


def _with_tombstones(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())])
