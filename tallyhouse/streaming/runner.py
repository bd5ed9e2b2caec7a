"""Shared streaming infrastructure: checkpointing, state store settings and exactly-once micro-batch processing.

Rows can arrive weeks late and must not be dropped, so the jobs set no watermark. State grows with the number
of distinct keys and is stored in RocksDB, where it is bounded by disk rather than memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import LoadError
from tallyhouse.session import defaults, get_local_defaults
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.published import TransactionalTable
from tallyhouse.workspace import ScratchSpace

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEDUP_SALT_BUCKETS = 256


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint in the lake, alongside their output tables."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. `trigger` is passed to `writeStream.trigger`."""
        self.set_up()
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.lake.root}/checkpoints/{self.name}")
            .foreachBatch(self._on_batch)
        )
        # A streaming query copies the session config at startup, so these settings are only needed until then.
        with defaults(
            self.lake.spark, _STATE_DEFAULTS | get_local_defaults(self.lake.spark)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch and pass it to `apply`.

        The stateful plan then runs exactly once, and downstream steps get adaptive execution and accurate size
        statistics, so a small batch is broadcast instead of shuffling the stored tables. Afterwards the job
        deletes its own files that the batch has superseded, so they do not accumulate while it runs.
        """
        with ScratchSpace(self.lake.spark) as scratch:
            self.apply(scratch.store(self.prepare(batch_df)), batch_id)
        for table in vars(self).values():
            if isinstance(table, TransactionalTable):
                table.expire_own_versions()

    @abstractmethod
    def set_up(self) -> None:
        """Create the tables that do not exist yet."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Preprocess a micro-batch before it is materialized, using operations that streams do not support."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables. Must be idempotent, as a restart can replay the same rows and batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the metadata that records a micro-batch ID in the same commit as its data."""
    return {"stream_batch": batch_id}


def is_batch_pending(table: TransactionalTable, batch_id: int) -> bool:
    """Return whether the table has yet to commit this micro-batch, so a replayed batch is not applied twice."""
    last_batch_id = table.note.get("stream_batch", -1)
    if last_batch_id > batch_id:
        raise LoadError(
            f"{table.path} is at batch {last_batch_id}, but its stream's checkpoint at {batch_id}"
        )
    return last_batch_id < batch_id


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit exactly one row per key, no matter how far apart its duplicates arrive.

    Streaming deduplication has no map-side step. To limit skew, rows are first deduplicated by key and a random
    salt, so the task that owns a key receives at most one row per salt bucket.
    """
    salted_stream = stream.selectExpr(
        "*", f"int(rand() * {_DEDUP_SALT_BUCKETS}) AS _lane"
    )
    return (
        salted_stream.dropDuplicates([*key_columns, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key_columns))
    )
