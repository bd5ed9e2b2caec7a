"""Deduplication of row versions and upserts by key.

Deduplication uses aggregation, so a key with many versions is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import any_null, column_list, quoted
from tallyhouse.operators.joins import split_by_candidate_keys

# Change feed records are ordered by timestamp, with the change ID as a tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest record for each key. On a stream, emit the latest record for every updated key."""
    return _deduplicate_by_key("max_by", df, key, order_by)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the earliest record for each key."""
    return _deduplicate_by_key("min_by", df, key, order_by)


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(f"NOT {any_null(key)}")


def anti_join_by_key(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows of `target_df` whose key is not in `batch_df`. Keys containing a null never match.

    The batch keys are deduplicated first, unless they are known to be `unique`.
    """
    keys_df = batch_df.select(*key)
    return target_df.join(
        keys_df if unique else keys_df.distinct(), list(key), "left_anti"
    ).select(*target_df.columns)


def upsert(target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target_df` with whole rows replaced or inserted from `batch_df`, which must have unique keys."""
    return anti_join_by_key(target_df, batch_df, key, unique=True).union(
        batch_df.select(*target_df.columns)
    )


def apply_changes(
    snapshot_df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a table's current state by upserting the latest change for each key into its snapshot.

    The snapshot is read twice so that only the rows a change may replace are shuffled.
    """
    candidates_df, unchanged_df = split_by_candidate_keys(
        snapshot_df, drop_null_keys(changes, key), key
    )
    return unchanged_df.union(
        upsert(candidates_df, _get_latest_changes(changes, key), key)
    )


@contextmanager
def sharing_changes(changes: DataFrame, key: Sequence[str]) -> Iterator[None]:
    """Cache the latest change per key for reuse by every `apply_changes` call on this feed within the block.

    Spark matches the cache by query plan and stores it on executor disks. It retains all shuffle partitions,
    so joins do not reshuffle it, but a write produces separate files for each partition.
    """
    cached_df = _get_latest_changes(changes, key).persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly, or concurrent jobs would each start computing it.
        cached_df.count()
        yield
    finally:
        cached_df.unpersist()


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return get_latest_records(drop_null_keys(changes, key), key)


def _deduplicate_by_key(
    agg_func: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    agg_expr = expr(
        f"{agg_func}(struct({column_list(value_columns)}), struct({column_list(order_by)})) AS _winner"
    )
    select_exprs = [
        quoted(name) if name in key else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*key).agg(agg_expr).selectExpr(*select_exprs)
