"""Skew-tolerant joins that stay distributed when one key accounts for a large share of the rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import DataType, NumericType

from tallyhouse.functions.text import column_list, quoted
from tallyhouse.workspace import materialize

JoinType = Literal["inner", "left"]

TILE_ROWS = 200
# Maximum number of rows returned by the `build_bucketed_grids_sql` query.
GRID_SLOTS = 2**16
# Maximum number of keys pushed down as equality predicates. More would hit most pages of a table anyway.
MAX_PUSHDOWN_KEYS = 256
# Bloom filter sizing for `split_by_candidate_keys`: maximum 64-bit words, and bits set per key within one word.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 4
# Placeholder for a join key column whose types on the two sides cannot be hashed consistently.
_UNHASHABLE = "0"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to `lookup_df`, which has one row per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits the
    skewed partitions of `df`. Splitting requires both inputs to come directly from a shuffle, which is not the
    case for an input just grouped or joined by the same key. Adding the key's hash to the join keys forces a
    new partitioning, so the split is always possible.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(df, lookup_df, join_keys)
    joined_df = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined_df.drop("_key_hash")


def _key_hash(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(_build_hash_inputs(left_df, right_df, key))}) AS _key_hash"


def _build_hash_inputs(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> list[str]:
    return [
        _normalize_key_expr(
            name, left_df.schema[name].dataType, right_df.schema[name].dataType
        )
        for name in key
    ]


def _normalize_key_expr(name: str, left_type: DataType, right_type: DataType) -> str:
    """Return SQL that normalizes a key column so that equal values of either type hash identically."""
    if left_type.simpleString() == right_type.simpleString():
        return quoted(name)
    both_numeric = isinstance(left_type, NumericType) and isinstance(
        right_type, NumericType
    )
    return f"float(double({quoted(name)}))" if both_numeric else _UNHASHABLE


def semi_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key exists in `right_df`. Either side may be skewed."""
    return lookup_join(
        left_df,
        right_df.select(on if isinstance(on, str) else list(on)).distinct(),
        on,
        "left_semi",
    )


def split_by_candidate_keys(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `batch_df` and rows whose key is not.

    Only the first result needs to be joined. The keys are broadcast as a Bloom filter of at most `FILTER_WORDS` rows,
    so false positives increase beyond roughly ten million keys, but there are no false negatives.
    Both inputs must be deterministic, returning the same rows on every read.
    """
    if set(_build_hash_inputs(df, batch_df, key)) == {_UNHASHABLE}:
        return df, df.limit(0)
    key_hash = _key_hash(df, batch_df, key)
    word_expr = f"pmod(shiftright(_key_hash, 32), {FILTER_WORDS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        return input_df.selectExpr("*", key_hash).selectExpr(
            "*", word_expr, f"{bitmask} AS _bits"
        )

    bloom_filter_df = (
        add_bloom_columns(batch_df)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _set_bits"))
    )
    probed_df = add_bloom_columns(df).join(broadcast(bloom_filter_df), "_word", "left")
    is_candidate = expr("(coalesce(_set_bits, 0) & _bits) = _bits")
    columns = list(map(quoted, df.columns))
    return probed_df.filter(is_candidate).select(columns), probed_df.filter(
        ~is_candidate
    ).select(columns)


def build_key_prefilter(batch_df: DataFrame, column: str) -> Column:
    """Build a pre-join filter that keeps every row whose `column` value is in the materialized `batch_df`.

    Up to `MAX_PUSHDOWN_KEYS` keys are listed explicitly, so scanning a table sorted by the column skips most pages.
    For a larger batch the predicate is always true. The join result is the same either way.
    """
    keys = batch_df.select(column).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return lit(True)
    # Parquet pushdown checks an IN list only by its min and max, but evaluates each OR branch separately.
    predicates = [col(column) == key for (key,) in keys] or [lit(False)]
    while len(predicates) > 1:
        predicates = [
            *map(operator.or_, predicates[0::2], predicates[1::2]),
            *predicates[len(predicates) // 2 * 2 :],
        ]
    return predicates[0]


def fan_out_join(
    parents_df: DataFrame,
    first_df: DataFrame,
    second_df: DataFrame,
    key: str,
    how: JoinType = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join each parent to its rows in two child tables, returning one row per combination.

    A key with few rows in each child can still produce a huge output, a form of skew that AQE cannot detect.
    Each such key is salted into a grid of tiles of about `tile_rows` squared combinations: a `first_df` row is
    assigned to one grid row and a `second_df` row to one grid column, so each pair joins in exactly one tile.
    The salt is a hash of the row's values, so the children should include columns that distinguish their rows.
    """
    spark = parents_df.sparkSession
    grids_df = materialize(
        spark.sql(
            build_grids_sql("{first}", "{second}", key, tile_rows),
            first=first_df,
            second=second_df,
        )
    )
    child_columns = {"{first}": first_df.columns, "{second}": second_df.columns}
    query = build_fan_out_sql(spark, "{parents}", child_columns, "{grids}", key, how)
    return spark.sql(
        query, parents=parents_df, first=first_df, second=second_df, grids=grids_df
    )


def build_grids_sql(
    first_table: str, second_table: str, key: str, tile_rows: int = TILE_ROWS
) -> str:
    """Build SQL for the grid size (`_lines`, `_columns`) of each key that exceeds one tile; 0 for a missing side."""
    tile_area = tile_rows**2

    def build_tile_count_expr(row_count: str, other_count: str) -> str:
        return f"ceil({row_count} / greatest({tile_rows}, {tile_area} / greatest({other_count}, 1)))"

    return f"""
        SELECT {quoted(key)}, {build_tile_count_expr("firsts", "seconds")} AS _lines, {build_tile_count_expr("seconds", "firsts")} AS _columns
        FROM (SELECT {quoted(key)}, count_if(is_first) AS firsts, count_if(NOT is_first) AS seconds
              FROM (SELECT {quoted(key)}, true AS is_first FROM {first_table}
                    UNION ALL SELECT {quoted(key)}, false FROM {second_table})
              GROUP BY {quoted(key)})
        WHERE greatest(firsts, 1D) * greatest(seconds, 1D) > {tile_area}"""


def build_bucketed_grids_sql(first_table: str, second_table: str, key: str) -> str:
    """Build SQL for grid sizes that can be broadcast regardless of table size. Only key hashes are shuffled.

    Skewed keys are hashed into `GRID_SLOTS` buckets. Those in one `_slot` share a grid large enough for all of them, as
    do keys whose hash falls between theirs. Only valid for inner joins, whose result does not depend on the grid.
    """
    key = quoted(key)
    hash_queries = (
        f"(SELECT xxhash64({key}) AS _hash FROM {table} WHERE {key} IS NOT NULL)"
        for table in (first_table, second_table)
    )
    return f"""
        SELECT pmod(_hash, {GRID_SLOTS}) AS _slot, min(_hash) AS _lowest, max(_hash) AS _highest,
               max(_lines) AS _lines, max(_columns) AS _columns
        FROM ({build_grids_sql(*hash_queries, "_hash")})
        GROUP BY _slot"""


def build_fan_out_sql(
    spark: SparkSession,
    parent_table: str,
    child_columns: dict[str, Sequence[str]],
    grids_table: str,
    key: str,
    how: JoinType,
    pooled: bool = False,
) -> str:
    """Build the `fan_out_join` SQL for named relations. `child_columns` maps both child tables to columns to select.

    `grids_table` holds the result of `build_grids_sql` or, if `pooled`, of `build_bucketed_grids_sql`.
    """
    if pooled and how != "inner":
        raise ValueError("pooled grids suit only an inner join")
    key = quoted(key)
    # Without an explicit partition count, AQE would coalesce the tiles into a few tasks because their input is small.
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def build_grid_join_sql(table: str) -> str:
        hashed_sql = f"(SELECT *, xxhash64({key}) AS _key_hash FROM {table})"
        if pooled:
            return f"""(
                SELECT /*+ BROADCAST(slots) */ hashed.*, _lines, _columns
                FROM {hashed_sql} AS hashed LEFT JOIN {grids_table} AS slots
                ON pmod(_key_hash, {GRID_SLOTS}) = _slot AND _key_hash BETWEEN _lowest AND _highest)"""
        # As in `lookup_join`, adding the hash to the join keys lets AQE split skewed partitions.
        return f"{hashed_sql} LEFT JOIN (SELECT *, xxhash64({key}) AS _key_hash FROM {grids_table}) USING (_key_hash, {key})"

    def build_salted_sql(
        table: str, columns: str, salt_axis: str | None = None, match_flag: str = ""
    ) -> str:
        salt_exprs = [
            (
                f"pmod(xxhash64({columns}), greatest({axis}s, 1)) AS {axis}"
                if axis == salt_axis
                else f"explode(sequence(0L, greatest({axis}s, 1) - 1)) AS {axis}"
            )
            for axis in ("_line", "_column")
        ]
        return f"""(
            SELECT /*+ REPARTITION({num_partitions}, {key}, _line, _column) */ {columns}{match_flag}, {", ".join(salt_exprs)}
            FROM {build_grid_join_sql(table)})"""

    (first_table, first_columns), (second_table, second_columns) = child_columns.items()
    # Filter out empty tiles of keys with children in other tiles, so they are not mistaken for unmatched parents.
    return f"""
        SELECT /*+ MERGE(firsts, seconds) */ * EXCEPT (_key_hash, _line, _column, _lines, _columns, _first, _second)
        FROM {build_salted_sql(parent_table, "*")}
        {how} JOIN {build_salted_sql(first_table, column_list(first_columns), "_line", ", true AS _first")} AS firsts
            USING ({key}, _line, _column)
        {how} JOIN {build_salted_sql(second_table, column_list(second_columns), "_column", ", true AS _second")} AS seconds
            USING ({key}, _line, _column)
        WHERE (_first OR coalesce(_lines, 0) = 0) AND (_second OR coalesce(_columns, 0) = 0)"""
