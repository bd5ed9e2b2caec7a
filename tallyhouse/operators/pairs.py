"""Exact co-occurrence counts for member pairs that share at least two groups, without a full self-join.

Uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). With groups ordered by
size, two members that share two groups must share one that is the largest of neither. Each member's largest group
can therefore be excluded from candidate generation, and one lookup per candidate restores the exact count. The
largest group overall generates no pairs, and other large groups pair only members that also occur in larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tallyhouse.functions.text import exprs, quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize


def find_cooccurring_pairs(
    df: DataFrame, group: str, member: str, tile_members: int = 500
) -> DataFrame:
    """Return pairs `a < b` sharing two or more groups, with the `shared` count and totals `groups_a` and `groups_b`."""
    memberships_df = (
        df.selectExpr(f"{quoted(group)} AS group", f"{quoted(member)} AS member")
        .dropna()
        .distinct()
    )
    with ScratchSpace(df.sparkSession) as scratch:
        indexed_df = _index_groups(scratch.store(memberships_df, "zstd"), scratch)
        return materialize(_count_pairs(indexed_df, tile_members, scratch))


def _index_groups(memberships_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each group's `size` and replace its ID with a numeric surrogate key. Both are null for singleton groups."""
    sizes_df = (
        memberships_df.groupBy("group").agg(expr("count(*) AS size")).filter("size > 1")
    )
    # Materialize the IDs before use, since a retried task could assign different ones.
    group_ids_df = scratch.store(
        sizes_df.withColumn("number", monotonically_increasing_id()), "zstd"
    )
    indexed_df = lookup_join(memberships_df, group_ids_df, "group", "left").selectExpr(
        "number AS group", "member", "size"
    )
    return scratch.store(indexed_df, "zstd")


def _count_pairs(
    indexed_df: DataFrame, tile_members: int, scratch: ScratchSpace
) -> DataFrame:
    member_stats_df = indexed_df.groupBy("member").agg(
        *exprs("count(*) AS groups", "max(struct(size, group)) AS largest")
    )
    prefixes = scratch.store(
        lookup_join(indexed_df, member_stats_df, "member").filter(
            "size > 1 AND group <> largest.group"
        ),
        "zstd",
    )
    # Of a pair's two excluded groups, only the smaller can contain both members, so look up the other member in it.
    candidates_df = (
        _meetings(prefixes, tile_members)
        .selectExpr(
            "x.member AS a",
            "y.member AS b",
            "x.groups AS groups_a",
            "y.groups AS groups_b",
            "least(x.largest, y.largest).group AS group",
            "if(x.largest < y.largest, y.member, x.member) AS member",
        )
        .groupBy("a", "b", "groups_a", "groups_b", "group", "member")
        .agg(expr("count(*) AS meetings"))
    )
    memberships_df = indexed_df.filter("size > 1").selectExpr(
        "group", "member", "1 AS sat_out"
    )
    return (
        lookup_join(candidates_df, memberships_df, ["group", "member"], "left")
        .selectExpr(
            "a",
            "b",
            "meetings + coalesce(sat_out, 0) AS shared",
            "groups_a",
            "groups_b",
        )
        .filter("shared >= 2")
    )


def _meetings(prefixes: DataFrame, tile_members: int) -> DataFrame:
    """Self-join each group into candidate pairs `x`, `y`. Large groups are salted into tiles joined in parallel."""
    num_tiles = f"ceil(size / {tile_members})"
    salt = f"pmod(xxhash64(member), {num_tiles})"
    all_salts = f"explode(sequence(0L, {num_tiles} - 1))"
    member_struct = "struct(member, groups, largest)"
    left_df = prefixes.selectExpr(
        "group", f"{salt} AS line", f"{all_salts} AS column", f"{member_struct} AS x"
    )
    right_df = prefixes.selectExpr(
        "group", f"{all_salts} AS line", f"{salt} AS column", f"{member_struct} AS y"
    )
    # Force a sort-merge join: a broadcast join would process all tiles in the few tasks that scan a small input.
    return left_df.join(right_df.hint("merge"), ["group", "line", "column"]).filter(
        "x.member < y.member"
    )
