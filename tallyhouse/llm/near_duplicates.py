"""Near-duplicate detection using the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document gets a MinHash signature, and documents with identical shingle sets are deduplicated. Each tree node
samples one or two signature positions and partitions its documents into child nodes by the value at each position.
Similar documents tend to share a node. Singleton nodes are pruned, and small nodes become leaves, whose members are
compared exhaustively on their full shingle sets. Enough independent trees are built to reach the target recall.

Pairs are never materialised. Each task emits only a spanning star per cluster, and leaves too large for one task
are split into blocks, so the row count stays roughly linear even for a cluster of a million near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.text import exprs
from tallyhouse.llm.arrays import encode_utf8
from tallyhouse.llm.rows import (
    ROW_KEY,
    Columns,
    column,
    row_key_columns,
    map_groups,
    map_texts,
    text_of,
    unwrap_rows,
    wrapped,
)
from tallyhouse.llm.shingles import (
    cluster_by_similarity,
    compute_minhash_signatures,
    build_shingle_sets,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration for matching documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    A pair at the threshold is found with probability at least `recall`, which increases with similarity. A node becomes
    a leaf when it has at most `leaf_size` documents or reaches `depth`. Node sizes are counted every `stride` levels,
    costing one shuffle each time. A comparison block holds about `block_shingles` shingles or `block_size` documents.
    """

    threshold: Fraction = Fraction(4, 5)
    width: int = 5
    recall: float = 0.9999
    tokens: int = 128
    depth: int = 8
    stride: int = 4
    leaf_size: int = 16
    block_size: int = 512
    block_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1 - float(1 - self.threshold) ** self.tokens
        ):
            raise ValueError(
                "the threshold must lie in [0.5, 1], and the recall above 0 and below 1"
            )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees for a pair at the threshold to share a full-depth path with probability `recall`."""
        similarity = float(self.threshold)
        match_counts = np.arange(self.tokens + 1)
        binomial_coeffs = np.array(
            [float(math.comb(self.tokens, k)) for k in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (self.tokens - match_counts)
        )
        second_branch_prob, miss_prob = 1 / similarity - 1, 0.0
        for _ in range(self.depth):
            branch_miss_prob = 1 - match_counts / self.tokens * (1 - miss_prob)
            miss_prob = (
                1 - second_branch_prob
            ) * branch_miss_prob + second_branch_prob * branch_miss_prob**2
        return next(
            n_trees
            for n_trees in count(1)
            if match_probs @ miss_prob**n_trees <= 1 - self.recall
        )

    def children(self, members: DataFrame) -> DataFrame:
        """Assign members to child nodes, averaging 1 / threshold branches so a matching pair keeps one path on average."""
        branches_expr = f"if(pmod(xxhash64(node), 1000000) < {round(1e6 / self.threshold - 1e6)}, array(1, 2), array(1))"
        token_expr = f"tokens[pmod(hash(node, branch), {self.tokens})]"
        return members.selectExpr(
            "*", f"explode({branches_expr}) AS branch"
        ).selectExpr(
            "member", "tokens", f"xxhash64(node, branch, {token_expr}) AS node"
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: ChosenPathJoin | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are identified by 64-bit hashes. A text with
    fewer words than the shingle width forms one shingle. Every match is verified on the full shingle sets of the whole
    texts. `component_id` is the smallest id in the connected component, and the document with that id is kept.

    Text that is null or has no words has no shingles and matches nothing. Duplicate ids or rows produce one result per
    input row. Rows with a null id match normally, but are kept only if every id in their component is null.
    No other columns are read, and empty input produces empty output.
    """
    return _cluster_documents(
        docs, config or ChosenPathJoin(), id_column, text_column
    ).drop(*ROW_KEY, "is_chosen")


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPathJoin | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicate_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    keys_to_keep = (
        _cluster_documents(docs, config or ChosenPathJoin(), id_column, text_column)
        .filter("is_chosen")
        .select(*ROW_KEY)
        .distinct()
    )
    rows = wrapped(docs, *row_key_columns(id_column, text_column))
    deduped = rows.withColumn(
        "copy", row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    ).filter("copy = 1")
    return unwrap_rows(deduped.join(keys_to_keep, ROW_KEY, "left_semi"))


def _cluster_documents(
    docs: DataFrame, config: ChosenPathJoin, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        column(id_column).alias("doc_id"),
        *row_key_columns(id_column, text_column),
        text_of(text_column),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(texts, config))
        first_row_expr = "min_by(struct(member, id_hash, text_hash, n_shingles, tokens), member) AS one"
        unique_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(expr(first_row_expr))
            .select("digest", "one.*")
        )
        unique_sets = scratch.store(unique_sets)
        leaves = scratch.store(_build_leaves(unique_sets, config, scratch))
        components = _find_components(
            leaves,
            scratch.store(_get_candidate_texts(texts, unique_sets, leaves)),
            config,
            scratch,
        )
        components = unique_sets.join(components, "member", "left").selectExpr(
            "digest", "coalesce(component, member) AS component"
        )
        return materialize(
            _label_components(
                lookup_join(signatures.drop("tokens"), components, "digest", "left")
            )
        )


def _compute_signatures(texts: DataFrame, config: ChosenPathJoin) -> DataFrame:
    """Compute each row's shingle count, shingle set `digest` and MinHash `tokens`, and assign a unique `member` id."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(encode_utf8(batch["text"]), config.width)
        return {
            **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "tokens": list(
                compute_minhash_signatures(shingle_sets, config.tokens, config.seed)
            ),
        }

    signature_schema = StructType.fromDDL(
        "n_shingles long, digest binary, tokens array<int>"
    )
    signatures = map_texts(
        texts, hash_batch, StructType([*texts.drop("text").schema, *signature_schema])
    )
    return signatures.withColumn("member", monotonically_increasing_id())


def _build_leaves(
    unique_sets: DataFrame, config: ChosenPathJoin, scratch: ScratchSpace
) -> DataFrame:
    """Return the leaf members of all trees, merging leaves that share a `leader` (their smallest member id)."""
    roots_expr = f"explode(sequence({config.seed * config.trees}L, {(config.seed + 1) * config.trees - 1}L)) AS node"
    members = unique_sets.selectExpr("member", "tokens", roots_expr)
    leaves = []
    for level in range(1, config.depth + 1):
        members = config.children(members)
        if level % config.stride and level < config.depth:
            continue
        members = members.drop("tokens")
        nodes = (
            members.groupBy("node")
            .agg(*exprs("count(*) AS size", "min(member) AS leader"))
            .filter("size > 1")
        )
        members = scratch.store(lookup_join(members, nodes, "node"))
        is_leaf = (col("size") <= config.leaf_size) | lit(level == config.depth)
        leaves.append(members.filter(is_leaf).select("leader", "member"))
        # A near-duplicate stays active in almost every tree, so group its paths to join its signature only once.
        paths = (
            members.filter(~is_leaf)
            .groupBy("member")
            .agg(expr("collect_list(node) AS nodes"))
        )
        members = paths.join(unique_sets, "member").selectExpr(
            "member", "tokens", "explode(nodes) AS node"
        )
    return reduce(DataFrame.union, leaves).distinct()


def _get_candidate_texts(
    texts: DataFrame, unique_sets: DataFrame, leaves: DataFrame
) -> DataFrame:
    candidates = unique_sets.join(leaves, "member", "left_semi").select(
        *ROW_KEY, "member", "n_shingles"
    )
    return (
        lookup_join(texts, candidates.hint("shuffle_hash"), ROW_KEY)
        .select("member", "n_shingles", "text")
        .distinct()
    )


def _find_components(
    leaves: DataFrame, texts: DataFrame, config: ChosenPathJoin, scratch: ScratchSpace
) -> DataFrame:
    """Find the connected `component` of each matched `member`, equivalent to comparing all pairs within each leaf.

    The first pass compares each block of a leaf together with the leader. This fully resolves single-block leaves and
    connects most of a large duplicate cluster. Any missing edge has an endpoint outside the leaf's largest component,
    so the second pass compares only those unresolved members against all blocks.
    """
    weight_expr = f"greatest(n_shingles / {config.block_shingles}, 1 / {config.block_size}) AS weight"
    weighted = leaves.join(texts.selectExpr("member", weight_expr), "member")
    blocks = scratch.store(_assign_blocks(weighted))
    replicate_leader_expr = (
        "explode(if(member = leader, sequence(0L, blocks - 1), array(block))) AS block"
    )
    first_pass = blocks.selectExpr(
        "leader", "member", replicate_leader_expr
    ).selectExpr("member", "xxhash64(leader, block) AS tile")
    components = connected_components(
        _compare_tiles(first_pass, texts, config), scratch
    ).withColumnRenamed("node", "member")

    large_leaves = blocks.filter("blocks > 1")
    if large_leaves.isEmpty():
        return components
    labelled = large_leaves.join(components, "member", "left").withColumn(
        "component", coalesce("component", "member")
    )
    component_sizes = labelled.groupBy("leader", "component").count()
    largest = component_sizes.groupBy("leader").agg(
        expr("max(struct(count, component)).component AS component")
    )
    unresolved = lookup_join(labelled, largest, ["leader", "component"], "left_anti")
    unresolved = scratch.store(
        _assign_blocks(
            unresolved.selectExpr("leader", "member", "weight", "blocks AS all_blocks")
        )
    )
    unresolved_block_counts = unresolved.groupBy("leader").agg(
        expr("max(blocks) AS stray_blocks")
    )
    left = unresolved.selectExpr(
        "leader",
        "member",
        "block AS line",
        "explode(sequence(0L, all_blocks - 1)) AS block",
    )
    right = lookup_join(large_leaves, unresolved_block_counts, "leader").selectExpr(
        "leader", "member", "explode(sequence(0L, stray_blocks - 1)) AS line", "block"
    )
    second_pass = left.union(right).selectExpr(
        "member", "xxhash64(leader, line, block) AS tile"
    )
    edges = components.toDF("a", "b").union(_compare_tiles(second_pass, texts, config))
    return connected_components(edges, scratch).withColumnRenamed("node", "member")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Derive the number of `blocks` per leader from its total `weight`, and hash each member into a `block`."""
    block_counts = members.groupBy("leader").agg(
        expr("least(ceil(sum(weight)), count(*)) AS blocks")
    )
    return lookup_join(members, block_counts, "leader").selectExpr(
        "*", "pmod(xxhash64(leader, member), blocks) AS block"
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, config: ChosenPathJoin
) -> DataFrame:
    """Return edges (`a`, `b`) that span the clusters of similar members in each `tile`."""

    def emit_edges(tile_groups: Iterator[Iterator[tuple]]) -> Iterator[tuple[int, int]]:
        for tile in tile_groups:
            _, members, tile_texts = zip(*sorted(tile), strict=True)
            roots = cluster_by_similarity(
                build_shingle_sets(tile_texts, config.width), config.threshold
            )
            yield from (
                (members[root], members[i]) for i, root in enumerate(roots) if i != root
            )

    rows = tiles.join(texts, "member").selectExpr(
        "tile", "member", "binary(text) AS text"
    )
    return map_groups(rows, emit_edges, "a long, b long")


def _label_components(rows: DataFrame) -> DataFrame:
    """Label each component with its smallest id and flag a representative row. Rows without words have no component."""
    rows = rows.selectExpr(
        "*", "struct(doc_id IS NULL AS unnamed, doc_id, id_hash, text_hash) AS own"
    )
    representatives = (
        rows.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(expr("min(own) AS first"))
    )
    return (
        lookup_join(rows, representatives, "component", "left")
        .withColumn("first", coalesce("first", "own"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "doc_id <=> first.doc_id AS kept",
            *ROW_KEY,
            "own = first AS is_chosen",
        )
    )
