"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Multiplying a tile's
quantised codes estimates every cosine to within a known quantisation error. Only pairs whose upper bound reaches the
query's k-th best lower bound are rescored from the original vectors, and the per-tile top-k results are merged with a
heap. No true neighbour can fall below that bound, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.rows import (
    Columns,
    to_record_batch,
    column,
    map_batches,
    map_groups,
)
from tallyhouse.workspace import materialize

_QUANTIZATION_LEVELS = 127
# Allows for rounding error in the bounds themselves, which are computed in single precision.
_SCORE_TOLERANCE = 1e-5
# Maximum number of elements in an intermediate matrix.
_MAX_MATRIX_CELLS = 1 << 20


def build_index(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Materialise each valid vector with its integer `vec_id`, int8 `codes`, and quantisation `scale` and `error`.

    `scale * codes` is within `error` of the normalised vector. Rows with a null id are dropped, as are vectors that
    are null, empty or all zero, or that contain a null or non-finite value. No other columns are read.
    """
    rows = vectors.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).alias("vector"),
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chain.from_iterable(map(_split_by_dimension, batches)):
            matrix = _to_vector_matrix(chunk)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            matrix = _rescale_rows(matrix[is_valid])
            unit_vectors = matrix / _row_norms(matrix)[:, None]
            scale = (
                np.abs(unit_vectors).max(axis=1, keepdims=True) / _QUANTIZATION_LEVELS
            )
            codes = np.rint(unit_vectors / scale).astype(np.int8)
            yield {
                **{name: chunk[name].filter(is_valid) for name in ("vec_id", "vector")},
                "codes": [row.tobytes() for row in codes],
                "scale": scale[:, 0],
                "error": _row_norms(unit_vectors - codes * scale),
            }

    schema = StructType(
        [*rows.schema, *StructType.fromDDL("codes binary, scale double, error double")]
    )
    quantised = map_batches(
        rows.where("vec_id IS NOT NULL AND size(vector) > 0"), quantise, schema
    )
    return materialize(quantised.withColumn("serial", monotonically_increasing_id()))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_cells: int = 1 << 20,
) -> DataFrame:
    """Return the `k` nearest `candidates` for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `build_index`, and neither is broadcast. The score is the double-precision cosine
    similarity of the original vectors, with ties broken by smaller id. Only vectors of equal dimension are compared.
    A query with fewer than `k` candidates returns all of them, and one with none returns no rows. Duplicate rows count
    as separate queries and candidates, but `exclude_self` excludes every candidate with the query's id. Each block
    holds about `block_cells` vector elements, and each side is shuffled once per block of the other, so set it as high
    as worker memory allows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_query_blocks, n_candidate_blocks = (
        _count_blocks(df, block_cells) for df in (queries, candidates)
    )
    schema = StructType.fromDDL(
        "serial long, query_id long, vec_ids array<long>, scores array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = (
            _search_tile(query_block, candidate_block, k, exclude_self)
            if len(query_block) and len(candidate_block)
            else ()
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both sides come from the same index.
        return df.select(
            *(
                col(name).alias(name)
                for name in ("serial", "vec_id", "vector", "codes", "scale", "error")
            ),
            size("vector").alias("dimension"),
            pmod(xxhash64("serial"), lit(n_blocks)).cast("int").alias(block_column),
            explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_column),
        ).groupBy("dimension", "query_block", "candidate_block")

    def merge_top_k(query_groups: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        for tile_results in query_groups:
            entries = (
                (-score, vec_id, query_id)
                for _, query_id, *hits in tile_results
                for vec_id, score in zip(*hits)
            )
            for rank, (neg_score, vec_id, query_id) in enumerate(
                heapq.nsmallest(k, entries), 1
            ):
                yield query_id, rank, vec_id, -neg_score

    tiles = group_by_tile(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).cogroup(
        group_by_tile(
            candidates,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        )
    )
    return map_groups(
        tiles.applyInArrow(search, schema),
        merge_top_k,
        "query_id long, rank int, vec_id long, score double",
    )


def _count_blocks(df: DataFrame, block_cells: int) -> int:
    total_cells = df.selectExpr(
        "coalesce(sum(greatest(length(codes), 16)), 1)"
    ).first()[0]
    return -(-total_cells // block_cells)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[Columns]:
    """Yield the top `k` candidates for each query in a tile, processing the queries in chunks."""
    ids = candidates["vec_id"].to_numpy()
    codes = _to_code_matrix(candidates)
    vectors = _rescale_rows(_to_vector_matrix(candidates))
    scale, error = (
        candidates[name].to_numpy().astype(np.float32) for name in ("scale", "error")
    )
    norms = _row_norms(vectors)
    kth = max(len(ids) - k, 0)
    chunk_size = max(_MAX_MATRIX_CELLS // len(ids), 1)
    pair_batch_size = max(_MAX_MATRIX_CELLS // vectors.shape[1], 1)
    for offset in range(0, len(queries), chunk_size):
        chunk = queries.slice(offset, chunk_size)
        query_scale, query_error = (
            chunk[name].to_numpy().astype(np.float32)[:, None]
            for name in ("scale", "error")
        )
        approx_scores = (_to_code_matrix(chunk) @ codes.T) * query_scale * scale
        is_eligible = (
            chunk["vec_id"].to_numpy()[:, None] != ids if exclude_self else np.True_
        )
        # For unit vectors q = q' + e and c = c' + f, the dot product q'c' is within |e| + |f| + |e||f| of qc.
        error_bound = (
            query_error + np.float32(_SCORE_TOLERANCE) + error * (1 + query_error)
        )
        cutoff = np.partition(
            np.where(is_eligible, approx_scores - error_bound, -np.inf), kth, axis=1
        )[:, kth, None]
        query_idx, candidate_idx = np.nonzero(
            is_eligible & (approx_scores + error_bound >= cutoff)
        )

        query_vectors, scores = _rescale_rows(_to_vector_matrix(chunk)), np.empty(
            len(query_idx)
        )
        for start in range(0, len(query_idx), pair_batch_size):
            pair_slice = slice(start, start + pair_batch_size)
            scores[pair_slice] = (
                query_vectors[query_idx[pair_slice]]
                * vectors[candidate_idx[pair_slice]]
            ).sum(axis=1)
        scores /= _row_norms(query_vectors)[query_idx] * norms[candidate_idx]
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = [
            indices[:k]
            for indices in np.split(
                order, np.searchsorted(query_idx, np.arange(1, len(chunk)))
            )
        ]
        yield {
            "serial": chunk["serial"].to_numpy(),
            "query_id": chunk["vec_id"].to_numpy(),
            "vec_ids": [ids[candidate_idx[indices]] for indices in top_k],
            "scores": [scores[indices] for indices in top_k],
        }


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of bounded size whose vectors all have the same dimension."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        group, chunk_size = batch.filter(dimensions == dimension), max(
            _MAX_MATRIX_CELLS // dimension, 1
        )
        yield from (
            group.slice(offset, chunk_size)
            for offset in range(0, len(group), chunk_size)
        )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the vectors to a float64 matrix, with NaN for null elements."""
    return (
        pc.list_flatten(rows["vector"])
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
    )


def _to_code_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the codes to a matrix of the narrowest float type in which BLAS computes their dot products exactly."""
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int8).reshape(
        len(rows), -1
    )
    return codes.astype(
        np.float32 if codes.shape[1] * _QUANTIZATION_LEVELS**2 < 1 << 24 else np.float64
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))
