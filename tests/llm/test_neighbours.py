import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpus import documents, read_table_rows
from tests.support import get_data_dir

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    rows: list[tuple], query_stride: int, k: int = 5
) -> list[tuple]:
    normalized_rows = [
        (vec_id, [value / math.hypot(*vector) for value in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    neighbours = []
    for query_id, query in (
        row for row in normalized_rows if row[0] % query_stride == 0
    ):
        candidates = [
            (-round(math.fsum(a * b for a, b in zip(query, vector)), 12), vec_id)
            for vec_id, vector in normalized_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(neighbours)


def assert_neighbours_match(result, expected) -> None:
    actual = sorted(map(tuple, result.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-11
    )


def test_stored_embeddings_match_brute_force(spark):
    expected = brute_force_neighbours(
        read_table_rows("sf0.1", "embeddings", "vec_id", "embedding"), 50
    )
    assert_neighbours_match(
        queries.nearest_embeddings(spark, get_data_dir("sf0.1")), expected
    )


@pytest.mark.parametrize("block_cells", [400, 1 << 20])
def test_ranks_ties_and_neighbours_within_quantization_error(spark, block_cells):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    vectors = [
        *(centroid + 1e-3 * rng.normal(size=(150, 16))),
        *rng.normal(size=(100, 16)),
        *[-centroid] * 50,
    ]
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(300), vectors, strict=True)
    ]
    index = build_index(documents(spark, rows, EMBEDDING_SCHEMA))
    assert_neighbours_match(
        find_nearest_neighbours(
            index.filter("vec_id % 5 = 0"), index, block_cells=block_cells
        ),
        brute_force_neighbours(rows, 5),
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e300],
        [1e-300, 3e-300],
        [1.0, 2.0, 3.0],
        [-1.0, 0.5],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (None, [1.0, 0.0]),
        (6, [1.0, 0.0]),
        (30, [0.0] * 4),
    ]
    index = build_index(documents(spark, rows, EMBEDDING_SCHEMA))
    assert_neighbours_match(
        find_nearest_neighbours(index, index), brute_force_neighbours(rows, 1)
    )


def test_empty_input_returns_no_neighbours(spark):
    index = build_index(documents(spark, [], EMBEDDING_SCHEMA))
    assert find_nearest_neighbours(index, index).isEmpty()
