"""Word shingle sets, MinHash signatures, and clustering of small groups by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    NON_SPACE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    mix64,
    run_indices,
    hash_windows,
)

# Maximum number of elements in an intermediate matrix.
_MAX_MATRIX_CELLS = 1 << 19


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.of(texts, NON_SPACE)
    word_hashes = words.hashes()
    shingle_hashes = mix64(hash_windows(word_hashes, shingle_size))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                mix64(hash_windows(word_hashes[start:end], end - start))
            )
        else:
            shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            is_duplicate = shingles[1:] == shingles[:-1]
            shingle_sets.append(
                np.delete(shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else shingles
            )
    return shingle_sets


def compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return each set's MinHash signature, using `num_hashes` random permutations of the 32-bit integers."""
    multipliers = (
        mix64(
            (
                np.arange(1, num_hashes + 1, dtype=np.uint64)
                + np.uint64(seed * num_hashes)
            )
            * HASH_MULTIPLIER
        ).astype(np.uint32)
        | 1
    )
    signatures = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    chunk_size = max(_MAX_MATRIX_CELLS // num_hashes // 8, 1)
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        for start in range(0, len(shingles), chunk_size):
            permuted = np.multiply.outer(
                multipliers, shingles[start : start + chunk_size].astype(np.uint32)
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures.view(np.int32)


def cluster_by_similarity(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    All pairs are compared, and two sets share an edge if their Jaccard similarity is at least `threshold`.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    intersections = _intersection_sizes(shingle_sets, sizes)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    component_ids = np.full(len(shingle_sets), -1)
    for root in range(len(shingle_sets)):
        frontier = [root] if component_ids[root] < 0 else []
        while len(frontier):
            component_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return component_ids


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles found in multiple sets."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = run_indices(sizes)[order]
    is_first = np.r_[True, shingles[1:] != shingles[:-1]]
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1
    num_shared = shingle_ids[-1] + 1 if len(shingle_ids) else 0
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
