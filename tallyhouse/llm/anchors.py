"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is the substring starting at its lowest-hashing eight bytes: a minimiser, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content. Consecutive windows usually
share an anchor, and each such run of windows forms a segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    uint64_windows,
    offsets,
    hash_spans,
    find_true_runs,
)

_WINDOW_BATCH_SIZE = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range, anchor offset within the segment, and anchor hash.

    A segment that repeats consecutively in periodic text is stored once, and `reach` is the distance from its start
    to the end of the last repeat. Otherwise `reach` equals `length`.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    reach: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray


def segments(texts: Sequence[bytes], window_bytes: int, anchor_bytes: int) -> Segments:
    """Split `texts` into segments that together cover every window of `window_bytes` bytes exactly once."""
    data = b"".join(texts)
    text_offsets = offsets([len(text) for text in texts])
    change_points, anchor_offsets, anchor_hashes = _find_anchor_changes(
        uint64_windows(data), window_bytes, anchor_bytes
    )
    # Exclude windows that cross a text boundary.
    limits = np.maximum(text_offsets[1:] - window_bytes + 1, text_offsets[:-1])
    edges = np.unique_counts(
        np.concatenate([change_points, text_offsets, limits])
    ).values
    text_idx = np.searchsorted(text_offsets, edges[:-1], side="right") - 1
    in_bounds = edges[:-1] < limits[text_idx]
    text_idx = text_idx[in_bounds]
    start = edges[:-1][in_bounds]
    length = np.diff(edges)[in_bounds] + window_bytes - 1
    change_idx = np.searchsorted(change_points, start, side="right") - 1
    anchor = anchor_hashes[change_idx].view(np.int64)
    reach = length.copy()
    keep_mask = np.ones(len(start), bool)
    matches_next = (
        (np.diff(anchor) == 0) & (np.diff(length) == 0) & (np.diff(text_idx) == 0)
    )
    for first, last in zip(*find_true_runs(matches_next), strict=True):
        end = start[last] + length[last]
        period = start[first + 1] - start[first]
        if data[start[first] : end - period] == data[start[first] + period : end]:
            reach[first], keep_mask[first + 1 : last + 1] = end - start[first], False
    fields = (
        text_idx,
        start - text_offsets[text_idx],
        length,
        reach,
        anchor_offsets[change_idx] - start,
        anchor,
    )
    return Segments(*(values[keep_mask] for values in fields))


def _find_anchor_changes(
    packed_bytes: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, with the offset and hash of each new anchor."""
    num_candidates = window_bytes - anchor_bytes + 1
    num_windows = len(packed_bytes) - window_bytes
    batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        minimisers = _compute_minimisers(
            packed_bytes[
                batch_start : min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
                + num_candidates
                - 1
            ],
            num_candidates,
        )
        change_points = np.flatnonzero(np.r_[True, minimisers[1:] != minimisers[:-1]])
        anchor_offsets = batch_start + minimisers[change_points].astype(
            np.uint32
        ).astype(np.int64)
        batches.append(
            (
                batch_start + change_points,
                anchor_offsets,
                hash_spans(
                    packed_bytes,
                    anchor_offsets,
                    np.full(len(change_points), anchor_bytes),
                ),
            )
        )
    return tuple(map(np.concatenate, zip(*batches, strict=True)))


def _compute_minimisers(packed_bytes: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the sliding minimum over `num_candidates` hashes, with its leftmost position in the low 32 bits."""
    minima = packed_bytes * HASH_MULTIPLIER & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(packed_bytes), dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima
