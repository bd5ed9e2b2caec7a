"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012, 2013). Each pass inserts one more symbol of every
string, from the last column to the first. It streams the partial BWT from one file to another using only sequential
I/O, and computes the insert positions and longest common prefix (LCP) lengths of the next column's suffixes. During
the passes, memory holds the strings, one block of the file and a few integers per string.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhouse.llm.arrays import offsets

# LCP values are capped at this length.
MAX_LCP = 255

# Files store one record per suffix, in sorted order. The high byte is the symbol preceding the suffix, and the low
# byte is its LCP with the previous suffix.
_RECORD = np.dtype("<u2")
_SYMBOLS = np.arange(256, dtype=np.uint8)


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP array with one row per suffix of each string, sorted ascending with empty suffixes first.

    `symbols` is the BWT. `shared` is each row's LCP with the previous row, which never extends past the end of a
    string. `whole` lists the rows whose suffix is an entire string and therefore has no preceding symbol.
    """

    symbols: np.ndarray
    shared: np.ndarray
    whole: np.ndarray
    lengths: np.ndarray

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index and start offset by following the LF mapping from the empty suffixes."""
        valid_rows = np.delete(np.arange(len(self.symbols)), self.whole)
        lf = np.zeros(len(self.symbols), np.int32)
        lf[valid_rows[np.argsort(self.symbols[valid_rows], kind="stable")]] = np.arange(
            len(self.lengths), len(lf)
        )
        string_ids = np.empty_like(lf)
        starts = np.empty_like(lf)
        active_ids = np.argsort(-self.lengths, kind="stable")
        rows = np.arange(len(active_ids))
        start = self.lengths[active_ids]
        while len(rows):
            string_ids[rows], starts[rows] = active_ids, start
            n_active = np.count_nonzero(start)
            rows = lf[rows[:n_active]]
            active_ids = active_ids[:n_active]
            start = start[:n_active] - 1
        return string_ids, starts


class _SuffixBatch(NamedTuple):
    """Sorted suffixes to insert in one pass: string index, insert position, and LCP with the previous and next row."""

    string: np.ndarray
    place: np.ndarray
    above: np.ndarray
    below: np.ndarray


def transform(
    strings: Sequence[bytes], temp_uri: str, block_size: int = 1 << 18
) -> BurrowsWheelerTransform:
    """Build the BWT of one or more strings, writing intermediate files to a new directory under `temp_uri`."""
    lengths = np.array([len(string) for string in strings], np.int64)
    starts = offsets(lengths)
    text = np.frombuffer(b"".join(strings) + b"\0", np.uint8)
    batch = _SuffixBatch(*(np.zeros(0, np.int64) for _ in _SuffixBatch._fields))
    size = 0
    with _attempt_temp_dir(temp_uri) as (filesystem, path):
        filesystem.open_output_stream(f"{path}/{lengths.max() + 1}").close()
        for column in range(lengths.max(), -1, -1):
            batch = _with_empty_suffixes(batch, np.flatnonzero(lengths == column))
            records = text[starts[batch.string] + column - 1].astype(
                _RECORD
            ) << 8 | batch.above.astype(_RECORD)
            scan, size, positions = (
                _InsertionScan(len(records)),
                size + len(records),
                batch.place,
            )
            with filesystem.open_input_stream(f"{path}/{column + 1}") as source:
                with filesystem.open_output_stream(f"{path}/{column}") as target:
                    for merged, inserted in _merge_records(
                        source, records, batch, size, block_size
                    ):
                        target.write(merged)
                        scan.advance(merged, inserted)
            filesystem.delete_file(f"{path}/{column + 1}")
            batch = scan.next_column(batch.string)
        with filesystem.open_input_stream(f"{path}/0") as source:
            return BurrowsWheelerTransform(
                *_unpack_records(np.frombuffer(source.read(), _RECORD)),
                positions,
                lengths,
            )


def _unpack_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (records >> 8).astype(np.uint8), records.astype(np.uint8)


def _with_empty_suffixes(batch: _SuffixBatch, new_ids: np.ndarray) -> _SuffixBatch:
    """Add empty suffixes for strings ending at this column, after existing empty suffixes and before all others."""
    if not len(new_ids):
        return batch._replace(place=batch.place + len(batch.place))
    n_active = len(batch.string)
    zeros = np.zeros(len(new_ids), np.int64)
    positions = np.r_[
        n_active + np.arange(len(new_ids)), n_active + len(new_ids) + batch.place
    ]
    return _SuffixBatch(
        np.r_[new_ids, batch.string],
        positions,
        np.r_[zeros, batch.above],
        np.r_[zeros, batch.below],
    )


def _merge_records(
    source: pa.NativeFile,
    records: np.ndarray,
    batch: _SuffixBatch,
    size: int,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge new records into the existing ones, yielding each block and the positions of its new records."""
    for start in range(0, size, block_size):
        merged = np.empty(min(block_size, size - start), _RECORD)
        low, high = np.searchsorted(batch.place, [start, start + len(merged)])
        inserted = batch.place[low:high] - start
        is_existing = np.ones(len(merged), bool)
        is_existing[inserted] = False
        merged[is_existing] = np.frombuffer(
            source.read((len(merged) - len(inserted)) * _RECORD.itemsize), _RECORD
        )
        merged[inserted] = records[low:high]
        low, high = np.searchsorted(batch.place, [start - 1, start + len(merged) - 1])
        merged.view(np.uint8)[::2][batch.place[low:high] + 1 - start] = batch.below[
            low:high
        ]
        yield merged, inserted


class _InsertionScan:
    """Scans one pass to compute the position and LCPs of each new suffix once its preceding symbol is prepended.

    The position is the symbol's index in a stable sort of all symbols. The adjacent suffixes come from the nearest
    records with the same symbol, and the LCP with each is one plus the minimum LCP over the range to that record. A
    minimum of -1 means there is no such record.
    """

    def __init__(self, count: int) -> None:
        self._symbol = np.zeros(count, np.uint8)
        self._rank = np.zeros(count, np.int64)
        # The extra slot (index -1) absorbs writes for records that were not inserted in this pass.
        self._above = np.zeros(count, np.int64)
        self._below = np.full(count + 1, -1, np.int64)
        self._done = 0
        # Per symbol: count, minimum LCP since its last occurrence, and that occurrence's batch index (-1 if not new).
        self._seen = np.zeros(256, np.int64)
        self._least = np.full(256, -1)
        self._last = np.full(256, -1)

    def advance(self, block: np.ndarray, inserted: np.ndarray) -> None:
        symbols, lcp = _unpack_records(block)
        lcp = np.append(lcp, np.uint8(MAX_LCP))
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=order), len(symbols)
        )
        present = np.flatnonzero(np.diff(bounds))
        head_min, tail_min = _min_lcp_to_block_edges(
            lcp, order[bounds[present]], order[bounds[present + 1] - 1]
        )
        cross_block_lcp = self._least.copy()
        cross_block_lcp[present] = np.minimum(cross_block_lcp[present], head_min)
        self._below[self._last[present]] = cross_block_lcp[present]
        self._least = np.minimum(self._least, lcp.min())
        self._least[present], self._last[present] = tail_min, -1

        batch_idx = self._done + np.arange(len(inserted))
        symbol = symbols[inserted]
        is_new = np.zeros(len(symbols), bool)
        sorted_pos = np.empty(len(inserted), np.int64)
        is_new[inserted] = True
        sorted_pos[np.argsort(symbol, kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )
        is_first = sorted_pos == bounds[:-1][symbol]
        is_last = sorted_pos + 1 == bounds[1:][symbol]
        prev_rows = order[sorted_pos - ~is_first]
        next_rows = order[sorted_pos + ~is_last]
        self._above[batch_idx] = np.where(
            is_first, cross_block_lcp[symbol], _range_min_lcp(lcp, prev_rows, inserted)
        )
        self._below[batch_idx] = np.where(
            is_last, np.int64(-1), _range_min_lcp(lcp, inserted, next_rows)
        )
        self._symbol[batch_idx], self._rank[batch_idx] = (
            symbol,
            self._seen[symbol] + sorted_pos - bounds[symbol],
        )
        self._last[symbol[is_last]] = batch_idx[is_last]
        self._seen += np.diff(bounds)
        self._done += len(inserted)

    def next_column(self, string_ids: np.ndarray) -> _SuffixBatch:
        positions = offsets(self._seen)[self._symbol] + self._rank
        order = np.argsort(self._symbol, kind="stable")
        prev_lcp, next_lcp = (
            np.minimum(min_lcp[order] + 1, MAX_LCP)
            for min_lcp in (self._above, self._below)
        )
        return _SuffixBatch(string_ids[order], positions[order], prev_lcp, next_lcp)


def _range_min_lcp(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the LCP of each pair of rows in `starts` and `ends`, which is the minimum over (start, end]."""
    # In descending order, the gaps between the requested ranges are empty slices and cost nothing to reduce.
    bounds = np.column_stack([starts, ends])[::-1].ravel() + 1
    return np.minimum.reduceat(lcp, bounds)[-2::-2]


def _min_lcp_to_block_edges(
    lcp: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum LCP from the block start through each of `firsts`, and after each of `lasts` to the end."""
    bounds = np.sort(np.concatenate([[0], firsts + 1, lasts + 1]))
    segment_min = np.minimum.reduceat(lcp, bounds)
    prefix_min = np.minimum.accumulate(segment_min)
    suffix_min = np.minimum.accumulate(segment_min[::-1])[::-1]
    return (
        prefix_min[np.searchsorted(bounds, firsts + 1) - 1],
        suffix_min[np.searchsorted(bounds, lasts + 1)],
    )


@contextmanager
def _attempt_temp_dir(parent: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Create a temporary directory per task attempt, so a retry never sees another attempt's files."""
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", parent))
    path = f"{root}/{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield filesystem, path
    finally:
        filesystem.delete_dir(path)
