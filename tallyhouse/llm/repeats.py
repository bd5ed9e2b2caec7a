"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays built column by column.

A single suffix array over the corpus would run in one task and need one pass per byte of the longest text. Instead,
texts are split into short segments so that equal substrings fall in segments with the same anchor. Segments are then
batched by anchor into collections of bounded size. `collection_bwt` builds each collection's Burrows-Wheeler transform
and longest common prefix (LCP) array, and adjacent suffixes with a long enough LCP identify the repeats.

Three optimizations reduce the work without changing the result. Segments with a unique anchor are skipped, since they
cannot contain a repeat. Identical segments are deduplicated before the shuffle and marked as repeated. Segments of a
hot anchor (too many for one collection) are split recursively with longer anchors, at most until an anchor spans a
whole window and therefore has a single segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm.anchors import segments
from tallyhouse.llm.arrays import merge_intervals, encode_utf8, remove_intervals
from tallyhouse.llm.collection_bwt import transform
from tallyhouse.llm.rows import (
    ROW_KEY,
    Columns,
    annotate,
    row_key_columns,
    map_groups,
    map_texts,
    text_of,
    wrapped,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import Folder
from tallyhouse.workspace import ScratchSpace, materialize

# Initial difference in bytes between window and anchor length. Larger values give fewer but longer segments.
_ANCHOR_SLACK = 104
_BAND_WIDTH = 35
_NAME_BYTES = 3
_SEGMENT_KEY_COLUMNS = ["segment_a", "segment_b"]
_RESULT_SCHEMA = "remainder binary, n_removed long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    slack: int
    collection_size: int
    folder: str

    @property
    def anchor_bytes(self) -> int:
        return self.window - self.slack

    def with_longer_anchors(self) -> _SearchConfig:
        return replace(self, slack=self.slack // 4 if self.slack > 32 else 0)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    collection_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are removed,
    including overlapping ones and those within one document. Adds `remainder` (binary, since a removal may split a
    character), `n_removed` and `removed_spans` (merged intervals, end exclusive), replacing any input columns with
    these names. Each task sorts up to twice `collection_size` segments at a time, using files in the shared directory,
    which must be accessible to Arrow.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. Empty input produces empty output.
    """
    if min_bytes < 1 or not 1 <= collection_size <= 10_000:
        raise ValueError(
            "min_bytes must be positive, and collection_size between 1 and 10,000"
        )
    wrapped_df = wrapped(
        docs,
        *row_key_columns(id_column, text_column),
        text_of(text_column).cast("binary").alias("text"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        slack = max(min(_ANCHOR_SLACK, min_bytes * 2 // 3, min_bytes - 8), 0)
        config = _SearchConfig(
            min_bytes,
            slack,
            collection_size,
            Folder(docs.sparkSession, scratch.path).uri,
        )
        intervals = _find_repeated_intervals(wrapped_df.drop("row"), config, scratch)
        intervals = materialize(
            intervals.groupBy(*ROW_KEY).agg(
                expr("collect_set((bigint(start) << 32) + end) AS spans")
            )
        )
    wrapped_df = lookup_join(
        wrapped_df, intervals.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return annotate(
        wrapped_df.select("row", "text", "spans"), _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_intervals(
    texts: DataFrame, config: _SearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return intervals (`ROW_KEY`, `start`, `end`) covering exactly the repeated windows. They may overlap or repeat."""
    periodic_intervals, occurrences = _find_recurring_segments(texts, config, scratch)
    distinct_segments = occurrences.groupBy("anchor_start", "text").agg(
        expr("count(*) > 1 AS repeated")
    )
    anchor_expr = (
        f"xxhash64(substr(text, anchor_start + 1, {config.anchor_bytes})) AS anchor"
    )
    distinct_segments = scratch.store(
        distinct_segments.selectExpr(
            "*", anchor_expr, "length(text) AS length", *_segment_key(*ROW_KEY)
        ),
        "zstd",
    )
    candidates = scratch.store(
        lookup_join(
            distinct_segments,
            distinct_segments.groupBy("anchor").count().filter("count > 1"),
            "anchor",
        )
    )
    is_hot = (col("count") > config.collection_size) & lit(config.slack > 0)

    intervals = distinct_segments.filter("repeated").selectExpr(
        *ROW_KEY, "0 AS start", "length AS end"
    )
    intervals = intervals.union(
        _find_shared_intervals(candidates.filter(~is_hot), config)
    )
    if not candidates.filter(is_hot).isEmpty():
        intervals = intervals.union(
            _find_repeated_intervals(
                candidates.filter(is_hot).select(*ROW_KEY, "text"),
                config.with_longer_anchors(),
                scratch,
            )
        )
    occurrences = occurrences.selectExpr(
        *ROW_KEY, "start", *_segment_key(*_SEGMENT_KEY_COLUMNS)
    )
    joined_df = lookup_join(
        occurrences,
        intervals.toDF(*_SEGMENT_KEY_COLUMNS, "first", "after"),
        _SEGMENT_KEY_COLUMNS,
    )
    return joined_df.selectExpr(
        *ROW_KEY, "start + first AS start", "start + after AS end"
    ).union(periodic_intervals)


def _segment_key(*column_names: str) -> list[str]:
    """Return SQL expressions for a 128-bit hash of a segment's `text`, split across two columns."""
    return [
        f"xxhash64({seed}, text) AS {name}" for seed, name in enumerate(column_names, 1)
    ]


def _find_recurring_segments(
    texts: DataFrame, config: _SearchConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals of periodic text and all segment occurrences with a repeated anchor (bytes in `text`)."""

    def segment_batch(part: pa.RecordBatch) -> Columns:
        batch_segments = segments(
            encode_utf8(part["text"]), config.window, config.anchor_bytes
        )
        return {
            **{name: part[name].take(batch_segments.text) for name in ROW_KEY},
            "anchor": batch_segments.anchor,
            # There is about one row per 50 bytes of text, so bit-pack these three small integers to keep rows compact.
            "place": batch_segments.start << 16
            | (batch_segments.length - config.window) << 8
            | batch_segments.anchor_start,
            "reach": np.where(
                batch_segments.reach > batch_segments.length, batch_segments.reach, 0
            ),
        }

    start_expr = "int(place >> 16)"
    with ScratchSpace(texts.sparkSession) as inner_scratch:
        anchors = inner_scratch.store(
            map_texts(
                texts,
                segment_batch,
                "id_hash long, text_hash long, anchor long, place long, reach int",
            )
        )
        periodic_intervals = anchors.filter("reach > 0").selectExpr(
            *ROW_KEY, f"{start_expr} AS start", f"{start_expr} + reach AS end"
        )
        repeated_anchors = (
            anchors.groupBy("anchor").count().filter("count > 1").hint("shuffle_hash")
        )
        positions = lookup_join(
            anchors, repeated_anchors, "anchor", "left_semi"
        ).groupBy(*ROW_KEY)
        positions = inner_scratch.store(
            positions.agg(expr("sort_array(collect_set(place)) AS places"))
        )
        occurrences = lookup_join(
            texts, positions.hint("shuffle_hash"), ROW_KEY
        ).selectExpr(*ROW_KEY, "text", "explode(places) AS place")
        segment_expr = f"substr(text, {start_expr} + 1, {config.window} + int((place >> 8) & 255)) AS text"
        occurrences = occurrences.selectExpr(
            *ROW_KEY,
            f"{start_expr} AS start",
            "int(place & 255) AS anchor_start",
            segment_expr,
        )
        return scratch.store(periodic_intervals), scratch.store(occurrences, "zstd")


def _find_shared_intervals(
    distinct_segments: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return the `start` and `end` of the shared windows for each segment that shares a window with another."""

    def process_groups(anchor_groups: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        collection: list[tuple] = []
        for group in anchor_groups:
            collection += group
            if len(collection) >= config.collection_size:
                yield from _find_shared_windows(collection, config)
                collection = []
        if collection:
            yield from _find_shared_windows(collection, config)

    keyed_segments = distinct_segments.select(
        "anchor", *ROW_KEY, "anchor_start", "text"
    )
    return map_groups(
        keyed_segments,
        process_groups,
        "id_hash long, text_hash long, start int, end int",
    )


def _find_shared_windows(
    collection: Sequence[tuple], config: _SearchConfig
) -> Iterator[tuple]:
    """Return one interval per segment with repeated windows. One is enough because a segment's windows all overlap."""
    _, id_hashes, text_hashes, anchor_starts, texts = zip(*collection, strict=True)
    band_width = min(_BAND_WIDTH, config.slack + 1)
    segment_ids, string_offsets, strings = zip(
        *_trim_segments(texts, anchor_starts, config.window, band_width), strict=True
    )
    bwt = transform(strings, config.folder)
    is_match = bwt.shared >= band_width - 1 + _NAME_BYTES
    string_ids, suffix_starts = (
        values[is_match | np.roll(is_match, -1)] for values in bwt.suffix_array()
    )
    matched_segment_ids = np.array(segment_ids)[string_ids]
    window_starts = np.array(string_offsets)[string_ids] + suffix_starts
    min_starts = np.full(len(texts), config.window)
    max_starts = np.full(len(texts), -1)
    np.minimum.at(min_starts, matched_segment_ids, window_starts)
    np.maximum.at(max_starts, matched_segment_ids, window_starts)
    return compress(
        zip(
            id_hashes,
            text_hashes,
            min_starts.tolist(),
            (max_starts + config.window).tolist(),
        ),
        max_starts >= 0,
    )


def _trim_segments(
    texts: Sequence[bytes], anchor_starts: Sequence[int], window: int, band_width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (segment id, offset, shortened string) for suffix sorting, which takes one pass per byte of string length.

    Equal windows have their anchor at the same offset, so each band of `band_width` offsets can be a separate string.
    All windows in a band share the same middle substring, which is dictionary-encoded as a short code.
    """
    codes: dict[bytes, bytes] = {}
    for segment_id, (text, anchor_start) in enumerate(
        zip(texts, anchor_starts, strict=True)
    ):
        for middle_start in range(
            anchor_start % band_width, len(text) - window + band_width, band_width
        ):
            start = max(middle_start - band_width + 1, 0)
            middle_end = middle_start - band_width + 1 + window
            # Byte 255 never occurs in UTF-8, so a code cannot collide with text.
            code = codes.setdefault(
                text[middle_start:middle_end], bytes([255, *divmod(len(codes), 255)])
            )
            yield segment_id, start, text[start:middle_start] + code + text[
                middle_end : middle_start + window
            ]


def _remove_spans(part: pa.RecordBatch) -> Columns:
    remainders = encode_utf8(part["text"])
    n_removed = np.zeros(len(part), np.int64)
    spans = [[]] * len(part)
    for row in np.flatnonzero(part["spans"].is_valid()).tolist():
        starts, ends = merge_intervals(
            *np.divmod(part["spans"][row].values.to_numpy(), 1 << 32)
        )
        remainders[row], n_removed[row] = (
            remove_intervals(remainders[row], starts, ends),
            (ends - starts).sum(),
        )
        spans[row] = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return {"remainder": remainders, "n_removed": n_removed, "removed_spans": spans}
