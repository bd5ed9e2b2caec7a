"""Exact token counts, with very long documents split into overlapping chunks and tokenized in parallel.

Each chunk is encoded independently, with offsets. Adjacent chunks are spliced at a position in their overlap where
both start a pre-token, the token ids on either side match, and neither chunk edge is close. Such a splice point is
guaranteed to be stable: the pre-tokenizer scans left to right with no lookbehind, so two scans that share a boundary
agree from there on; its lookahead is only a few characters, so truncating the left chunk cannot have shifted the
boundary; and the model never merges across pre-tokens. If an overlap has no splice point, the text is re-chunked
with a larger overlap, in the worst case until it is a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyhouse.functions.text import exprs
from tallyhouse.llm.arrays import encode_utf8
from tallyhouse.llm.rows import (
    ROW_KEY,
    Columns,
    annotate,
    row_key_columns,
    map_batches,
    text_of,
    unwrap_rows,
    wrapped,
)
from tallyhouse.llm.tokenizer import Encoder, encoder_of, broadcast_vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize

_OVERLAP_GROWTH_FACTOR = 8
# Pre-tokens may be wrong within this many characters of a chunk edge, plus the length of the longest special token.
_LOOK_AHEAD = 8
_FINGERPRINT_BITS = 20


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Add `n_tokens`, the token count of each document's full text, using the `tokenizers` file `vocabulary`.

    No special tokens, truncation or padding are applied. Texts of up to `chunk_chars` characters are encoded whole,
    without a shuffle. Longer texts are split into chunks that initially extend `overlap` characters on each side.

    Null and empty texts have 0 tokens. Duplicate rows and rows with null or duplicate ids each get a count.
    Other columns pass through, and an existing `n_tokens` is overwritten. Empty input gives empty output.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)
    rows = wrapped(docs, text_of(text_column), *row_key_columns(id_column, text_column))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {"n_tokens": encoder_of(vocabulary_bc).count(encode_utf8(batch["text"]))}

    if not Encoder(vocabulary_bc.value.decode()).splits_locally:
        return annotate(rows, count_batch, "n_tokens long")
    is_long = length("text") > chunk_chars
    long_rows = materialize(rows.filter(is_long))
    long_counts = lookup_join(
        long_rows,
        _count_tokens_chunked(
            long_rows.select(*ROW_KEY, "text"), vocabulary_bc, chunk_chars, overlap
        ),
        ROW_KEY,
    )
    return annotate(rows.filter(~is_long), count_batch, "n_tokens long").union(
        unwrap_rows(long_counts, "n_tokens")
    )


def _count_tokens_chunked(
    texts: DataFrame, vocabulary: Broadcast[bytes], chunk_chars: int, overlap: int
) -> DataFrame:
    aligned_counts = []
    with ScratchSpace(texts.sparkSession) as scratch:
        while True:
            chunks = _split_into_chunks(texts, max(chunk_chars, 2 * overlap), overlap)
            counts = scratch.store(
                _merge_chunk_counts(_encode_chunks(chunks, vocabulary, overlap))
            )
            aligned_counts.append(counts.filter("aligned").drop("aligned"))
            unaligned = counts.filter("NOT aligned")
            if unaligned.isEmpty():
                return materialize(reduce(DataFrame.union, aligned_counts))
            texts, overlap = (
                lookup_join(texts, unaligned, ROW_KEY, "left_semi"),
                overlap * _OVERLAP_GROWTH_FACTOR,
            )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, deduplicated and distributed evenly across partitions."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for id_hash, text_hash, text_scalar in zip(*batch.columns, strict=True):
                text = text_scalar.as_py()
                starts = range(0, len(text), chunk_chars)
                yield {
                    "id_hash": [id_hash.as_py()] * len(starts),
                    "text_hash": [text_hash.as_py()] * len(starts),
                    "number": range(len(starts)),
                    "origin": [max(start - overlap, 0) for start in starts],
                    "is_last": [start == starts[-1] for start in starts],
                    "text": [
                        text[max(start - overlap, 0) : start + chunk_chars + overlap]
                        for start in starts
                    ],
                }

    schema = "id_hash long, text_hash long, number long, origin long, is_last boolean, text string"
    return map_batches(texts, split_batches, schema).distinct()


def _encode_chunks(
    chunks: DataFrame, vocabulary: Broadcast[bytes], overlap: int
) -> DataFrame:
    """Tokenize each chunk and emit two rows, one for the boundary (`seam`) at each end.

    `marks` identifies the candidate splice points near the boundary, and `counts` holds the token count before each.
    A text's outer boundaries use only `settled`: 0 for the first chunk's start, the last chunk's total for its end.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            for row_index in range(len(batch)):
                (chunk,) = batch.slice(row_index, 1).to_pylist()
                n_tokens, positions, fingerprints, counts = _find_splice_points(
                    encoder, chunk["text"], chunk["origin"]
                )
                head_mask = positions <= 2 * overlap
                tail_mask = positions >= len(chunk["text"]) - 2 * overlap
                # Tokens are only valid after the splice with the previous chunk, so the next splice must follow it.
                tail_mask &= ~head_mask if chunk["number"] else True
                yield {
                    **{name: [chunk[name]] * 2 for name in ROW_KEY},
                    "seam": [chunk["number"], chunk["number"] + 1],
                    "is_left": [False, True],
                    "settled": [
                        None if chunk["number"] else 0,
                        n_tokens if chunk["is_last"] else None,
                    ],
                    "marks": [fingerprints[head_mask], fingerprints[tail_mask]],
                    "counts": [counts[head_mask], counts[tail_mask]],
                }

    boundary_fields = "seam long, is_left boolean, settled long, marks array<long>, counts array<long>"
    return map_batches(
        chunks, encode_batches, f"id_hash long, text_hash long, {boundary_fields}"
    )


def _find_splice_points(
    encoder: Encoder, text: str, chunk_offset: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's token count and its candidate splice points: pre-token starts away from the chunk edges.

    Each candidate has a position in the chunk, a fingerprint of its position in the full text and the adjacent token
    ids, and the number of tokens before it.
    """
    encoding = encoder.library.encode(text, add_special_tokens=False)
    ids = np.array(encoding.ids, np.int64)
    spans = encoding.offsets
    counts = np.flatnonzero(np.diff(np.array(encoding.word_ids, np.int64))) + 1
    positions = np.array(
        [spans[token_index][0] for token_index in counts.tolist()], np.int64
    )
    margin = encoder.longest_special + _LOOK_AHEAD
    is_interior = (positions >= margin) & (positions <= len(text) - margin)
    positions, counts = positions[is_interior], counts[is_interior]
    fingerprints = (chunk_offset + positions) << _FINGERPRINT_BITS | (
        ids[counts - 1] * 1_000_003 + ids[counts]
    ) % (1 << _FINGERPRINT_BITS)
    return len(ids), positions, fingerprints, counts


def _merge_chunk_counts(chunk_edges: DataFrame) -> DataFrame:
    """Sum token counts per text. Each boundary adds the left chunk's count before the splice, minus the right's."""
    boundaries = chunk_edges.groupBy(*ROW_KEY, "seam").agg(
        *exprs(
            "max(settled) AS settled",
            "first(struct(marks, counts)) FILTER (WHERE is_left) AS lhs",
            "first(struct(marks, counts)) FILTER (WHERE NOT is_left) AS rhs",
        )
    )
    tokens_before = "get({0}.counts, int(array_position({0}.marks, mark)) - 1)".format
    return (
        boundaries.selectExpr(
            "*", "array_min(array_intersect(lhs.marks, rhs.marks)) AS mark"
        )
        .selectExpr(
            *ROW_KEY,
            f"coalesce(settled, {tokens_before('lhs')} - {tokens_before('rhs')}) AS gain",
        )
        .groupBy(*ROW_KEY)
        .agg(*exprs("sum(gain) AS n_tokens", "every(gain IS NOT NULL) AS aligned"))
    )
