"""Detect and remove benchmark contamination in training text.

Benchmark n-grams are hashed into an index, which is broadcast. Each task hashes the n-grams of its own documents,
probes the index, and verifies every hit against the actual words. The documents are not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import exprs
from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    offsets,
    run_indices,
    expand_ranges,
    find_true_runs,
    encode_utf8,
    hash_windows,
    remove_intervals,
)
from tallyhouse.llm.rows import (
    ROW_KEY,
    Columns,
    annotate,
    column,
    row_key_columns,
    map_texts,
    restore_columns,
    text_of,
    wrapped,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import RangePartitionedWindow, sum_preceding
from tallyhouse.workspace import materialize

_REPORT_SCHEMA = """n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>,
    contaminated boolean"""


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least `min_share` of its words, and at least one.

    An n-gram is `width` consecutive words of an item, or the whole item if it is shorter. Each broadcast indexes at
    most `broadcast_bytes` of items, plus one item. A larger benchmark is split into chunks, which gives the same
    result but costs one scan of the documents per chunk.
    """

    width: int = 13
    min_share: Fraction = Fraction(1, 20)
    broadcast_bytes: int = 16 << 20


class NgramIndex:
    """Index of benchmark n-grams, storing sorted hashes and start word positions for each n-gram width."""

    def __init__(self, items: pa.Table, width: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = TokenizedTexts.of(
            encode_utf8(items["text"]), ALPHANUMERIC
        )
        self._by_width = {}
        # Prefilter with one flag per hash prefix, which rejects nearly all n-grams in a single memory access.
        bits = max((8 * len(words.starts)).bit_length(), 18)
        self._prefixes = np.zeros(1 << bits, bool)
        self._shift = np.uint64(64 - bits)
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, width)
        for size in np.unique(widths[widths > 0]).tolist():
            starts = expand_ranges(
                words.bounds[:-1][widths == size],
                words.counts[widths == size] - size + 1,
            )
            hashes = hash_windows(word_hashes, size)[starts]
            order = np.argsort(hashes)
            self._by_width[size] = hashes[order], starts[order]
            self._prefixes[hashes >> self._shift] = True

    def scan(self, words: TokenizedTexts) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a mask of the words covered by matching n-grams, and the matched item ids per document."""
        hit_mask = np.zeros(len(words.starts), bool)
        items_by_doc = defaultdict(set)
        word_hashes = words.hashes()
        for width, (index_hashes, index_starts) in self._by_width.items():
            hashes = hash_windows(word_hashes, width)
            starts = np.flatnonzero(
                self._prefixes[(hashes >> self._shift).view(np.int64)]
            )
            in_index = (
                index_hashes.take(
                    np.searchsorted(index_hashes, hashes[starts]), mode="clip"
                )
                == hashes[starts]
            )
            starts = starts[in_index & words.within_text(starts, width)]
            if not len(starts):
                continue
            # Compare each distinct n-gram with every indexed n-gram of the same hash to rule out collisions.
            ngrams = words.phrases(starts, width).dictionary_encode()
            ngram_ids = ngrams.indices.to_numpy()
            ngram_hashes = hashes[starts[np.unique(ngram_ids, return_index=True)[1]]]
            low = np.searchsorted(index_hashes, ngram_hashes)
            n_candidates = (
                np.searchsorted(index_hashes, ngram_hashes, side="right") - low
            )
            probe_ids, candidate_starts = (
                run_indices(n_candidates),
                index_starts[expand_ranges(low, n_candidates)],
            )
            equal = pc.equal(
                ngrams.dictionary.take(probe_ids),
                self._words.phrases(candidate_starts, width),
            )
            verified = equal.to_numpy(zero_copy_only=False)
            match_counts = np.bincount(probe_ids[verified], minlength=len(n_candidates))
            item_ids = [
                self._item_ids[i]
                for i in self._words.text_of(candidate_starts[verified]).tolist()
            ]
            items_by_ngram = [
                item_ids[begin:end]
                for begin, end in pairwise(offsets(match_counts).tolist())
            ]
            for doc, ngram_id in set(
                zip(words.text_of(starts).tolist(), ngram_ids.tolist(), strict=True)
            ):
                items_by_doc[doc].update(items_by_ngram[ngram_id])
            starts = starts[match_counts[ngram_ids] > 0]
            hit_mask[expand_ranges(starts, np.full(len(starts), width))] = True
        return hit_mask, {doc: ids - {None} for doc, ids in items_by_doc.items() if ids}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate documents with their n-gram overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Adds the columns `n_words`,
    `n_hit` (words covered by a matching n-gram), `item_ids` (distinct, as sorted strings), `hit_spans` (runs of matched
    words as UTF-8 byte offsets, end exclusive) and `contaminated`, replacing any input columns with these names.

    Null and empty texts have no words in either input, and long texts are never truncated. An item with a null id
    still matches but is not listed, and duplicate items count once. Duplicate rows and rows with null or duplicate ids
    each get their own result. An empty benchmark matches nothing, and empty `docs` produces no rows.
    """
    rule = rule or ContaminationRule()
    df = wrapped(docs, text_of(text_column), *row_key_columns(id_column, text_column))
    *prior_indexes, last_index = _broadcast_ngram_indexes(benchmark, rule)
    if prior_indexes:
        matches_df = reduce(
            DataFrame.union,
            (materialize(_find_ngram_matches(df, index)) for index in prior_indexes),
        )
        agg_exprs = exprs(
            "flatten(collect_list(words)) AS words",
            "flatten(collect_list(items)) AS items",
        )
        df = lookup_join(
            df, matches_df.groupBy(*ROW_KEY).agg(*agg_exprs), ROW_KEY, "left"
        )
    has_prior_indexes = bool(prior_indexes)
    min_share = rule.min_share

    def build_report(part: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(encode_utf8(part["text"]), ALPHANUMERIC)
        hit_mask, items_by_doc = last_index.value.scan(words)
        for doc in (
            np.flatnonzero(part["words"].is_valid()).tolist()
            if has_prior_indexes
            else ()
        ):
            hit_mask[words.bounds[doc] + part["words"][doc].values.to_numpy()] = True
            items_by_doc.setdefault(doc, set()).update(part["items"][doc].as_py())
        n_hit = np.diff(offsets(hit_mask)[words.bounds])
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "item_ids": [sorted(items_by_doc.get(i, ())) for i in range(len(part))],
            "hit_spans": [
                _matched_spans(words, hit_mask, i) if i in items_by_doc else []
                for i in range(len(part))
            ],
            "contaminated": (n_hit > 0)
            & (n_hit * min_share.denominator >= words.counts * min_share.numerator),
        }

    return annotate(df, build_report, _REPORT_SCHEMA)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    rule: ContaminationRule | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated documents or remove all matched spans from the text, preserving the input columns.

    Edge cases are handled as in `find_contamination`. Text with no matches, including null, is returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    df = wrapped(
        docs,
        column(id_column).alias("doc_id"),
        column(text_column).alias("text"),
        leave_out=text_column,
    )
    report_df = find_contamination(df, benchmark, rule)
    if remove == "documents":
        clean_df = report_df.filter("NOT contaminated")
    else:
        clean_df = annotate(
            wrapped(report_df, col("text"), col("hit_spans"), leave_out="text"),
            _remove_matched_spans,
            "text string",
        )
    return restore_columns(clean_df, docs.columns, text_column)


def _broadcast_ngram_indexes(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[Broadcast[NgramIndex]]:
    """Yield a broadcast index for each size-bounded chunk of the benchmark. Always yields at least one."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_of("text")
    )
    size_expr = "8L + octet_length(text) + coalesce(octet_length(item_id), 0)"
    total_bytes = items_df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    chunks = [items_df]
    if total_bytes > rule.broadcast_bytes:
        offset_df = materialize(
            RangePartitionedWindow(items_df, [], ["item_id", "text"]).scan(
                before=sum_preceding(size_expr)
            )
        )
        starts = range(0, total_bytes, rule.broadcast_bytes)
        chunks = [
            offset_df.filter(
                col("before").between(start, start + rule.broadcast_bytes - 1)
            )
            for start in starts
        ]
    for chunk in chunks:
        yield benchmark.sparkSession.sparkContext.broadcast(
            NgramIndex(chunk.toArrow(), rule.width)
        )


def _find_ngram_matches(df: DataFrame, index: Broadcast[NgramIndex]) -> DataFrame:
    """Return matched word positions (`words`) and item ids (`items`) for documents matching one benchmark chunk."""

    def scan_batch(part: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(encode_utf8(part["text"]), ALPHANUMERIC)
        hit_mask, items_by_doc = index.value.scan(words)
        return {
            **{
                name: part[name].take(pa.array(list(items_by_doc), pa.int64()))
                for name in ROW_KEY
            },
            "words": [
                np.flatnonzero(hit_mask[words.bounds[doc] : words.bounds[doc + 1]])
                for doc in items_by_doc
            ],
            "items": [sorted(ids) for ids in items_by_doc.values()],
        }

    schema = "id_hash long, text_hash long, words array<long>, items array<string>"
    return map_texts(df.drop("row"), scan_batch, schema).distinct()


def _matched_spans(
    words: TokenizedTexts, hit_mask: np.ndarray, doc: int
) -> list[tuple[int, int]]:
    in_doc = slice(words.bounds[doc], words.bounds[doc + 1])
    first, stop = find_true_runs(hit_mask[in_doc])
    starts = words.starts[in_doc][first] - words.origins[doc]
    ends = words.ends[in_doc][stop - 1] - words.origins[doc]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _remove_matched_spans(part: pa.RecordBatch) -> Columns:
    return {
        "text": [
            text
            and remove_intervals(
                text.encode(), [s["start"] for s in spans], [s["end"] for s in spans]
            ).decode()
            for text, spans in zip(
                part["text"].to_pylist(), part["hit_spans"].to_pylist(), strict=True
            )
        ]
    }
