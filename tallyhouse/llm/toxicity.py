"""Toxicity scoring by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is compressed
with both, and counts as evidence if the toxic dictionary saves more bytes than a calibrated threshold. A logistic
regression maps the total and the density of a document's evidence to its score.

Abusive words are only a few percent of a text, and in raw text their savings are masked by random subword matches.
Two steps remove that noise. Each word is hashed to a fixed-length code, as in word-based compressors, so a match is
always a whole word or phrase. And each dictionary is trained on its class's text without the words that are similarly
frequent in both classes. If toxic text is just non-toxic text with abuse inserted, the non-toxic dictionary is empty.

Long words are preceded by a code for their prefix (stem), which pools word forms too rare to be discriminative alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    uint64_windows,
    offsets,
    run_indices,
    expand_ranges,
    hash_spans,
    encode_utf8,
    hash_windows,
)
from tallyhouse.llm.rows import (
    Columns,
    annotate,
    column,
    restore_columns,
    slice_batch,
    text_of,
    wrapped,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace

_CODE_BYTES = 8
_STEM_BYTES = 6
_WINDOW_WORDS = 16
# zstandard stores a frame uncompressed unless it saves several bytes, so each window is prefixed with padding. One more
# padding word follows, as the last eight bytes are not searched for matches. Zeros would match a dictionary's header.
_PADDING, _PADDING_WORDS = 0xA5A5A5A5A5A5A5A5, 4
# Set explicitly: a compression level would derive these from dictionary size and treat the two differently.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 6,
    "search_log": 3,
    "hash_log": 16,
    "chain_log": 16,
}
_DICTIONARY_BYTES = 1 << 16
# Minimum frequency ratio between the classes, and minimum G statistic, for a word to count as discriminative.
_MIN_LIFT, _SIGNIFICANT = 8, 15
_FOLDS = 4
# Features saturate once the bytes saved amount to about this many words.
_PLENTY = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, documents: Sequence[np.ndarray], is_toxic: np.ndarray
    ) -> CompressionDictionaries:
        docs_by_class = list(compress(documents, is_toxic)), list(
            compress(documents, ~is_toxic)
        )
        return cls(
            *map(
                _train_dictionary,
                docs_by_class,
                _select_discriminative_words(*docs_by_class),
            )
        )

    def margins(
        self, codes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's margin (bytes the toxic dictionary saves over the other) and document index."""
        window_counts = -(-word_counts // _WINDOW_WORDS)
        doc_indices = run_indices(window_counts)
        lengths = np.minimum(
            word_counts[doc_indices] - expand_ranges(0, window_counts) * _WINDOW_WORDS,
            _WINDOW_WORDS,
        )
        starts = offsets(lengths + _PADDING_WORDS)
        padded = np.full(starts[-1] + _PADDING_WORDS, _PADDING, np.uint64)
        padded[expand_ranges(starts[:-1] + _PADDING_WORDS, lengths)] = codes
        data = padded.tobytes()
        frames = [
            data[start : end + _CODE_BYTES]
            for start, end in pairwise((starts * _CODE_BYTES).tolist())
        ]
        return (
            _compressed_sizes(frames, self.ordinary)
            - _compressed_sizes(frames, self.toxic),
            doc_indices,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries, the margin in bytes that a window must exceed, and the regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_bytes: int = 12 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityModel:
        """Train on the documents whose id appears in `labels`, where `toxic` is 1 or 0.

        Each class is sampled by text hash, up to `max_documents` distinct texts and `max_bytes` in total. Null ids,
        null labels and empty texts are ignored, and conflicting labels resolve to 1. If either class has no examples,
        every text scores 0.
        """
        sample = _sample_training_docs(
            docs, labels, max_documents, max_bytes, id_column, text_column
        )
        documents = []
        for batch_slice in (
            batch_slice
            for batch in sample.to_batches()
            for batch_slice in slice_batch(batch)
        ):
            codes, word_counts = _encode_texts(encode_utf8(batch_slice["text"]))
            documents += np.split(codes, offsets(word_counts)[1:-1])
        is_novel = _novel_document_mask(documents)
        return cls._calibrated(
            list(compress(documents, is_novel)),
            sample["toxic"].to_numpy()[is_novel].astype(bool),
        )

    @classmethod
    def _calibrated(
        cls, documents: list[np.ndarray], is_toxic: np.ndarray
    ) -> ToxicityModel:
        """Build a model, fitting the threshold and regression weights on out-of-fold margins."""
        if is_toxic.all() or not is_toxic.any():
            return cls(CompressionDictionaries(b"", b""), 0, (-np.inf, 0.0, 0.0))
        word_counts = np.array([len(codes) for codes in documents], np.int64)
        fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % _FOLDS
        fold_results = []
        for held_out in (fold_ids == fold for fold in range(_FOLDS)):
            dictionaries = CompressionDictionaries.train(
                list(compress(documents, ~held_out)), is_toxic[~held_out]
            )
            margins, doc_indices = dictionaries.margins(
                _concat_documents(list(compress(documents, held_out))),
                word_counts[held_out],
            )
            fold_results.append((margins, np.flatnonzero(held_out)[doc_indices]))
        margins, doc_indices = map(np.concatenate, zip(*fold_results, strict=True))
        fits = [
            _fit_logistic_regression(
                _build_features(margins, doc_indices, word_counts, candidate), is_toxic
            )
            for candidate in range(_CODE_BYTES)
        ]
        threshold = int(np.argmin([loss for _, loss in fits]))
        return cls(
            CompressionDictionaries.train(documents, is_toxic),
            threshold,
            tuple(fits[threshold][0].tolist()),
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        codes, word_counts = _encode_texts(texts)
        features = _build_features(
            *self.dictionaries.margins(codes, word_counts), word_counts, self.threshold
        )
        return np.where(
            word_counts > 0, _sigmoid((features * self.weights).sum(axis=1)), 0.0
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, where 0.5 or higher means more likely toxic than not.

    The score covers the full text, however long, and depends on nothing else, so duplicates get the same score.
    Null texts and texts without words score 0. No shuffle is needed. Other columns pass through, and an existing
    `toxicity` is overwritten. Empty input gives empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"toxicity": model.scores(encode_utf8(batch["text"]))}

    return annotate(wrapped(docs, text_of(text_column)), score_batch, "toxicity double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents whose toxicity is below `threshold`, with their original columns. Null and empty texts stay."""
    scored = score_toxicity(
        wrapped(docs, column(text_column).alias("text"), leave_out=text_column), model
    )
    return restore_columns(
        scored.filter(col("toxicity") < threshold), docs.columns, text_column
    )


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    id_column: str,
    text_column: str,
) -> pa.Table:
    """Sample labelled texts by hash and size alone, so only the selected texts are shuffled and collected."""
    texts = docs.select(column(id_column).alias("id"), text_of(text_column)).withColumn(
        "draw", xxhash64("text")
    )
    labels_by_id = labels.groupBy(column(id_column).alias("id")).agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    sizes = texts.selectExpr("id", "draw", "octet_length(text) AS size").filter(
        col("size").between(1, max_bytes)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        labelled = scratch.store(
            lookup_join(sizes, labels_by_id, "id")
            .groupBy("draw", "size")
            .agg(F.max("toxic").alias("toxic"))
        )
        toxic, non_toxic = (
            labelled.filter(predicate).orderBy("draw").limit(max_documents)
            for predicate in ("toxic", "NOT toxic")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        selected = (
            toxic.union(non_toxic)
            .withColumn("so_far", cumulative_bytes)
            .filter(col("so_far") <= max_bytes)
        )
        sample = (
            texts.join(broadcast(selected), "draw")
            .select("draw", "toxic", "text")
            .distinct()
        )
        return sample.toArrow().sort_by("draw")


def _encode_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word codes and the count per text. A long word's stem counts as an extra word."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    lengths = words.ends - words.starts
    has_stem = lengths > _STEM_BYTES
    code_offsets = offsets(1 + has_stem)
    starts = np.repeat(words.starts, 1 + has_stem)
    lengths = np.repeat(lengths, 1 + has_stem)
    lengths[code_offsets[:-1][has_stem]] = _STEM_BYTES
    return hash_spans(uint64_windows(words.data), starts, lengths), np.diff(
        code_offsets[words.bounds]
    )


def _concat_documents(documents: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *documents])


def _novel_document_mask(documents: Sequence[np.ndarray]) -> np.ndarray:
    """Flag documents with mostly unseen five-word shingles. Near-duplicates would make any word look discriminative."""
    shingles = [
        np.unique_counts(hash_windows(codes, min(len(codes), 5))).values
        for codes in documents
    ]
    shingle_counts = np.array(
        [len(doc_shingles) for doc_shingles in shingles], np.int64
    )
    first_seen = run_indices(shingle_counts)[
        np.unique(_concat_documents(shingles), return_index=True)[1]
    ]
    return 2 * np.bincount(first_seen, minlength=len(shingles)) > shingle_counts


def _select_discriminative_words(
    *docs_by_class: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Return each class's significant words by descending G statistic. Spurious ones would offset real evidence."""
    doc_frequencies = [
        np.unique_counts(
            _concat_documents([np.unique_counts(codes).values for codes in class_docs])
        )
        for class_docs in docs_by_class
    ]
    words = np.unique_counts(
        _concat_documents([class_counts.values for class_counts in doc_frequencies])
    ).values
    counts = np.zeros((2, len(words)))
    for class_index, (class_words, frequencies) in enumerate(doc_frequencies):
        counts[class_index, np.searchsorted(words, class_words)] = frequencies
    exposure = counts.sum(axis=1, keepdims=True) + 1
    expected = counts.sum(axis=0) * exposure / exposure.sum()
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    rates = counts / exposure
    selected_by_class = map(
        np.flatnonzero,
        (rates >= _MIN_LIFT * rates[::-1]) & (g_statistic >= _SIGNIFICANT),
    )
    return [
        words[indices[np.argsort(-g_statistic[indices], kind="stable")]]
        for indices in selected_by_class
    ]


def _train_dictionary(documents: Sequence[np.ndarray], telling: np.ndarray) -> bytes:
    """Train a dictionary on the discriminative words (`telling`), filling spare space with any the trainer skipped."""
    codes = _concat_documents(documents)
    training_data = codes[np.isin(codes, telling)].tobytes()
    segment_size = 8 * _CODE_BYTES
    samples = [
        training_data[start : start + segment_size]
        for start in range(0, len(training_data), segment_size)
    ]
    trained = b""
    # The zstandard trainer requires at least this many samples.
    if len(samples) >= 8:
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=segment_size, d=_CODE_BYTES
        ).as_bytes()
    skipped = telling[~np.isin(telling, uint64_windows(trained))]
    return (skipped[::-1].tobytes() + trained)[-_DICTIONARY_BYTES:]


def _compressed_sizes(frames: Sequence[bytes], dictionary_bytes: bytes) -> np.ndarray:
    # As raw content, both dictionaries use the same entropy tables, so a window matching neither has a margin of 0.
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes.rjust(_CODE_BYTES), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        window_log=14, write_content_size=False, **_ZSTD_PARAMS
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, frames)), np.int64, len(frames)
    )


def _build_features(
    margins: np.ndarray,
    doc_indices: np.ndarray,
    word_counts: np.ndarray,
    threshold: int,
) -> np.ndarray:
    """Build per-document features: an intercept, and tanh-saturated bytes saved in total and per 100 words."""
    bytes_saved = np.bincount(
        doc_indices, np.where(margins > threshold, margins, 0), len(word_counts)
    )
    raw_features = np.column_stack(
        [bytes_saved, 100 * bytes_saved / np.maximum(word_counts, 100)]
    )
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            _PLENTY * np.tanh(raw_features / (_PLENTY * _CODE_BYTES)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit by Newton's method and return the weights and log loss. All weights but the intercept are non-negative."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    if (weights[1:] < 0).any():
        return _fit_logistic_regression(
            features * np.r_[True, weights[1:] > 0], labels, l2_penalty
        )
    return weights, float(
        np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()
    )
