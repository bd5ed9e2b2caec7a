"""Vectorised helpers for tokenizing the texts of an Arrow batch and hashing their words and n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Word byte classes: anything except ASCII whitespace, or only digits, letters and non-ASCII bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into one concatenated array of integers."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, gap]], ends[np.r_[gap, True]]


def remove_intervals(text: bytes, starts: Sequence[int], ends: Sequence[int]) -> bytes:
    """Remove the given intervals from `text`. They must be sorted and disjoint."""
    return b"".join(
        text[begin:stop]
        for begin, stop in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset of `data` as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def keep_leading_bytes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mask each value from `uint64_windows` to its first `counts` bytes."""
    return values & _LOW_BYTE_MASKS.take(counts, mode="clip")


def hash_spans(
    packed_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. `packed_bytes` is the output of `uint64_windows`."""
    hashes = (
        mix64(keep_leading_bytes(packed_bytes[starts], lengths))
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, chunk_counts)
    chunk_offsets = expand_ranges(1, chunk_counts) << 3
    chunks = keep_leading_bytes(
        packed_bytes[starts[span_idx] + chunk_offsets],
        lengths[span_idx] - chunk_offsets,
    )
    prefix_sums = np.cumsum(
        mix64(chunks + chunk_offsets.view(np.uint64) * HASH_MULTIPLIER)
    )
    hashes[long_spans] += np.diff(
        prefix_sums[offsets(chunk_counts)[1:] - 1], prepend=np.uint64(0)
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for step in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[step : step + num_windows]
    return window_hashes


@cache
def _build_byte_class_table(byte_class: str) -> bytes:
    pattern = re.compile(byte_class.encode())
    return bytes(bool(pattern.fullmatch(bytes([byte]))) for byte in range(256))


def byte_class_mask(data: bytes, byte_class: str) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that match the regex character class `byte_class`."""
    return np.frombuffer(data.translate(_build_byte_class_table(byte_class)), bool)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with A-Z lower-cased. Text `i` has the words `bounds[i]:bounds[i + 1]`.

    `data` holds the concatenated texts. `origins` are text offsets into it, and `starts` and `ends` are word offsets.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], byte_class: str) -> TokenizedTexts:
        """Tokenize `texts` into maximal runs of `byte_class`, which must not match the line feed separator."""
        data = b"\n".join(texts).lower()
        text_offsets = offsets([len(text) + 1 for text in texts])
        starts, ends = find_true_runs(byte_class_mask(data, byte_class))
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(
            uint64_windows(self.data), self.starts, self.ends - self.starts
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def within_text(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the windows of `width` words that do not cross a text boundary."""
        return window_starts + width <= self.bounds[self.text_of(window_starts) + 1]

    def phrases(self, window_starts: np.ndarray, width: int) -> pa.LargeBinaryArray:
        """Return each window of `width` words as bytes, with one space after every word."""
        word_indices = expand_ranges(window_starts, np.full(len(window_starts), width))
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        phrase_bytes = np.frombuffer(self.data, np.uint8).take(
            expand_ranges(self.starts[word_indices], lengths), mode="clip"
        )
        word_offsets = offsets(lengths)
        phrase_bytes[word_offsets[1:] - 1] = ord(" ")
        buffers = [
            None,
            pa.py_buffer(word_offsets[::width].copy()),
            pa.py_buffer(phrase_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(window_starts), buffers)
