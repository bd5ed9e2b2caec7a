"""Run a `tokenizers` vocabulary on the executors, with a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    keep_leading_bytes,
    uint64_windows,
    offsets,
    expand_ranges,
)
from tallyhouse.sources.files import read_bytes

# The two pre-tokenizers with known split rules: GPT-2's byte-level one, and CLIP's, which drops whitespace.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Both treat a word of Latin-1 letters as one pre-token, and map non-printable bytes to code points from U+0100 up.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_BYTE_LETTERS = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_BLANKS, _STOPS = b" \n", b"!\"#$%&'()*+,-./:;=?@"
_OTHER, _BLANK, _STOP, _VISIBLE, _ALPHANUMERIC, _WIDE = range(6)
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _classify_byte(byte: int) -> int:
    if byte in _BLANKS or byte in _STOPS:
        return _BLANK if byte in _BLANKS else _STOP
    if 0x20 < byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _VISIBLE
    return _WIDE if byte >= 0x80 else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the vocabulary file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer's JSON file from local disk or any file system that Spark supports."""
    uri = f"file:{os.path.abspath(path)}" if os.path.isfile(path) else path
    return spark.sparkContext.broadcast(read_bytes(spark, uri))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Broadcast[bytes]) -> Encoder:
    """Return this Python worker's encoder, cached across the tasks of a job."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary.value.decode())


class Encoder:
    """Produces the same token ids as `tokenizers`, without added special tokens, truncation or padding.

    `splits_locally` is true if the pre-tokenizer is known to scan left to right with no lookbehind and only a few
    characters of lookahead. Only then is it safe to split a text; otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(tokenizer_json)
        self.longest_special = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self.splits_locally = _splits_locally(config)
        self._lower_case = config["normalizer"] is not None

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self.splits_locally:
            ids, counts = _flatten_token_ids(
                [self._encode_whole(text.decode(errors="replace")) for text in texts]
            )
            return ids, offsets(counts)
        id_starts, counts, text_bounds = self._look_up(texts)
        return (
            self._memo.ids[expand_ranges(id_starts, counts)],
            offsets(counts)[text_bounds],
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        if not self.splits_locally:
            return np.diff(self.encode(texts)[1])
        _, counts, text_bounds = self._look_up(texts)
        return np.diff(offsets(counts)[text_bounds])

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache()

    def _encode_whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word_bytes: bytes) -> list[int]:
        """Encode a word. Plain words go directly to the model, which is four times as fast as the full pipeline."""
        word = word_bytes.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(
            word := word.lstrip(" \n") if self._lower_case else word
        ):
            return self._encode_whole(word)
        pre_token = (
            (word.lower() if self._lower_case else word)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_LETTERS)
        )
        return [token.id for token in self.library.model.tokenize(pre_token)]

    def _look_up(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        boundaries = _find_word_boundaries(data, text_offsets)
        return *self._memo.find(
            data, boundaries[:-1], np.diff(boundaries), self._encode_word
        ), np.searchsorted(boundaries, text_offsets)


class WordTokenCache:
    """A direct-mapped cache from words to token ids, cleared when full.

    Entries store the word's bytes and length, so a hash collision never causes a false hit. Words too long for an
    entry are re-encoded on every call. With the default `capacity` the cache uses at most about 150 MB.
    """

    _KEY_PARTS = 3
    _LONGEST = 8 * _KEY_PARTS - 1

    def __init__(self, capacity: int = 1 << 21) -> None:
        self._capacity = capacity
        self._slot_bits = capacity.bit_length() + 1
        self._start_afresh()

    def find(
        self,
        data: bytes,
        starts: np.ndarray,
        lengths: np.ndarray,
        encode: Callable[[bytes], list[int]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset into `ids` and token count, encoding cache misses. Valid until the next call."""
        if self._entries >= self._capacity or self._used >= 4 * self._capacity:
            self._start_afresh()
        keys = self._keys_of(data, starts, lengths)
        slots = np.zeros(len(starts), np.uint64)
        for part in keys:
            slots = (slots ^ (slots >> np.uint64(29)) ^ part) * HASH_MULTIPLIER
        slots = (slots >> np.uint64(64 - self._slot_bits)).view(np.int64)
        candidates = self._table.take(self._slots[slots], axis=0)
        is_miss = lengths > self._LONGEST
        for index, part in enumerate(keys):
            is_miss |= candidates[:, index] != part
        extents = candidates[:, -1].astype(np.int64)
        if len(misses := np.flatnonzero(is_miss)):
            spans = zip(
                starts[misses].tolist(),
                (starts + lengths)[misses].tolist(),
                strict=True,
            )
            word_to_index: dict[bytes, int] = {}
            word_indices = np.array(
                [
                    word_to_index.setdefault(data[start:end], len(word_to_index))
                    for start, end in spans
                ]
            )
            extents[misses] = self._store_ids(list(map(encode, word_to_index)))[
                word_indices
            ]
            to_insert = misses[np.unique(word_indices, return_index=True)[1]]
            to_insert = to_insert[lengths[to_insert] <= self._LONGEST][
                : self._capacity - self._entries
            ]
            entries = self._entries + np.arange(len(to_insert))
            self._table[entries] = np.column_stack(
                [
                    *(part[to_insert] for part in keys),
                    extents[to_insert].view(np.uint64),
                ]
            )
            self._slots[slots[to_insert]] = entries
            self._entries += len(to_insert)
        return extents >> 32, extents & 0xFFFFFFFF

    def _keys_of(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        windows = uint64_windows(data + bytes(self._LONGEST))
        keys = [
            keep_leading_bytes(windows[starts + 8 * part], lengths - 8 * part)
            for part in range(self._KEY_PARTS)
        ]
        keys[-1] |= lengths.view(np.uint64) << np.uint64(56)
        return keys

    def _store_ids(self, encoded: list[list[int]]) -> np.ndarray:
        """Append the words' token ids to `ids`, and return each word's offset and length packed into one integer."""
        ids, counts = _flatten_token_ids(encoded)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        return (start + offsets(counts)[:-1]) << 32 | counts

    def _start_afresh(self) -> None:
        # Entry 0 is a sentinel: the empty word, which never matches.
        self._entries, self._used = 1, 0
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._table = np.zeros((self._capacity, self._KEY_PARTS + 1), np.uint64)
        self.ids = np.zeros(5 * self._capacity, np.uint32)


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets, plus the positions where both known pre-tokenizers split regardless of context.

    These are before a space or newline that follows a non-whitespace character, and before punctuation that
    follows an ASCII letter or digit. No pre-token or special token spans such a boundary.
    """
    raw = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == _BLANK) & (before >= _STOP)) | (
        (after == _STOP) & (before == _ALPHANUMERIC)
    )
    after_multibyte = np.flatnonzero((after == _BLANK) & (before == _WIDE)) + 1
    second_last = raw.take(after_multibyte - 2, mode="clip")
    third_last = raw.take(after_multibyte - 3, mode="clip")
    is_boundary[
        after_multibyte[
            np.isin(
                np.where(second_last >= 0xC0, second_last, third_last),
                _UNICODE_SPACE_LEAD_BYTES,
            )
        ]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_locally(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"]
    steps = pre_tokenizer.get("pretokenizers", [])
    is_byte_level = normalizer is None and _BYTE_LEVEL.items() <= pre_tokenizer.items()
    is_word_split = (
        normalizer == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and len(steps) == 2
        and steps[0] == _WORD_SPLIT
        and (_BYTE_LEVEL | {"use_regex": False}).items() <= steps[1].items()
    )
    special_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"].encode()} & {*_BLANKS, *_STOPS}
        for token in config["added_tokens"]
    )
    return (
        (is_byte_level or is_word_split)
        and special_tokens_safe
        and not config["model"].get("dropout")
    )
