import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.collection_bwt import MAX_LCP, transform
from tallyhouse.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir


def brute_force_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Remove repeated substrings by brute force and return (ID, remaining bytes, removed spans) for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    hash_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if hash_counts[hash(text[start : start + min_length])] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        remainder = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (row[0], remainder, tuple((span[0], span[-1] + 1) for span in spans))
        )
    return results


def outcome(result) -> Counter:
    return Counter(
        (row.doc_id, bytes(row.remainder), tuple(map(tuple, row.removed_spans)))
        for row in result.collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes), min_size=1
    ),
    st.integers(1, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block_size):
    tmp_dir = tmp_path_factory.mktemp("passes")
    bwt = transform(strings, tmp_dir.as_uri(), block_size)
    positions = list(zip(*bwt.suffix_array(), strict=True))
    suffixes = [strings[string_idx][start:] for string_idx, start in positions]
    assert suffixes == sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    assert bwt.shared.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    assert all(
        not start or strings[s][start - 1] == symbol
        for (s, start), symbol in zip(positions, bwt.symbols)
    )
    assert not list(tmp_dir.iterdir())


def test_long_common_prefixes_saturate(tmp_path):
    assert (
        transform([b"a" * 300], tmp_path.as_uri()).shared[-50:].tolist()
        == [*range(250, 255)] + [MAX_LCP] * 45
    )


def test_stored_documents_match_brute_force(spark):
    rows = read_table_rows("sf0.01", "documents", "doc_id", "text")
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for (doc_id, remainder, spans), size in zip(
            brute_force_remove_repeats(rows, 200), sizes, strict=True
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, get_data_dir("sf0.01"))
    ) == to_multiset(expected)


def test_handles_edge_cases_and_repeat_count_exceeding_collection_size(spark):
    passage = generate_text(1, 60)
    at_threshold = "".join(map(str, range(100, 167)))
    below_threshold = "".join(map(str, range(200, 267)))
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed - 500, 40)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"<{at_threshold[:200]}>",
        f"({at_threshold[:200]})",
        f"<{below_threshold[:199]}>",
        f"({below_threshold[:199]})",
        "ab" * 101,
        "cd" * 100,
    ]
    texts += [
        generate_text(2, 50) * 2,
        generate_text(3, 400),
        apply_random_edits(generate_text(3, 400), 1, 5),
        passage[:150],
        passage[150:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = remove_repeats(documents(spark, rows), collection_size=6)
    assert outcome(result) == Counter(brute_force_remove_repeats(rows, 200))
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("size", [3, 18, 300])
def test_custom_min_lengths_match_brute_force_on_binary_alphabet(spark, size):
    rng = random.Random(size)
    fragments = [
        "".join(rng.choices("ab", (5, 1), k=rng.randint(1, size))) for _ in range(8)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for doc_id in range(30)
    ]
    assert outcome(remove_repeats(documents(spark, rows), size)) == Counter(
        brute_force_remove_repeats(rows, size)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
