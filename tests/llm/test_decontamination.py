import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import ALPHANUMERIC, TokenizedTexts
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    NgramIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir, get_executed_plan, create_dataframe

BENCHMARK_TEXT = generate_text(1, 13)
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, f"{BENCHMARK_TEXT} more"),
    (9, BENCHMARK_TEXT),
    (2, "Short, ITEM!"),
    (3, "?!"),
    (4, None),
    (None, "no id here"),
]
ROWS = [
    (1, f"{BENCHMARK_TEXT} {generate_text(2, 247)}"),
    (2, f"{BENCHMARK_TEXT} {generate_text(2, 248)}"),
    (3, "é short-item é SHORT\nitem short item."),
    (4, "short"),
    (5, "item no id here"),
    (6, BENCHMARK_TEXT.partition(" ")[2]),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(
    rows: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[tuple(words[start : start + 13])] |= (
                set() if item_id is None else {str(item_id)}
            )
    results = []
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids_by_ngram[ngram]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                ",".join(sorted(matched_ids)),
                contaminated,
            )
        )
    return results


@pytest.fixture
def benchmark(spark):
    return create_dataframe(spark, "item_id long, text string", BENCHMARK_ITEMS)


def test_stored_documents_match_brute_force_without_a_shuffle(spark):
    reference_rows = brute_force_contamination(
        read_table_rows("sf0.01", "documents", "doc_id", "text"),
        read_table_rows("sf0.01", "benchmark", "item_id", "text"),
    )
    expected = [
        (
            *counts,
            ids.count(",") + bool(ids),
            hashlib.sha256(ids.encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in reference_rows
    ]
    result = queries.benchmark_overlap(spark, get_data_dir("sf0.01"))
    assert to_multiset(result) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(broadcast_bytes=100)]
)
def test_handles_edge_cases_with_single_or_multiple_broadcasts(spark, benchmark, rule):
    result = find_contamination(documents(spark, ROWS), benchmark, rule)
    report_df = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert to_multiset(report_df) == to_multiset(
        brute_force_contamination(ROWS, BENCHMARK_ITEMS)
    )
    assert_conflicting_columns_preserved(result)


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(spark, ROWS).selectExpr("*", "'mine' AS contaminated")
    assert to_multiset(decontaminate(docs_df, benchmark)) == to_multiset(
        docs_df.filter("(doc_id IN (1, 3, 5)) IS NOT TRUE")
    )
    cleaned_df = decontaminate(docs_df, benchmark, "spans")
    texts = dict(cleaned_df.select("doc_id", "text").collect())
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [texts[doc_id] for doc_id in (2, 3, 4, 9000)] == [
        f" {generate_text(2, 248)}",
        "é  é .",
        "short",
        None,
    ]


def test_hash_collision_is_not_a_match():
    with patch.object(
        TokenizedTexts,
        "hashes",
        lambda tokenized: np.ones(len(tokenized.starts), np.uint64),
    ):
        index = NgramIndex(
            pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
        )
        match_mask, item_ids_by_doc = index.scan(
            TokenizedTexts.of([b"x y", b"x c d"], ALPHANUMERIC)
        )
    assert (match_mask.tolist(), item_ids_by_doc) == (
        [False, False, False, True, True],
        {1: {"2"}},
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert decontaminate(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
