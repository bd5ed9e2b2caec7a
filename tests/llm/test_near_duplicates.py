from collections import defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.near_duplicates import (
    ChosenPathJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir


def brute_force_near_duplicates(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    parent = list(range(len(rows)))
    for row_idx, (_, text, *_) in enumerate(rows):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if len(shingle_sets[a] & shingle_sets[b]) >= threshold * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            parent[find_root(b)] = find_root(a)
    ids_by_root = defaultdict(set)
    for row_idx, row in enumerate(rows):
        ids_by_root[find_root(row_idx)] |= {row[0]} - {None}
    group_ids = [
        min(ids_by_root[find_root(row_idx)], default=None)
        for row_idx in range(len(rows))
    ]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids, strict=True)
    ]


def make_numbered_words(prefix: object, num_shingles: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(num_shingles + 4))


def test_stored_documents_match_brute_force(spark):
    expected = brute_force_near_duplicates(
        read_table_rows("sf0.01", "documents", "doc_id", "text"), Fraction(85, 100)
    )
    assert to_multiset(
        queries.near_copy_groups(spark, get_data_dir("sf0.01"))
    ) == to_multiset(expected)


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    rows = [(2 * pair, make_numbered_words(pair, 100)) for pair in range(1000)]
    rows += [
        (2 * pair + 1, make_numbered_words(pair, 85 - pair % 2)) for pair in range(1000)
    ]
    duplicates_df = find_near_duplicate_groups(
        documents(spark, rows), queries.NEAR_COPIES
    ).filter("NOT kept")
    assert {row.doc_id for row in duplicates_df.collect()} == set(range(1, 2000, 4))


def test_clusters_larger_than_block_size_match_brute_force(spark):
    base_text = generate_text(1, 150)
    revisions = [generate_text(2, 150)]
    for step in range(120):
        revisions.append(
            apply_random_edits(revisions[step * 2 // 3], step, 1 + step % 3)
        )
    texts = [
        *(apply_random_edits(base_text, seed, 1 + seed % 2) for seed in range(120)),
        *revisions,
        *[generate_text(3, 40)] * 100,
    ]
    rows = [
        *enumerate(texts),
        (500, "Two WORDS"),
        (501, "two\twords "),
        (502, "two words more"),
        *EDGE_CASE_ROWS,
    ]
    join = replace(queries.NEAR_COPIES, leaf_size=4, block_size=8)
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), join)
    ) == to_multiset(brute_force_near_duplicates(rows, join.threshold))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (None, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 2, 1)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(3,), *((row[0],) for row in set(EDGE_CASE_ROWS))]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathJoin(recall=0.9).trees
        < ChosenPathJoin().trees
        < ChosenPathJoin(depth=16).trees
    )
    assert ChosenPathJoin(threshold=1).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)
