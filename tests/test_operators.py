"""Compare the generic operators with plain Python or equivalent, non-scalable Spark implementations."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.errors import (
    InvalidKeysError,
    MissingColumnsError,
    InvalidTimestampError,
)
from tallyhouse.operators import pairs
from tallyhouse.operators.conform import (
    conform_to_schema,
    parse_timestamps,
    add_audit_columns,
)
from tallyhouse.operators.constraints import (
    flag_missing_parent,
    require_parseable_timestamps,
    require_valid_keys,
)
from tallyhouse.operators.graph import connected_components, compute_pagerank
from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.operators.ordered import (
    RangePartitionedWindow,
    as_of_join,
    compute_exact_quantiles,
    sum_preceding,
    next_non_null,
    previous_non_null,
)
from tallyhouse.operators.reshape import fill_date_gaps
from tallyhouse.operators.versions import apply_changes
from tallyhouse.tables import ITEMS, PAYMENTS, TableSpec
from tallyhouse.workspace import materialize, get_shared_root
from tests.support import to_multiset, create_dataframe


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = create_dataframe(
        spark, "k string, v int", [("a", 1), ("a", 1), ("a ", 2), (None, 3), ("b", 4)]
    )
    lookup_df = create_dataframe(
        spark, "k string, w int", [("a", 10), (None, 20), ("c", 30)]
    )
    assert to_multiset(lookup_join(df, lookup_df, "k", how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("other_type", ["bigint", "decimal(9, 2)", "string"])
def test_lookup_join_matches_keys_of_different_types(spark, how, other_type):
    df = create_dataframe(spark, "k int", [(1,), (2,), (2,), (None,)])
    lookup_df = spark.range(2, 4).selectExpr(
        f"cast(id AS {other_type}) AS k", "id AS w"
    )
    assert to_multiset(lookup_join(df, lookup_df, "k", how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize(
    ("words", "key_type"), [(1, "int"), (2**20, "bigint"), (2**20, "string")]
)
def test_apply_changes_is_exact_regardless_of_key_filter_saturation(
    spark, monkeypatch, words, key_type
):
    monkeypatch.setattr("tallyhouse.operators.joins.FILTER_WORDS", words)
    unchanged_rows = [("old", k) for k in (None, *range(100))] * 2
    base_df = create_dataframe(
        spark,
        "v string, k int",
        unchanged_rows + [("old", k) for k in range(100, 200)] * 2,
    )
    columns = f"{key_type}(id) AS k", "'new' AS v", "0 AS changed_at", "id AS change_id"
    changes_df = spark.range(100, 300).selectExpr(*columns)
    current_df = apply_changes(base_df, changes_df, ["k"]).selectExpr("v", "int(k)")
    assert to_multiset(current_df) == to_multiset(
        unchanged_rows + [("new", k) for k in range(100, 300)]
    )


def test_cooccurring_pairs_cleans_up_intermediate_files(spark):
    df = create_dataframe(spark, "g int, m int", [(1, 1), (1, 2), (2, 1), (2, 2)])
    paths_before = set(Path(get_shared_root(spark)).glob("*"))
    assert pairs.find_cooccurring_pairs(df, "g", "m").count() == 1
    assert len(set(Path(get_shared_root(spark)).glob("*")) - paths_before) == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_emits_each_combination_exactly_once(spark, how):
    sizes = {
        "both": (11, 9),
        "firsts": (12, 0),
        "seconds": (0, 12),
        "few": (1, 2),
        "none": (0, 0),
        "stray": (8, 8),
    }
    parent_df = create_dataframe(
        spark,
        "k string, p int",
        [(key, 1) for key in [*sizes, "alike"] if key != "stray"],
    )
    # Identical rows all map to one tile, leaving the other tiles for their key empty.
    duplicate_rows = [("alike", 0)] * 7
    first_df, second_df = (
        create_dataframe(
            spark,
            f"k string, {name} int",
            [(k, n) for k, size in sizes.items() for n in range(size[side])]
            + duplicate_rows,
        )
        for side, name in enumerate("ab")
    )
    joined_df = fan_out_join(parent_df, first_df, second_df, "k", how, tile_rows=2)
    assert to_multiset(joined_df) == to_multiset(
        parent_df.join(first_df, "k", how).join(second_df, "k", how)
    )


@pytest.mark.parametrize("group", [["g"], []])
def test_range_partitioned_scan_matches_native_window(spark, dice, group):
    groups = ["hot"] * 6 + ["a", "b", "z", None]
    rows = [
        (dice.choice(groups), n, dice.choice([None] * 9 + [1, 5])) for n in range(300)
    ]
    df = create_dataframe(spark, "g string, position int, v int", rows)
    actual_df = RangePartitionedWindow(df, group, ["position"], ranges=23).scan(
        total=sum_preceding("v"),
        before=previous_non_null("v"),
        after=next_non_null("v"),
    )
    window = f"{'PARTITION BY g' if group else ''} ORDER BY position ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(v) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
        f"last(v, true) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(v, true) OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_exact_quantiles_match_numpy(spark, dice):
    groups = {
        "many": [dice.randrange(60) for _ in range(400)],
        None: [5, 1, 9, 2],
        "one": [3],
    }
    df = create_dataframe(
        spark,
        "g string, v int",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    probabilities = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    counts_df = df.groupBy("g", "v").count()
    actual = {
        g: quantiles
        for g, *quantiles in compute_exact_quantiles(
            counts_df, ["g"], "v", probabilities, ranges=9
        ).collect()
    }
    assert actual == {
        g: pytest.approx(np.quantile(values, list(probabilities.values())))
        for g, values in groups.items()
    }


def test_as_of_join_selects_effective_version(spark, dice):
    versions = [
        (k, t, dice.choice([None, 1, 2, 3]))
        for k in ("hot", "b", None)
        for t in dice.sample(range(5, 60), 6)
    ]
    rows = [
        (dice.choice(["hot"] * 5 + ["b", "new", None]), dice.choice([None, *range(60)]))
        for _ in range(300)
    ]

    def get_effective_version(key, time):
        candidates = [
            v
            for v in versions
            if key is not None and time is not None and v[0] == key and v[1] <= time
        ]
        return max(candidates, key=lambda version: version[1], default=None)

    input_dfs = create_dataframe(spark, "k string, at int", rows), create_dataframe(
        spark, "k string, since int, v int", versions
    )
    joined_df = as_of_join(*input_dfs, "k", "at", "since", ranges=17)
    assert to_multiset(joined_df) == to_multiset(
        (*row, get_effective_version(*row)) for row in rows
    )


def test_date_gaps_are_filled_only_within_each_group(spark):
    rows = [
        ("a", date(2016, 11, 1), 4),
        ("a", date(2017, 2, 1), 6),
        ("b", date(2017, 1, 1), 1),
    ]
    filled_df = fill_date_gaps(
        create_dataframe(spark, "g string, month date, n int", rows),
        ["g"],
        "month",
        "month",
    )
    assert to_multiset(filled_df) == to_multiset(
        [*rows, ("a", date(2016, 12, 1), 0), ("a", date(2017, 1, 1), 0)]
    )


def test_cooccurring_pairs_match_brute_force_counts(spark, dice):
    groups = [
        set(dice.sample(range(60), size))
        for size in [45, 30, 30, *dice.choices(range(1, 6), k=80)]
    ]
    rows = [(n, member) for n, group in enumerate(groups) for member in group] * 2 + [
        (None, 1),
        (1, None),
    ]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    member_counts = Counter(member for group in groups for member in group)
    actual_df = pairs.find_cooccurring_pairs(
        create_dataframe(spark, "g int, m int", rows), "g", "m", tile_members=8
    )
    assert to_multiset(actual_df) == to_multiset(
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )


def test_group_containing_all_members_generates_no_candidate_pairs(spark, monkeypatch):
    members_df = spark.range(100_000)
    df = members_df.selectExpr("-1L AS g", "id AS m").union(
        members_df.selectExpr("id div 2", "id")
    )
    generate_candidates = pairs._meetings
    candidate_dfs = []
    monkeypatch.setattr(
        pairs,
        "_meetings",
        lambda *args: candidate_dfs.append(materialize(generate_candidates(*args)))
        or candidate_dfs[0],
    )
    assert pairs.find_cooccurring_pairs(df, "g", "m").count() == 50_000
    assert candidate_dfs[0].count() == 50_000


def test_connected_components_handles_long_chains_stars_and_cycles(spark, dice):
    nodes = dice.sample(range(1000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual_df = connected_components(
        create_dataframe(
            spark, "a int, b int", edges + edges[:5] + [(cycle[0], cycle[0])]
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, dice):
    edges = [(0, leaf, dice.choice([2, 500])) for leaf in range(1, 80)]
    edges += [(n, n + 1, dice.choice([2, 3, 90])) for n in range(79, 140)] + [
        (141, 142, 2)
    ]
    weights = np.zeros((143, 143))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_scores = np.linalg.solve(
        np.eye(143) - 0.85 * weights / weights.sum(axis=0), np.full(143, 0.15 / 143)
    )
    _, degrees, scores = zip(
        *sorted(
            compute_pagerank(
                create_dataframe(spark, "a int, b int, weight int", edges)
            ).collect()
        )
    )
    assert scores == pytest.approx(expected_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-9)
    assert list(degrees) == (weights > 0).sum(axis=0).tolist()


def test_conform_to_schema_reorders_and_casts_by_name_and_rejects_missing_columns(
    spark,
):
    df = create_dataframe(spark, "extra int, b string, a int", [(0, "2", 1)])
    assert to_multiset(
        conform_to_schema(df, create_dataframe(spark, "a string, b int", []).schema)
    ) == to_multiset([("1", 2)])
    with pytest.raises(MissingColumnsError, match="order_id"):
        conform_to_schema(df, PAYMENTS.schema)


def test_parse_timestamps_skips_missing_and_already_parsed_columns(spark):
    df = create_dataframe(
        spark, "a string, b timestamp_ntz", [("2017-01-02", "2017-01-03 04:05:06.789")]
    )
    parsed_df = parse_timestamps(df, ["a", "b", "absent"])
    assert to_multiset(parsed_df) == to_multiset(
        [(datetime(2017, 1, 2), datetime(2017, 1, 3, 4, 5, 6, 789000))]
    )


def test_add_audit_columns_adds_only_missing_columns_with_one_timestamp(spark):
    df = create_dataframe(
        spark, "created_at timestamp_ntz", [("2017-01-01",), (None,)]
    ).repartition(2)
    audited_df = add_audit_columns(df, ITEMS)
    assert to_multiset(audited_df.select("created_at")) == to_multiset(df)
    assert (
        len(
            {row.updated_at for row in audited_df.collect() + audited_df.collect()}
            - {None}
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[("o1", 1), ("o1", 1)], [("o1", None)], [(None, 1)]])
def test_null_and_duplicate_keys_are_rejected(spark, rows):
    with pytest.raises(InvalidKeysError):
        require_valid_keys(create_dataframe(spark, PAYMENTS, rows), PAYMENTS.key)


def test_keys_that_differ_in_case_or_padding_are_distinct(spark):
    df = create_dataframe(
        spark, PAYMENTS, [("o1", 1), ("O1", 1), ("o1 ", 1), ("", 1), ("o1", 2)]
    )
    assert require_valid_keys(df, PAYMENTS.key) == 5


def test_flag_missing_parent_allows_null_foreign_keys_and_duplicate_parents(spark):
    child_df = create_dataframe(spark, "k int", [(1,), (2,), (None,)])
    parent_df = create_dataframe(spark, "k int", [(1,), (1,), (3,)])
    assert to_multiset(
        flag_missing_parent(child_df, parent_df, "k", "lost")
    ) == to_multiset([(1, False), (2, True), (None, False)])


def test_timestamp_validation_reports_column_and_sample_value(spark):
    require_parseable_timestamps(
        create_dataframe(spark, "at string", [("",), (None,), ("2017-01-01",)]), "at"
    )
    with pytest.raises(
        InvalidTimestampError, match="at has 2 unreadable values, such as 'later'"
    ):
        require_parseable_timestamps(
            create_dataframe(spark, "at string", [("soon",), ("later",), ("",)]), "at"
        )


def test_table_spec_rejects_unknown_key_columns():
    with pytest.raises(ValueError, match="customer_id"):
        TableSpec("payments", PAYMENTS.fields, ("customer_id",))
