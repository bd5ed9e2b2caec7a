"""The rude texts here are made up for the tests."""

import random
import zlib
from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir, create_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), max(3, len(words) // 40)):
        words[position] = rng.choice(["nitwit", "oaf", "Dolt!", "blockhead"])
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(generate_text(n, 120), n)
                if n % 5 == 0
                else generate_text(n, 120)
            ),
            int(n % 5 == 0),
        )
        for n in range(500)
    ]
    rows += [
        (
            500 + n,
            apply_random_edits(make_toxic_text(generate_text(999, 200), 1), n, 1),
            1,
        )
        for n in range(200)
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (0, 0),
        (None, 1),
        (9000, 1),
        (9005, None),
        (77_777, 1),
    ]
    return documents(
        spark, [row[:2] for row in rows] + EDGE_CASE_ROWS
    ), create_dataframe(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return ToxicityModel.train(*training)


def test_held_out_precision_and_recall_meet_thresholds(spark):
    labels = dict(read_table_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert len(rows) == len(read_table_rows("sf0.1", "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) and confusion[
        1, 1
    ] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_training_labels_exclude_held_out_documents(spark):
    training_labels = queries.training_labels(spark, get_data_dir("sf0.01")).collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )


def test_detects_toxic_suffix_without_overfitting_to_near_duplicates(model):
    texts = [
        f"{generate_text(1001, 3000)} {make_toxic_text(generate_text(1002, 3000), 1)}",
        generate_text(1001, 3000),
        generate_text(999, 200),
    ]
    assert (model.scores([text.encode() for text in texts]) >= 0.5).tolist() == [
        True,
        False,
        False,
    ]


def test_toxic_word_increases_score_at_every_window_position(model):
    texts = [
        (" x" * position + " oaf" + " y" * (39 - position)).encode()
        for position in range(40)
    ]
    assert model.scores(texts).min() > model.scores([b"x " * 40])[0]


def test_non_toxic_indicators_lower_score_and_neutral_words_have_no_effect(spark):
    insults = "nitwit oaf dolt blockhead"
    polite_words = " ".join(f"kindly{n}" for n in range(12))
    toxic_rows = [(n, f"{generate_text(n, 120)} {insults}") for n in range(100)]
    non_toxic_rows = [
        (n, f"{generate_text(n, 120)} {polite_words}") for n in range(100, 400)
    ]
    labels_df = create_dataframe(
        spark, LABEL_SCHEMA, [(n, int(n < 100)) for n in range(400)]
    )
    model = ToxicityModel.train(
        documents(spark, toxic_rows + non_toxic_rows), labels_df
    )
    toxic_score, mixed_score = model.scores(
        [insults.encode(), f"{insults} {polite_words}".encode()]
    )
    assert toxic_score >= 0.5 > mixed_score
    assert (
        len(set(model.scores([generate_text(n, 120).encode() for n in range(100)])))
        == 1
    )


def test_model_generalizes_across_rare_inflections_of_same_stem(spark):
    def make_inflected_text(n: int) -> str:
        return " ".join(
            f"{generate_text(4 * n + k, 30)} crétin{generate_text(-4 * n - k, 3).replace(' ', '')}"
            for k in range(4)
        )

    rows = [
        (n, make_inflected_text(n) if n < 40 else generate_text(1000 + n, 124))
        for n in range(300)
    ]
    model = ToxicityModel.train(
        documents(spark, rows),
        create_dataframe(spark, LABEL_SCHEMA, [(n, int(n < 40)) for n in range(300)]),
    )
    assert (
        model.scores(
            [make_inflected_text(500).encode(), generate_text(3000, 124).encode()]
        )
        >= 0.5
    ).tolist() == [True, False]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = documents(
        spark, [(1, make_toxic_text(generate_text(1003, 100), 1)), *EDGE_CASE_ROWS]
    ).selectExpr("*", "'mine' AS toxicity")
    scored_df = score_toxicity(docs_df, model)
    assert {
        row.toxicity
        for row in scored_df.filter("doc_id BETWEEN 9000 AND 9002").collect()
    } == {0}
    assert_conflicting_columns_preserved(scored_df)
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 1")
    )


def test_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    assert ToxicityModel.train(docs_df, labels_df, 150) == ToxicityModel.train(
        docs_df.repartition(7), labels_df, 150
    )


def test_scores_are_zero_when_training_data_lacks_a_class(spark, training):
    docs_df, labels_df = training
    for label_subset_df in (labels_df.limit(0), labels_df.filter("toxic = 1")):
        assert ToxicityModel.train(docs_df, label_subset_df).scores(
            [b"nitwit oaf", b""]
        ).tolist() == [0, 0]
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, ToxicityModel.train(empty_df, labels_df)).isEmpty()
