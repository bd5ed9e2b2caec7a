import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    Mixture,
    RoundRobinSchedule,
    pack_documents,
    assemble_sequences,
)
from tallyhouse.llm.tokenizer import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.llm.test_token_counts import get_reference_token_ids
from tests.support import to_multiset, get_data_dir

WEIGHT_AND_LENGTHS = st.tuples(
    st.integers(1, 9), st.lists(st.integers(1, 40), min_size=1, max_size=4)
)


@pytest.fixture
def vocabulary() -> str:
    return vocabulary_path("word_bpe_49k.json")


def simulate_deficit_round_robin(schedule: RoundRobinSchedule) -> list[tuple[int, int]]:
    """Run deficit round-robin sequentially and return (queue, index in queue) for each token in output order."""
    queues = range(len(schedule.totals))
    deficits = [0 for _ in queues]
    consumed = [0 for _ in queues]
    token_order = []
    while len(token_order) < schedule.totals.sum():
        for queue in queues:
            deficits[queue] += schedule.quanta[queue]
            if deficits[queue] >= (turn_size := schedule.turns[queue]):
                deficits[queue] -= turn_size
                tokens = range(
                    consumed[queue] >> 16,
                    min(consumed[queue] + turn_size >> 16, schedule.totals[queue]),
                )
                token_order += [(queue, token) for token in tokens]
                consumed[queue] += turn_size
    return token_order


def assert_contiguous(segments: list, seq_len: int) -> None:
    spans = sorted(
        (segment.sequence_id * seq_len + segment.offset, segment.length)
        for segment in segments
    )
    assert [position for position, _ in spans] == [
        0,
        *accumulate(length for _, length in spans),
    ][:-1]
    assert all(0 < segment.length <= seq_len - segment.offset for segment in segments)


def count_tokens_by_source(segments: list) -> list[Counter]:
    counts_by_sequence = defaultdict(Counter)
    for segment in segments:
        counts_by_sequence[segment.sequence_id][segment.source] += segment.length
    return [
        counts_by_sequence[sequence_id]
        for sequence_id in range(len(counts_by_sequence))
    ]


@settings(deadline=None)
@given(
    st.lists(WEIGHT_AND_LENGTHS, min_size=1, max_size=4),
    st.integers(1, 30),
    st.integers(1, 6),
)
def test_schedule_matches_sequential_simulation(queues, seq_len, min_turn):
    shares = [weight / sum(weight for weight, _ in queues) for weight, _ in queues]
    schedule = RoundRobinSchedule.of(
        [sum(lengths) for _, lengths in queues], shares, seq_len, min_turn
    )
    docs = [
        (q, end - n, n)
        for q, (_, lengths) in enumerate(queues)
        for n, end in zip(lengths, accumulate(lengths))
    ]
    tokens_by_position = {}
    for doc, start, length, position in zip(
        *schedule.pieces(*np.array(docs).T), strict=True
    ):
        assert position // seq_len == (position + length - 1) // seq_len
        tokens_by_position |= {
            position + i: (docs[doc][0], docs[doc][1] + start + i)
            for i in range(length)
        }
    assert tokens_by_position == dict(enumerate(simulate_deficit_round_robin(schedule)))


def test_stored_documents_are_fully_packed_and_proportionally_mixed(spark, vocabulary):
    doc_ids, texts = zip(
        *read_table_rows("sf0.01", "documents", "doc_id", "text"), strict=True
    )
    expected = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            doc_ids, get_reference_token_ids(vocabulary, texts), strict=True
        )
    }
    segments = sorted(queries.packed_pieces(spark, get_data_dir("sf0.01")).collect())
    doc_offsets = Counter()
    for segment in segments:
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                ids[segment.start : segment.start + segment.length], "<u4"
            ).tobytes()
        )
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_contiguous(segments, 2048)
    counts_by_sequence = count_tokens_by_source(segments)
    totals = sum(counts_by_sequence, Counter())
    for counts in counts_by_sequence[:-1]:
        assert all(
            abs(counts[source] - 2048 * total / totals.total()) < len(totals)
            for source, total in totals.items()
        )


def test_explicit_weights_apply_until_a_queue_is_exhausted(spark, vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, 40), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    segments = pack_documents(
        documents(spark, rows),
        vocabulary,
        1,
        64,
        Mixture({"a": 3, "b": 1, "absent": 5}),
    ).collect()
    counts_by_sequence = count_tokens_by_source(segments)
    num_mixed = sum(counts_by_sequence, Counter())["a"] // 48
    assert counts_by_sequence[:num_mixed] == [
        {"a": 48, "b": 16}
    ] * num_mixed and counts_by_sequence[-2] == {"b": 64}
    assert_contiguous(segments, 64)


def test_sources_without_dedicated_queue_keep_their_token_share(spark, vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, 150), f"source{doc_id}") for doc_id in range(300)
    ]
    segments = pack_documents(documents(spark, rows), vocabulary, 1).collect()
    assert_contiguous(segments, 2048)
    counts_by_sequence = count_tokens_by_source(segments)
    totals = sum(counts_by_sequence, Counter())
    assert totals == {
        segment.source: segment.doc_tokens for segment in segments
    } and len(totals) == len(rows)
    shares = {source: 2048 * total / totals.total() for source, total in totals.items()}
    max_deviation = max(
        abs(counts[source] - share)
        for counts in counts_by_sequence[:-1]
        for source, share in shares.items()
    )
    assert max_deviation <= Mixture().min_turn


def test_edge_cases_round_trip_regardless_of_partitioning(spark, vocabulary):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mixture = Mixture(max_queues=1)
    packed_df = pack_documents(docs_df, vocabulary, 1, 100, mixture)
    segments = packed_df.collect()
    assert_contiguous(segments, 100)
    assert to_multiset(segments) == to_multiset(
        pack_documents(docs_df.repartition(5), vocabulary, 1, 100, mixture)
    )
    padded_sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 100, pad_id=70_000).collect()
    }
    actual = Counter(
        (
            segment.doc_id,
            segment.start + i,
            padded_sequences[segment.sequence_id][segment.offset + i],
        )
        for segment in segments
        for i in range(segment.length)
    )
    reference_ids = get_reference_token_ids(
        vocabulary, [row[1] for row in EDGE_CASE_ROWS]
    )
    assert actual == Counter(
        (row[0], *token)
        for row, ids in zip(EDGE_CASE_ROWS, reference_ids)
        for token in enumerate([*ids, 1])
    )
    assert (
        sum((ids == 70_000).sum() for ids in padded_sequences.values())
        == -actual.total() % 100
    )


def test_empty_input_returns_no_segments(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).isEmpty()
