import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import Encoder, WordTokenCache, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.,$-<|>_7éÉßÿ×İΣ中😀́",
    *[
        "  ",
        "s",
        "ll",
        "re",
        "The",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "x" * 23,
    ],
]
EDGE_CASE_TEXT = (
    "it'll  \n\n<|endoftext|>'s!!!'ve 中文，没有空格。12345 é́ \t" + " " * 40
)


def get_reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_reference_token_counts(path: str, rows: list[tuple]) -> list[tuple]:
    return [
        (row[0], len(ids))
        for row, ids in zip(
            rows, get_reference_token_ids(path, [row[1] for row in rows]), strict=True
        )
    ]


@cache
def forgetful_encoder(name: str) -> Encoder:
    encoder = Encoder(Path(vocabulary_path(name)).read_text())
    encoder._memo = WordTokenCache(capacity=64)
    return encoder


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_cached_token_ids_match_reference_tokenizer(name, texts):
    encoder = forgetful_encoder(name)
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert encoder.splits_locally
    for i, text in enumerate(texts):
        assert (
            ids[offsets[i] : offsets[i + 1]].tolist()
            == encoder.library.encode(text).ids
        )


def test_document_token_counts_match_reference_tokenizer(spark):
    rows = read_table_rows("sf0.01", "documents", "doc_id", "text")
    counts = get_reference_token_counts(vocabulary_path(VOCABULARIES[0]), rows)
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (_, text), (doc_id, n) in zip(rows, counts, strict=True)
    ]
    assert to_multiset(
        queries.document_token_counts(spark, get_data_dir("sf0.01"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_are_exact_across_chunk_boundaries(spark, name):
    rows = [(shift, "y" * shift + EDGE_CASE_TEXT * 9) for shift in range(100)]
    rows += [
        (100, "a b" + " " * 3000 + "c"),
        (101, "'s" * 999),
        (102, "z" * 100),
        (103, "z" * 101),
        *EDGE_CASE_ROWS,
    ]
    result_df = count_tokens(
        documents(spark, rows), vocabulary_path(name), chunk_chars=100, overlap=30
    )
    assert to_multiset(result_df.select("doc_id", "n_tokens")) == to_multiset(
        get_reference_token_counts(vocabulary_path(name), rows)
    )
    assert_conflicting_columns_preserved(result_df)


def test_unknown_pre_tokenizer_disables_chunking(spark, tmp_path):
    tokenizer_config = json.loads(Path(vocabulary_path(VOCABULARIES[0])).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    rows = [(1, f"{generate_text(1, 50)}.\n" * 5), (2, None)]
    result_df = count_tokens(documents(spark, rows), str(path), chunk_chars=100)
    assert to_multiset(result_df.select("doc_id", "n_tokens")) == to_multiset(
        get_reference_token_counts(str(path), rows)
    )


def test_empty_input_returns_empty_result(spark):
    assert count_tokens(
        documents(spark, []), vocabulary_path(VOCABULARIES[0])
    ).isEmpty()
