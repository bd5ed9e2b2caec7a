"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "id_hash",
    "text_hash",
    "start",
    "end",
    "member",
    "words",
    "items",
    "own",
    "ids",
    "a.b",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ ü".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9000, None, None),
    (9001, "", "web"),
    (9002, " \t\n", "web"),
    (None, generate_text(9003, 60), "web"),
    (None, generate_text(9004, 60), None),
    (9005, generate_text(9005, 70), "books"),
    (9005, generate_text(9005, 70), "books"),
    (9006, generate_text(9006, 50), "books"),
    (9006, generate_text(9007, 50), "web"),
    (9008, generate_text(9008, 30_000), "web"),
    (9009, "a" * 70_000, "web"),
    (9010, "\x00😀  中文。İ ﻿" * 30, "web"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` and add the `CONFLICTING_COLUMNS`, each with its own name as its value."""
    return create_dataframe(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in result.collect()
    } == {tuple(CONFLICTING_COLUMNS)}


def read_table_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
