"""Report queries that run each operator on a full table with production settings and return one summary row per result.

Each query takes a SparkSession and a directory containing the `documents`, `pages`, `embeddings`, `benchmark` and
`labels` Parquet tables.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.near_duplicates import ChosenPathJoin, find_near_duplicate_groups
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secrets import (
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import vocabulary_path
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity

NEAR_COPIES = ChosenPathJoin(threshold=Fraction(85, 100))
TOKEN_LIMIT = 512
TOXIC_FROM = 0.5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 0.85) and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), NEAR_COPIES
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining text."""
    return remove_repeats(_read_texts(spark, sf_dir), min_bytes=200).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the matching item ids."""
    return find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    index = build_index(read_table(spark, sf_dir, "embeddings"))
    return find_nearest_neighbours(index.filter("vec_id % 50 = 0"), index, k=5)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over `TOKEN_LIMIT`."""
    return count_tokens(
        _read_texts(spark, sf_dir), vocabulary_path("byte_bpe_50k.json")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a hash of the regex matches, plus all spans as a string."""
    docs = _read_texts(spark, sf_dir)

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans_expr = "filter(secrets, s -> s.kind <> 'random')"
    return find_secrets(
        docs, RandomnessModel.train(generate_training_samples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({format_spans_sql(pattern_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document chunks packed into 2,048-token sequences, each with a checksum of its token ids."""
    return with_checksums(training_pieces(read_table(spark, sf_dir, "documents"))).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, sf_dir)
    return score_toxicity(
        docs, ToxicityModel.train(docs, training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels, excluding the holdout set."""
    return read_table(spark, sf_dir, "labels").filter(~_is_holdout())


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents using the word BPE vocabulary, with id 1 as the end-of-document token."""
    return pack_documents(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=1, window=2048
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_holdout() -> Column:
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
