"""`python -m tallyhouse.llm REPORT TABLES OUTPUT` writes one of the corpus reports as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

REPORTS = [
    queries.page_texts,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.nearest_embeddings,
    queries.document_token_counts,
    queries.secret_findings,
    queries.packed_pieces,
    queries.toxicity_scores,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Reports on a training corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = commands.add_parser(
            report.__name__, help=inspect.getdoc(report).replace("%", "%%")
        )
        command.add_argument("tables", help="the folder of the input tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(
        SparkSession.getActiveSession() or build_session(args.master), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
