"""Bulk loading of CSV exports into typed tables.

Valid rows go to the lake's `source` layer. Invalid lines go to `rejected`, with their file and rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.errors import LoadError
from tallyhouse.functions.text import any_null, quoted
from tallyhouse.operators.conform import conform_to_schema, utc_now, add_audit_columns
from tallyhouse.operators.constraints import flag_missing_parent
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.session import run_concurrently
from tallyhouse.sources import exports
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.lake import Lake
from tallyhouse.tables import BASE_TABLES, TRANSLATION, TableSpec
from tallyhouse.workspace import ScratchSpace


def export_name(spec: TableSpec) -> str:
    return f"{spec.name}.csv"


def load_exports(
    lake: Lake,
    landing_dir: str,
    file_names: Iterable[str],
    tables: Sequence[TableSpec] = BASE_TABLES,
    load_time: datetime | None = None,
) -> DataFrame:
    """Recreate `tables` from the named files, enforcing primary key, length and foreign key constraints.

    Each line gets the first outcome that applies: `malformed`, `null_key`, `too_wide`, `orphan`, `duplicate`
    (an earlier line, by delivery and line number, already loaded its key) or `loaded`. Returns line counts per
    table and outcome. Files that match no table are ignored, and a table without a file ends up empty.
    """
    load_time = load_time or utc_now()
    matched_files = sorted(set(file_names) & set(map(export_name, tables)))
    with ScratchSpace(lake.spark) as scratch:
        lines_df = scratch.store(
            exports.read_lines(lake.spark, landing_dir, matched_files)
        )
        for level in _group_by_dependency_level(tables):
            run_concurrently(
                lake.spark,
                lambda spec: _load_table(lake, lines_df, spec, load_time),
                level,
            )

    def read_outcomes(spec: TableSpec) -> DataFrame:
        loaded_df = (
            lake.dataset("source", spec.name).read().selectExpr("'loaded' AS outcome")
        )
        return loaded_df.union(
            lake.dataset("rejected", spec.name).read().select("outcome")
        )

    outcomes_df = union_with_label(
        {spec.name: read_outcomes(spec) for spec in tables}, "table_name"
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        expr("count(*) AS line_count")
    )


def copy_to_database(
    lake: Lake, database: Database, tables: Sequence[TableSpec] = BASE_TABLES
) -> None:
    """Recreate the tables and their constraints in a database, and populate them with the loaded rows."""
    ordered_specs = [
        spec for level in _group_by_dependency_level(tables) for spec in level
    ]
    database.create_tables(ordered_specs)
    for spec in ordered_specs:
        database.table(spec.name).merge(lake.layer("source").read(spec))


def load_unchecked(
    lake: Lake,
    landing_dir: str,
    spec: TableSpec,
    load_time: datetime | None = None,
    audited: bool = False,
) -> DataFrame:
    """Overwrite a table with every well-formed line of its exports, without validating keys or lengths.

    If `audited`, the exports include the audit columns and their values are kept. Otherwise the load time is used.
    """
    table = lake.dataset("source", spec.name)
    with ScratchSpace(lake.spark) as scratch:
        lines_df = exports.with_line_numbers(
            scratch.store(
                exports.read_lines(lake.spark, landing_dir, [export_name(spec)])
            )
        )
        records_df = exports.parse_records(
            lines_df, (spec if audited else spec.exported()).schema
        ).filter("NOT malformed")
        table.replace(
            conform_to_schema(
                add_audit_columns(records_df, spec, load_time), spec.schema
            )
        )
    return table.read()


def load_seed(lake: Lake, landing_dir: str, spec: TableSpec = TRANSLATION) -> DataFrame:
    """Overwrite a lookup table from a CSV file, taking column names from its header. Malformed lines are skipped."""
    table = lake.dataset("source", spec.name)
    with ScratchSpace(lake.spark) as scratch:
        lines_df = exports.with_line_numbers(
            scratch.store(
                exports.read_lines(lake.spark, landing_dir, [export_name(spec)])
            )
        )
        records_df = exports.parse_records(lines_df, spec.schema).filter(
            "NOT malformed"
        )
        table.replace(
            conform_to_schema(records_df, spec.schema).toDF(
                *_parse_header(lines_df, spec)
            )
        )
    return table.read()


def load_undeclared_seed(lake: Lake, seed_dir: str, name: str) -> DataFrame:
    """Overwrite a lookup table that has no `TableSpec` from `<seed_dir>/<name>.csv`, inferring its schema."""
    table = lake.dataset("source", name)
    options = {"header": True, "inferSchema": True, "escape": '"', "mode": "FAILFAST"}
    table.replace(lake.spark.read.csv(f"{seed_dir}/{name}.csv", **options))
    return table.read()


def _parse_header(lines_df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the column names from the header line. The text reader has already removed any byte order mark."""
    headers = (
        lines_df.filter("line_no = 1")
        .select(exports.split_fields(len(spec.columns)))
        .distinct()
        .take(2)
    )
    if not headers:
        return spec.columns
    column_names = headers[0][0]
    if len(headers) > 1 or column_names is None or None in column_names:
        raise LoadError(
            f"{export_name(spec)} needs one header with {len(spec.columns)} names"
        )
    return list(column_names)


def _group_by_dependency_level(
    tables: Sequence[TableSpec],
) -> Iterator[list[TableSpec]]:
    loaded: set[str] = set()
    while pending := [spec for spec in tables if spec.name not in loaded]:
        ready = [spec for spec in pending if loaded.issuperset(spec.parents.values())]
        if not ready:
            raise ValueError(
                f"the parents of {pending[0].name} are not part of the load"
            )
        yield ready
        loaded.update(spec.name for spec in ready)


def _load_table(
    lake: Lake, lines_df: DataFrame, spec: TableSpec, load_time: datetime
) -> None:
    table_lines_df = exports.with_line_numbers(
        lines_df.filter(col("file_name") == export_name(spec))
    )
    with ScratchSpace(lake.spark) as scratch:
        flagged_df = scratch.store(
            _flag_invalid_rows(
                lake,
                exports.parse_records(table_lines_df, spec.exported().schema),
                spec,
            )
        )
        records_df = _flag_duplicates(flagged_df, spec.key, scratch)
        rejected_df = records_df.filter("outcome IS NOT NULL").select(
            *exports.LINE_COLUMNS, "outcome"
        )
        lake.dataset("rejected", spec.name).replace(rejected_df)
        valid_df = add_audit_columns(
            records_df.filter("outcome IS NULL"), spec, load_time
        )
        lake.dataset("source", spec.name).replace(
            conform_to_schema(valid_df, spec.schema)
        )


def _flag_invalid_rows(lake: Lake, records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add an `outcome` column with the rejection reason for records that fail row-level validation."""
    orphan_flags = {column: f"_no_{column}" for column in spec.parents}
    for column, parent in spec.parents.items():
        records_df = flag_missing_parent(
            records_df,
            lake.dataset("source", parent).read(),
            column,
            orphan_flags[column],
        )
    exceeds_length = " OR ".join(
        f"length({quoted(name)}) > {max_length}"
        for name, max_length in spec.widths.items()
    )
    outcome = f"""CASE WHEN malformed THEN 'malformed'
                       WHEN {any_null(spec.key)} THEN 'null_key'
                       WHEN {exceeds_length or "false"} THEN 'too_wide'
                       WHEN {" OR ".join(map(quoted, orphan_flags.values())) or "false"} THEN 'orphan' END"""
    return records_df.withColumn("outcome", expr(outcome)).drop(*orphan_flags.values())


def _flag_duplicates(
    records_df: DataFrame, key: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Flag all but the first valid record for each key as duplicates.

    The duplicate keys are materialized first, so that if there are few, the records are flagged without a shuffle.
    """
    if not key:
        return records_df
    source_position = "struct(folder, file_path, line_no)"
    duplicate_keys_df = (
        records_df.filter("outcome IS NULL")
        .groupBy(*key)
        .agg(expr(f"min({source_position}) AS _first"), expr("count(*) AS _lines"))
        .filter("_lines > 1")
    )
    outcome = expr(
        f"coalesce(outcome, if({source_position} > _first, 'duplicate', NULL))"
    )
    joined_df = lookup_join(records_df, scratch.store(duplicate_keys_df), key, "left")
    return joined_df.withColumn("outcome", outcome).drop("_first", "_lines")
