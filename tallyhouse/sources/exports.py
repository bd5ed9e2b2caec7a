"""Read CSV exports without silently dropping or repairing lines.

Exports arrive in a landing directory as `<delivery>/<table>.csv`. An export is a single file or a directory of
part files, each with a header. A record is one line with RFC 4180 quoting; empty fields are null and nothing
is trimmed.

Spark's CSV reader silently skips blank lines and repairs invalid quoting. The files are therefore read as
splittable text, and a line is parsed only if its quoting is valid and its field count matches its table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, monotonically_increasing_id
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyhouse.functions.text import exprs, quoted, string_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.shop import create_file_stream_reader

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

LINE_COLUMNS = ("folder", "file_name", "file_path", "line_no", "line_text")


def read_lines(
    spark: SparkSession, landing_dir: str, file_names: Iterable[str]
) -> DataFrame:
    """Read the named exports' lines from all deliveries and apply `with_read_order`. Other files are not opened."""
    return with_read_order(
        _select_export_lines(
            spark.read.options(**_TEXT_OPTIONS).text(landing_dir), file_names
        )
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, file_names: Iterable[str], **options: str
) -> DataFrame:
    """Stream the lines of the named exports, processing each file once as it arrives."""
    return _select_export_lines(
        create_file_stream_reader(spark, **_TEXT_OPTIONS, **options).text(landing_dir),
        file_names,
    )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add a `position` column that records the line order within each split.

    Materialize the result before calling `with_line_numbers`, which reads it twice.
    """
    return lines_df.withColumn("position", monotonically_increasing_id())


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add the delivery `folder` and `line_no` to the output of `with_read_order`, without sorting any file."""
    line_offset_sql = (
        "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - size"
    )
    delivery_sql = f"if({_path_segment_expr(-1)} = file_name, {_path_segment_expr(-2)}, {_path_segment_expr(-3)})"
    splits_df = (
        lines_df.groupBy("file_name", "file_path", "split_start")
        .agg(*exprs("min(position) AS first_position", "count(*) AS size"))
        .selectExpr(
            "file_path",
            "split_start",
            f"url_decode(replace({delivery_sql}, '+', '%2B')) AS folder",
            f"{line_offset_sql} - first_position + 1 AS shift",
        )
    )
    joined_df = lookup_join(lines_df, splits_df, ["file_path", "split_start"])
    return joined_df.withColumn("line_no", expr("position + shift")).select(
        *LINE_COLUMNS
    )


def split_fields(num_fields: int) -> Column:
    """Parse `line_text` into a struct of `num_fields` strings, or null if the quoting or field count is invalid."""
    record_pattern = (
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    schema = ", ".join(f"field_{position} string" for position in range(num_fields))
    return expr(
        f"""if(line_text RLIKE r'{record_pattern}', from_csv(line_text, '{schema}', map('escape', '"')), NULL)"""
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of `with_line_numbers`, mapping fields to `schema` by position and skipping headers.

    `malformed` is true for a wrong field count, invalid quoting, or a value that is invalid for its column type.
    """
    select_exprs = []
    malformed_conditions = ["fields IS NULL"]
    for position, column in enumerate(schema):
        raw_sql = f"fields.field_{position}"
        cast_sql = _typed(raw_sql, column.dataType)
        select_exprs.append(f"{cast_sql} AS {quoted(column.name)}")
        if cast_sql != raw_sql:
            malformed_conditions.append(
                f"({raw_sql} IS NOT NULL AND {cast_sql} IS NULL)"
            )
    # Use a generator to parse each line once: Spark inlines a projected expression into every filter on its result.
    fields_col = explode(array(split_fields(len(schema)))).alias("fields")
    records_df = lines_df.filter("line_no > 1").select("*", fields_col)
    return records_df.selectExpr(
        *LINE_COLUMNS,
        f"{' OR '.join(malformed_conditions)} AS malformed",
        *select_exprs,
    )


def _typed(raw_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that casts `raw_sql` to `data_type`, returning null for invalid values.

    Integers and decimals must not have a plus sign, padding, an exponent or more decimal places than the type allows.
    """
    if isinstance(data_type, StringType):
        return raw_sql
    cast_sql = f"try_cast({raw_sql} AS {data_type.simpleString()})"
    if not isinstance(data_type, IntegralType | DecimalType):
        return cast_sql
    fraction_pattern = (
        rf"(\.\d{{1,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType) and data_type.scale
        else ""
    )
    return rf"if({raw_sql} RLIKE r'\A-?\d+{fraction_pattern}\z', {cast_sql}, NULL)"


def _select_export_lines(text_df: DataFrame, file_names: Iterable[str]) -> DataFrame:
    names_sql = ", ".join(map(string_literal, file_names)) or "NULL"
    file_sql = _path_segment_expr(-1)
    parent_sql = _path_segment_expr(-2)
    return (
        text_df.selectExpr(
            "_metadata.file_path", "_metadata.file_block_start AS split_start", "value"
        )
        .filter(f"{file_sql} IN ({names_sql}) OR {parent_sql} IN ({names_sql})")
        .selectExpr(
            f"if({file_sql} IN ({names_sql}), {file_sql}, {parent_sql}) AS file_name",
            "file_path",
            "split_start",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        )
    )


def _path_segment_expr(index_from_end: int) -> str:
    return f"substring_index(substring_index(file_path, '/', {index_from_end}), '/', 1)"
