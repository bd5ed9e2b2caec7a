"""Read nested JSON documents with strict schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.text import quoted


def _string_struct(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


PROFILE_SCHEMA = (
    _string_struct("first_name", "last_name")
    .add("is_alive", BooleanType())
    .add("age", LongType())
    .add("address", _string_struct("street_address", "city", "state", "postal_code"))
    .add("phone_numbers", ArrayType(_string_struct("type", "number")))
    .add("children", ArrayType(StringType()))
    .add("spouse", StringType())
)

_CORRUPT_RECORD_COLUMN = "_unparsed_body"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `.json` file under `folder` as one row, with its path in `document_id` and its content in `body`."""
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS document_id", "value AS body")


def parse_documents(documents_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `body` into a `document` struct and add a `problem` column, which is null for valid documents.

    On its own, `from_json` ignores trailing content after the first value and coerces numbers and objects in
    string fields to strings. Both are treated as validation errors here.
    """
    # The body is exactly one complete JSON value if `[body]` has one element and `[body,0]` has two.
    single_value_condition = "json_array_length(concat('[', body, ']')) = 1 AND json_array_length(concat('[', body, ',0]')) = 2"
    problem_sql = f"""CASE
        WHEN body IS NULL THEN 'missing'
        WHEN (body RLIKE r'\\A\\s*\\{{' AND {single_value_condition}) IS NOT TRUE THEN 'not_one_object'
        WHEN typed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR NOT ({_build_string_type_check("raw", schema)}) THEN 'does_not_fit' END"""
    typed_col = from_json(
        "body",
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )
    raw_col = from_json(
        "body", _replace_strings_with_variants(schema), _STRICT_JSON_OPTIONS
    )
    # Use a generator to stop Spark from reparsing the body for every field extracted from it.
    parsed_df = documents_df.select(
        "*", inline(array(struct(typed_col.alias("typed"), raw_col.alias("raw"))))
    )
    document_col = col("typed").dropFields(_CORRUPT_RECORD_COLUMN).alias("document")
    return parsed_df.select(
        *documents_df.columns, document_col, expr(f"{problem_sql} AS problem")
    )


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve each value's original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_strings_with_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _build_string_type_check(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " AND ".join(
            _build_string_type_check(
                f"{value_sql}.{quoted(field.name)}", field.dataType
            )
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"forall({value_sql}, member -> {_build_string_type_check('member', data_type.elementType)}) IS NOT FALSE"
    if isinstance(data_type, StringType):
        return f"coalesce(schema_of_variant({value_sql}), 'VOID') IN ('STRING', 'VOID')"
    return "true"
