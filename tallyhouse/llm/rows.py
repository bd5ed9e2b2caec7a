"""Helpers for applying Arrow functions to a DataFrame in bounded-size batches while preserving its input columns."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.functions.text import quoted
from tallyhouse.llm.arrays import offsets
from tallyhouse.sources.files import write_bytes
from tallyhouse.workspace import new_temp_path

Columns = Mapping[str, Any]

# Rows are keyed on both id and text, so null and duplicate ids need no special handling.
ROW_KEY = ["id_hash", "text_hash"]

# Intermediate arrays use tens of bytes per byte of text. This slice size keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 19
_TUPLE_BATCH_SIZE = 1024

_package_shipped_to: WeakSet = WeakSet()
_ship_package_lock = threading.Lock()


def column(name: str) -> Column:
    """Return the column with this literal name, which may contain dots."""
    return col(quoted(name))


def text_of(name: str) -> Column:
    """Cast the named column to a string aliased as `text`, replacing nulls with empty strings."""
    return coalesce(column(name).cast("string"), lit("")).alias("text")


def row_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the two non-null hash columns that make up `ROW_KEY`."""
    return [
        xxhash64(column(id_column)).alias("id_hash"),
        xxhash64(column(text_column)).alias("text_hash"),
    ]


def wrapped(
    df: DataFrame, *extra_columns: Column, leave_out: str | None = None
) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and select `extra_columns` alongside it."""
    return df.select(
        struct(*(column(name) for name in df.columns if name != leave_out)).alias(
            "row"
        ),
        *extra_columns,
    )


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, which replace input columns of the same name."""
    result_names = {name.lower() for name in result_columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *result_columns
    )


def restore_columns(
    df: DataFrame, column_names: Sequence[str], text_column: str
) -> DataFrame:
    """Restore a `wrapped` DataFrame's original columns in order, taking `text_column` from the top-level `text`."""
    return df.select(
        *(
            (col("text") if name == text_column else col("row")[name]).alias(name)
            for name in column_names
        )
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to slices with about `SLICE_BYTES` of `text`. It may return any number of rows, in columnar form."""
    return map_batches(
        df,
        lambda batches: (
            func(part) for batch in batches for part in slice_batch(batch)
        ),
        schema,
    )


def annotate(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    result_schema: StructType | str,
) -> DataFrame:
    """Apply `func` to slices of a `wrapped` DataFrame, append its per-row result columns, and unwrap the rows."""
    result_fields = _parse_schema(result_schema)
    schema = StructType([df.schema["row"], *result_fields])
    return unwrap_rows(
        map_texts(df, lambda part: {"row": part["row"], **func(part)}, schema),
        *result_fields.names,
    )


def map_groups(
    df: DataFrame,
    func: Callable[[Iterator[Iterator[tuple]]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Group by the first column and apply `func` per partition, mapping an iterator of tuple groups to output tuples.

    Unlike `applyInArrow`, this has negligible per-group overhead and lets `func` batch several groups together.
    """
    key = df.columns[0]
    output_names = _parse_schema(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            batch.slice(start, _TUPLE_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _TUPLE_BATCH_SIZE)
        )
        rows = (
            row
            for part in parts
            for row in zip(*part.to_pydict().values(), strict=True)
        )
        results = func(group for _, group in groupby(rows, itemgetter(0)))
        while output_rows := list(islice(results, _TUPLE_BATCH_SIZE)):
            yield dict(zip(output_names, zip(*output_rows, strict=True), strict=True))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields its columns as lists, NumPy arrays or Arrow arrays."""
    spark_schema = _parse_schema(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def slice_batch(
    batch: pa.RecordBatch, column_name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about `SLICE_BYTES` in the named column."""
    byte_offsets = offsets(
        pc.binary_length(batch[column_name]).fill_null(0).to_numpy()
    )[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1)),
        len(batch),
    ]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    package_dir = Path(tallyhouse.__file__).parent
    with _ship_package_lock:
        if spark.sparkContext in _package_shipped_to or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_temp_path(spark, 'library')}.zip"
        spark.sparkContext.addPyFile(write_bytes(spark, path, archive.getvalue()))
        _package_shipped_to.add(spark.sparkContext)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
