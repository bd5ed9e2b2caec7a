"""JDBC sources and sinks for SQL databases.

Executors read and write data over parallel connections. Only individual statements, such as the merge
from a staging table, run on the driver.

Spark commits each partition of a write separately, so a task retried after its commit writes duplicate
rows. Data is therefore never written directly to a target: it is loaded into a staging table, reloaded
if the row count does not match, and then applied in a single transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.errors import LoadError
from tallyhouse.functions.text import quoted
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.constraints import require_valid_keys, require_widths
from tallyhouse.session import create_local_df
from tallyhouse.tables import Field, TableSpec
from tallyhouse.workspace import ScratchSpace

INSERT_BATCH_ROWS = 10_000
STAGING_ATTEMPTS = 3
_SAMPLES_PER_READER = 16

# The type category for each java.sql.Types code, and the codes of text types with a declared width.
_JDBC_TYPE_CATEGORIES = {
    **dict.fromkeys((-16, -15, -9, -1, 1, 12, 2005, 2011), "text"),
    **dict.fromkeys((-6, -5, 4, 5), "integer"),
    **dict.fromkeys((2, 3), "money"),
    93: "timestamp",
}
_SIZED_TEXT_TYPES = (-15, -9, 1, 12)
# SQLSTATE classes for data exceptions and integrity constraint violations.
_DATA_ERROR_SQLSTATES = ("22", "23")

PartitionBound = Sequence[str | int]


@dataclass(frozen=True)
class ColumnMetadata:
    """Column metadata from the database catalog. `key_position` is the 1-based position in the primary key."""

    column_name: str
    column_kind: str
    declared_width: int | None
    key_position: int | None
    has_default: bool


@dataclass(frozen=True)
class Database:
    """A database at a JDBC `url`. `options`, including credentials, are passed to Spark's JDBC source.

    `connections` limits concurrent read or write tasks. Text keys are created as VARCHAR(`key_width`).
    Exact key matching requires a case-sensitive collation. Tables created by keyed loads enforce key uniqueness
    if the database distinguishes case and trailing spaces; `enforce_keys` overrides this check.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    default_schema: str | None = None
    connections: int = 8
    key_width: int = 255
    enforce_keys: bool | None = None

    def table(
        self, name: str, schema: str | None = None, key: Sequence[str] = ()
    ) -> DatabaseTable:
        """Return the table with this exact name in `schema`, falling back to the default schema."""
        return DatabaseTable(self, name, schema or self.default_schema, tuple(key))

    def warehouse(self, spec: TableSpec) -> DatabaseTable:
        """Return the table for `spec` with its declared key."""
        return self.table(spec.name, key=spec.key)

    def read(self, spec: TableSpec, where: str | None = None) -> DataFrame:
        return conform_to_schema(self.warehouse(spec).read(where), spec.schema)

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        """Drop and recreate the tables with their declared column widths, primary keys and foreign keys.

        Parent tables must come before their children in `specs`.
        """
        tables = [self.warehouse(spec) for spec in specs]
        drop_statements = [
            f"DROP TABLE {table.qualified}"
            for table in reversed(tables)
            if table.exists()
        ]
        self.execute(*drop_statements, *map(self._definition, specs))

    def query(
        self,
        sql: str,
        split_by: Sequence[str] = (),
        cuts: Sequence[PartitionBound] | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read the result, range-partitioned on the `split_by` columns."""
        return self.scan(f"({sql}) result_rows", split_by, cuts)

    def scan(
        self,
        relation: str,
        split_by: Sequence[str] = (),
        cuts: Sequence[PartitionBound] | None = None,
    ) -> DataFrame:
        """Read any relation valid in a FROM clause. `split_by` names text or integer columns, ideally indexed.

        The database samples the relation to find partition boundaries. To skip that pass, provide known
        boundaries as `cuts`, in ascending order.
        Each partition is read in its own transaction, so the data should not change during the read.
        """
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(INSERT_BATCH_ROWS),
            **self.options,
        }
        df = self.spark.read.jdbc(self.url, relation, properties=options)
        columns = [df.schema[name] for name in split_by]
        if (
            columns
            and self.connections > 1
            and (predicates := self._ranges(relation, columns, cuts))
        ):
            df = self.spark.read.jdbc(
                self.url, relation, predicates=predicates, properties=options
            )
        return _convert_timezones(df, "UTC", self.transport_zone)

    def quote(self, identifier: str) -> str:
        return self.dialect.quoteIdentifier(identifier)

    @cached_property
    def dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    @cached_property
    def transport_zone(self) -> str:
        """The time zone that JDBC shifts timestamps into, which reads and writes must compensate for.

        Some Spark dialects send a TIMESTAMP_NTZ value as if it were UTC, and JDBC then writes that instant as local
        time in the JVM's zone. Even with compensation, only a JVM in UTC can transfer times that fall in a DST gap.
        """
        jvm = self.spark._jvm
        probe_times = [
            getattr(jvm, "java.time.LocalDateTime").parse(f"2020-{day}T12:00")
            for day in ("01-01", "07-01")
        ]
        to_java_timestamp = self.dialect.convertTimestampNTZToJavaTimestamp
        if all(
            to_java_timestamp(time).toLocalDateTime().equals(time)
            for time in probe_times
        ):
            return "UTC"
        return getattr(jvm, "java.time.ZoneId").systemDefault().getId()

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in one transaction and return the affected row count for each."""
        with self._transaction() as jdbc_statement:
            return [jdbc_statement.executeLargeUpdate(sql) for sql in statements]

    def count(self, relation: str) -> int:
        return int(self._fetch(f"SELECT COUNT(*) FROM {relation}", 1)[0][0])

    def has(self, table: str) -> bool:
        try:
            self._fetch(f"SELECT 1 FROM {table} WHERE 1 = 0", 1)
        except Py4JJavaError as error:
            if self.dialect.isObjectNotFoundException(error.java_exception):
                return False
            raise
        return True

    @contextmanager
    def refusals(self) -> Iterator[None]:
        """Re-raise SQL data errors and constraint violations as `LoadError`. Other errors propagate unchanged."""
        try:
            yield
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_error = is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            )
            if is_sql_error and (cause.getSQLState() or "").startswith(
                _DATA_ERROR_SQLSTATES
            ):
                raise LoadError(cause.getMessage()) from error
            raise

    def _definition(self, spec: TableSpec) -> str:
        defaults = dict.fromkeys(spec.audit_columns, " DEFAULT CURRENT_TIMESTAMP")
        clauses = [
            f"{self.quote(c.name)} {_sql_type(c, self.key_width)}{defaults.get(c.name, '')}"
            for c in spec.fields
        ]
        if spec.key:
            clauses.append(f"PRIMARY KEY ({', '.join(map(self.quote, spec.key))})")
        for column, parent in spec.parents.items():
            name = self.quote(column)
            clauses.append(
                f"FOREIGN KEY ({name}) REFERENCES {self.table(parent).qualified} ({name})"
            )
        return f"CREATE TABLE {self.warehouse(spec).qualified} ({', '.join(clauses)})"

    def _ranges(
        self,
        relation: str,
        columns: Sequence[StructField],
        cuts: Sequence[PartitionBound] | None,
    ) -> list[str]:
        """Build partition predicates from the boundaries in `cuts`. Each row matches exactly one predicate."""
        if not all(
            isinstance(column.dataType, StringType | IntegralType) for column in columns
        ):
            raise ValueError("a read can be split only by text and integer columns")
        names = [self.quote(column.name) for column in columns]
        has_null = " OR ".join(f"{name} IS NULL" for name in names)
        cuts = self._even_cuts(relation, names, has_null) if cuts is None else cuts
        if not cuts:
            return []
        lower_bounds = [
            _build_lower_bound_predicate(names, list(map(_sql_literal, bound, columns)))
            for bound in cuts
        ]
        inner_ranges = [
            f"{start} AND NOT {end}" for start, end in pairwise(lower_bounds)
        ]
        return [f"({has_null} OR NOT {lower_bounds[0]})"] + [
            f"NOT ({has_null}) AND {c}" for c in (*inner_ranges, lower_bounds[-1])
        ]

    def _even_cuts(
        self, relation: str, names: Sequence[str], has_null: str
    ) -> list[PartitionBound]:
        """Compute balanced partition boundaries. Sampling and sorting in the database respects key types and collation."""
        columns_sql = ", ".join(names)
        stride = self.count(relation) // (self.connections * _SAMPLES_PER_READER) + 1
        sample = self._fetch(
            f"SELECT {columns_sql} FROM (SELECT {columns_sql}, ROW_NUMBER() OVER () AS row_no FROM {relation}) numbered "
            f"WHERE MOD(row_no, {stride}) = 0 AND NOT ({has_null}) ORDER BY {columns_sql}",
            len(names),
        )
        # Backslash escaping in literals varies by database, so keys containing one are not used as boundaries.
        sample = [key for key in sample if not any("\\" in value for value in key)]
        indices = (
            len(sample) * n // self.connections
            for n in range(1, self.connections)
            if sample
        )
        return list(dict.fromkeys(sample[index] for index in indices))

    def _fetch(self, sql: str, num_columns: int) -> list[tuple[str, ...]]:
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(sql)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(
                        result_set.getString(position + 1)
                        for position in range(num_columns)
                    )
                )
            return rows

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        jdbc_options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.options)))
        connection = self.dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table. The optional `key` is used to partition reads and to match rows in upserts."""

    database: Database
    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()

    @cached_property
    def qualified(self) -> str:
        return ".".join(
            self.database.quote(part) for part in (self.schema, self.name) if part
        )

    def read(self, where: str | None = None) -> DataFrame:
        """Read the table, range-partitioned on its key and optionally filtered by a SQL predicate."""
        relation = (
            f"(SELECT * FROM {self.qualified} WHERE {where}) chosen_rows"
            if where
            else self.qualified
        )
        return self.database.scan(relation, self.key)

    def exists(self) -> bool:
        return self.database.has(self.qualified)

    def columns(self) -> list[ColumnMetadata]:
        """Return the table's column metadata from the database catalog."""
        with self.database._transaction() as jdbc_statement:
            connection = jdbc_statement.getConnection()
            metadata = connection.getMetaData()
            if metadata.supportsSchemasInTableDefinitions():
                namespace = (
                    connection.getCatalog(),
                    self.schema or connection.getSchema(),
                )
            else:
                namespace = self.schema or connection.getCatalog(), None
            key_rows = _iter_rows(metadata.getPrimaryKeys(*namespace, self.name))
            key_positions = {
                row.getString("COLUMN_NAME"): row.getInt("KEY_SEQ") for row in key_rows
            }
            return [
                ColumnMetadata(
                    row.getString("COLUMN_NAME"),
                    _JDBC_TYPE_CATEGORIES.get(row.getInt("DATA_TYPE"))
                    or row.getString("TYPE_NAME").lower(),
                    (
                        row.getInt("COLUMN_SIZE")
                        if row.getInt("DATA_TYPE") in _SIZED_TEXT_TYPES
                        else None
                    ),
                    key_positions.get(row.getString("COLUMN_NAME")),
                    row.getString("COLUMN_DEF") is not None,
                )
                for row in _iter_rows(metadata.getColumns(*namespace, self.name, "%"))
                # getColumns treats the names as LIKE patterns, where an underscore matches any character.
                if (row.getString("TABLE_SCHEM"), row.getString("TABLE_NAME"))
                == (namespace[1], self.name)
            ]

    def widths(self) -> dict[str, int]:
        return {
            column.column_name: column.declared_width
            for column in self.columns()
            if column.declared_width
        }

    def filled_counts(self, names: Sequence[str]) -> list[int]:
        """Return the non-null count of each column, computed by the database in one pass."""
        count_exprs = ", ".join(f"COUNT({self.database.quote(name)})" for name in names)
        return list(
            map(
                int,
                self.database._fetch(
                    f"SELECT {count_exprs} FROM {self.qualified}", len(names)
                )[0],
            )
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, with a unique key index if the database compares keys exactly."""
        if not self.exists():
            with self._staged(
                create_local_df(self.database.spark, [], schema), 0, unique=True
            ) as staging:
                self._take_over(staging)

    def replace(self, df: DataFrame) -> int:
        """Replace the table's data and schema with those of `df`, and index the key. Duplicate keys are allowed."""
        row_count = df.count()
        with self._staged(df, row_count) as staging:
            self._take_over(staging)
        return row_count

    def upsert(self, batch_df: DataFrame) -> int:
        """Upsert `batch_df` by key, or overwrite all rows if there is no key, preserving the table definition.

        The batch is cast and materialized first, then rejected if it has null or duplicate keys or text exceeding a
        column's width. Columns with a database default may be omitted. Returns the batch's row count.
        """
        with ScratchSpace(self.database.spark) as scratch:
            materialized_df = scratch.store(self._typed(batch_df))
            # Without this check, the database would silently truncate trailing spaces to make a value fit.
            require_widths(
                materialized_df,
                {
                    name: width
                    for name, width in self.widths().items()
                    if name in materialized_df.columns
                },
            )
            return self.merge(
                materialized_df, row_count=require_valid_keys(materialized_df, self.key)
            )

    def merge(self, batch_df: DataFrame, *, row_count: int | None = None) -> int:
        """Upsert a batch whose keys are already validated. Pass `row_count`, if known, to avoid counting it."""
        batch_df = self._typed(batch_df)
        row_count = batch_df.count() if row_count is None else row_count
        columns_sql = ", ".join(map(self.database.quote, batch_df.columns))
        with self._staged(batch_df, row_count) as staging:
            where_clause = (
                f" WHERE EXISTS ({self._same_key(staging, batch_df.schema)})"
                if self.key
                else ""
            )
            self.database.execute(
                f"DELETE FROM {self.qualified}{where_clause}",
                f"INSERT INTO {self.qualified} ({columns_sql}) SELECT {columns_sql} FROM {staging.qualified}",
            )
        return row_count

    def _typed(self, batch_df: DataFrame) -> DataFrame:
        schema = self.database.scan(self.qualified).schema
        if omitted := set(schema.names) - set(batch_df.columns):
            omitted &= {
                column.column_name for column in self.columns() if column.has_default
            }
        return conform_to_schema(
            batch_df,
            StructType([column for column in schema if column.name not in omitted]),
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, row_count: int, unique: bool = False
    ) -> Iterator[DatabaseTable]:
        database = self.database
        staging = DatabaseTable(
            database, f"staging_{uuid.uuid4().hex}", self.schema, self.key
        )
        try:
            if not any(staging._fill(df) == row_count for _ in range(STAGING_ATTEMPTS)):
                raise LoadError(
                    f"the staging table of {self.qualified} does not hold the {row_count} rows sent"
                )
            if self.key:
                index_name = database.quote(f"key_{uuid.uuid4().hex}")
                columns = map(database.quote, self.key)
                index_type = (
                    "UNIQUE INDEX"
                    if unique and staging._tells_keys_apart(df.schema)
                    else "INDEX"
                )
                database.execute(
                    f"CREATE {index_type} {index_name} ON {staging.qualified} ({', '.join(columns)})"
                )
            yield staging
        finally:
            if staging.exists():
                database.execute(f"DROP TABLE {staging.qualified}")

    def _fill(self, df: DataFrame) -> int:
        database = self.database
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(database.connections),
        }
        # Spark creates text columns with a large-object type, which databases cannot index or compare.
        if text_key_columns := [
            name
            for name in self.key
            if isinstance(df.schema[name].dataType, StringType)
        ]:
            column_types = (
                f"{quoted(name)} varchar({database.key_width})"
                for name in text_key_columns
            )
            options["createTableColumnTypes"] = ", ".join(column_types)
        output_df = _convert_timezones(df, database.transport_zone, "UTC")
        output_df.write.jdbc(
            database.url, self.qualified, "overwrite", options | dict(database.options)
        )
        return database.count(self.qualified)

    def _same_key(self, staging: DatabaseTable, schema: StructType) -> str:
        conditions = []
        for name in self.key:
            staging_col, target_col = (
                f"{table}.{self.database.quote(name)}"
                for table in ("staged", self.qualified)
            )
            conditions.append(f"{staging_col} = {target_col}")
            # Some databases ignore trailing spaces when they compare text.
            if isinstance(schema[name].dataType, StringType):
                conditions.append(f"LENGTH({staging_col}) = LENGTH({target_col})")
        return (
            f"SELECT 1 FROM {staging.qualified} staged WHERE {' AND '.join(conditions)}"
        )

    def _tells_keys_apart(self, schema: StructType) -> bool:
        if self.database.enforce_keys is not None:
            return self.database.enforce_keys
        collation_probe = f"(SELECT COUNT(*) AS n FROM {self.qualified}) one_row WHERE 'a' = 'A' OR 'a' = 'a '"
        has_text_key = any(
            isinstance(schema[name].dataType, StringType) for name in self.key
        )
        return not (has_text_key and self.database.count(collation_probe))

    def _take_over(self, staging: DatabaseTable) -> None:
        """Atomically replace this table by renaming the staging table."""
        database, exists = self.database, self.exists()
        vendor = database.url.split(":")[1]
        if vendor in ("mysql", "mariadb"):
            # These databases auto-commit each DDL statement, but can rename two tables atomically.
            backup_table = database.table(
                f"former_{uuid.uuid4().hex}", self.schema
            ).qualified
            backup_clause = f"{self.qualified} TO {backup_table}, " if exists else ""
            database.execute(
                f"RENAME TABLE {backup_clause}{staging.qualified} TO {self.qualified}"
            )
            database.execute(f"DROP TABLE IF EXISTS {backup_table}")
            return
        rename_template = (
            "RENAME TABLE {} TO {}"
            if vendor in ("derby", "db2")
            else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {self.qualified}"] if exists else []
        database.execute(
            *drop_statements,
            rename_template.format(staging.qualified, database.quote(self.name)),
        )


def _iter_rows(result_set: JavaObject) -> Iterator[JavaObject]:
    while result_set.next():
        yield result_set


def _convert_timezones(df: DataFrame, from_zone: str, to_zone: str) -> DataFrame:
    if from_zone == to_zone:
        return df
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    zones = lit(from_zone), lit(to_zone)
    return df.withColumns(
        {name: convert_timezone(*zones, quoted(name)) for name in timestamp_columns}
    )


def _sql_type(column: Field, default_width: int) -> str:
    if isinstance(column.type, StringType):
        return f"VARCHAR({column.width or default_width})"
    return (
        "TIMESTAMP"
        if isinstance(column.type, TimestampNTZType)
        else column.type.simpleString().upper()
    )


def _sql_literal(value: str | int, column: StructField) -> str:
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(column.dataType, StringType)
        else str(int(value))
    )


def _build_lower_bound_predicate(names: Sequence[str], values: Sequence[str]) -> str:
    """Expand `(names) >= (values)` for databases that do not support row value comparisons."""
    if len(names) == 1:
        return f"({names[0]} >= {values[0]})"
    return f"({names[0]} >= {values[0]} AND ({names[0]} > {values[0]} OR {_build_lower_bound_predicate(names[1:], values[1:])}))"
