"""Shared SQL fragments for the DuckDB reference queries in each package's `queries_sql.py`.

The reference queries define the expected results as simply as possible, without regard for scale. The tests
compare the Spark queries against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tallyhouse.tables import FEEDS, TableSpec


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""(CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT starts_with({column}, '0000')
                     THEN try_cast({column} AS TIMESTAMP) END)"""


def day_of(column: str) -> str:
    return f"CAST({parse_timestamp_sql(column)} AS DATE)"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))"


def columns(spec: TableSpec) -> str:
    return ", ".join(spec.columns)


def typed_columns_sql(spec: TableSpec) -> str:
    return ", ".join(
        f"{parse_timestamp_sql(name)} AS {name}" if name in spec.time_columns else name
        for name in spec.columns
    )


def all_not_null_sql(column_names: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in column_names)


def current_table_sql(spec: TableSpec) -> str:
    """Build SQL for a table with all changes applied, including the `changed_at` of each row's latest version."""
    return f"""(
        SELECT {columns(spec)}, changed_at
        FROM (SELECT * FROM {FEEDS[spec].name} UNION ALL BY NAME SELECT * FROM {spec.name})
        WHERE {all_not_null_sql(spec.key)}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(spec.key)} ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)"""


def accepted_batches_sql(spec: TableSpec) -> str:
    return f"""(
        SELECT batch_no FROM {FEEDS[spec].name} GROUP BY batch_no
        HAVING bool_and({all_not_null_sql(spec.key)}) AND count(*) = count(DISTINCT row({", ".join(spec.key)})))"""


def synced_table_sql(spec: TableSpec) -> str:
    """Build SQL for a table with its accepted change batches applied."""
    return f"""(
        SELECT {columns(spec)}
        FROM (SELECT * FROM {FEEDS[spec].name} WHERE batch_no IN {accepted_batches_sql(spec)}
              UNION ALL BY NAME SELECT * FROM {spec.name})
        QUALIFY row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY batch_no DESC NULLS LAST) = 1)"""


def union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)


PURCHASE_DAY = day_of("order_purchase_timestamp")
PURCHASE_MONTH = f"strftime({PURCHASE_DAY}, '%Y-%m')"

DATED_ORDERS = (
    f"(SELECT *, {PURCHASE_DAY} AS daily, {PURCHASE_MONTH} AS monthly FROM shop_orders)"
)
DELIVERED_ORDERS = f"(SELECT * FROM {DATED_ORDERS} WHERE order_status = 'delivered')"

CATEGORIES = """(
    SELECT product_id, product_category_name_english AS category
    FROM products JOIN category_translation USING (product_category_name))"""

DELIVERED_SALES = f"""(
    SELECT order_id, product_id, daily, monthly, payment_value
    FROM {DELIVERED_ORDERS} JOIN order_items USING (order_id) JOIN order_payments USING (order_id))"""

DELIVERED_SALES_WITH_CATEGORY = (
    f"(SELECT * FROM {DELIVERED_SALES} JOIN {CATEGORIES} USING (product_id))"
)

BILL_COUNT = "count(DISTINCT (order_id, product_id))"

SUBTOTAL_LEVEL = """CASE grouping(monthly, category)
    WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'all' END"""


def bill_class_sql(value: str) -> str:
    return f"""CASE WHEN {value} < 0 THEN 'A' WHEN {value} < 100 THEN 'D' WHEN {value} < 200 THEN 'C'
                    WHEN {value} < 300 THEN 'B' ELSE 'A' END"""
