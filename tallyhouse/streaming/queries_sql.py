"""DuckDB batch reference queries for the output of each streaming job once all input is processed."""

from tallyhouse.marts.queries_sql import SALES_BY_CATEGORY_SQL
from tallyhouse.sql_parts import (
    PURCHASE_DAY,
    PURCHASE_MONTH,
    current_table_sql,
    parse_timestamp_sql,
    total,
    typed_columns_sql,
)
from tallyhouse.tables import ORDERS

STREAM_SALES_BY_CATEGORY_SQL = SALES_BY_CATEGORY_SQL

STREAM_BRONZE_ORDERS_SQL = f"""
SELECT DISTINCT *, {PURCHASE_DAY} AS partition_day FROM order_changes WHERE order_id IS NOT NULL"""

STREAM_UPSERT_ORDERS_SQL = (
    f"SELECT {typed_columns_sql(ORDERS)}, changed_at FROM {current_table_sql(ORDERS)}"
)

STREAM_STATUS_COUNTS_SQL = f"""
SELECT {PURCHASE_MONTH} AS monthly, order_status, count(*) AS order_count FROM {current_table_sql(ORDERS)} GROUP BY ALL"""

STREAM_STALLED_ORDERS_SQL = f"""
SELECT order_id, order_status, changed_at AS last_changed_at, changed_at + INTERVAL 14 DAY AS stalled_since
FROM {current_table_sql(ORDERS)}
WHERE coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
  AND stalled_since < (SELECT max(changed_at) FROM order_changes)"""

STREAM_PAYMENT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', changed_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, payment_type,
       count(*) AS version_count, {total("payment_value")} AS total_value, max(payment_value) AS max_value
FROM (SELECT DISTINCT * FROM payment_changes) GROUP BY ALL"""

STREAM_ORDER_PAYMENT_MATCH_SQL = f"""
WITH new_orders AS (
    SELECT order_id, {parse_timestamp_sql("order_purchase_timestamp")} AS purchased_at
    FROM order_changes ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1),
payments AS (
    SELECT * FROM payment_changes WHERE payment_sequential IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY changed_at, change_id) = 1)
SELECT o.order_id, purchased_at, count(changed_at) AS payment_count, {total("payment_value")} AS amount_paid,
       min(changed_at) AS first_paid_at
FROM new_orders o LEFT JOIN payments p
  ON p.order_id = o.order_id AND changed_at BETWEEN purchased_at AND purchased_at + INTERVAL 72 HOUR
GROUP BY ALL"""
