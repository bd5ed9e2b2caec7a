"""DuckDB reference SQL for the row-level queries."""

from tallyhouse.sql_parts import (
    DATED_ORDERS,
    PURCHASE_DAY,
    bill_class_sql,
    typed_columns_sql,
)
from tallyhouse.tables import ITEMS, ORDERS

PROJECT_COLUMNS_SQL = """
SELECT customer_id, order_id, order_purchase_timestamp AS purchased, order_status AS status FROM shop_orders"""

CONFORM_COLUMNS_SQL = f"SELECT {typed_columns_sql(ITEMS)} FROM item_changes"
APPEND_COLUMN_SQL = "SELECT *, (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS line_total FROM order_items"
FILTER_STATUS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"
FILTER_DAY_SQL = f"SELECT * FROM shop_orders WHERE {PURCHASE_DAY} = '2017-11-24'"
PARSE_TIMESTAMP_LENIENT_SQL = f"SELECT {typed_columns_sql(ORDERS)} FROM shop_orders"
TRUNCATE_TO_DATE_SQL = f"SELECT order_id, daily FROM {DATED_ORDERS}"
MONTH_LABEL_SQL = f"SELECT order_id, monthly FROM {DATED_ORDERS}"
CAST_DOUBLE_SQL = "SELECT order_id, payment_sequential, payment_value::DOUBLE AS amount FROM order_payments"

ROW_RATIO_SQL = """
SELECT order_id, payment_sequential, payment_value::DOUBLE / nullif(payment_installments, 0) AS installment
FROM order_payments"""

ROUND_MONEY_SQL = f"""
SELECT * REPLACE (round_even(installment * 100, 0) / 100 AS installment) FROM ({ROW_RATIO_SQL})"""

CLASSIFY_BAND_SQL = f"""
SELECT order_id, payment_sequential, payment_value, {bill_class_sql("payment_value")} AS class FROM order_payments"""
