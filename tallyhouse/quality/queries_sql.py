"""DuckDB reference SQL for the data quality reports."""

from itertools import combinations

from tallyhouse.sql_parts import (
    all_not_null_sql,
    current_table_sql,
    synced_table_sql,
    parse_timestamp_sql,
    total,
    union_all_sql,
)
from tallyhouse.tables import BASE_TABLES, FEEDS, ORDERS

COLUMN_PROFILE_SQL = union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
               count(DISTINCT {name}) AS distinct_count
        FROM {spec.name}"""
    for spec in BASE_TABLES
    for name in spec.columns
)

PARSE_TIMESTAMP_STRICT_SQL = union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name,
               count(*) FILTER (coalesce(raw, '') = '') AS missing_count, count(parsed) AS parsed_count,
               count(*) FILTER (raw <> '' AND parsed IS NULL) AS malformed_count, malformed_count = 0 AS accepted,
               min(raw) FILTER (raw <> '' AND parsed IS NULL) AS first_malformed,
               min(parsed) AS earliest, max(parsed) AS latest
        FROM (SELECT {name} AS raw, {parse_timestamp_sql(name)} AS parsed FROM {spec.name})"""
    for spec in BASE_TABLES
    for name in spec.time_columns
)

_KEY_VIOLATIONS = union_all_sql(
    f"""SELECT '{feed.name}' AS table_name, batch_no, {", ".join(feed.key)},
               if({all_not_null_sql(feed.key)}, 'duplicate', 'null_key') AS problem, count(*) AS row_count
        FROM {feed.name} GROUP BY ALL HAVING problem = 'null_key' OR row_count > 1"""
    for feed in FEEDS.values()
)

CHECK_PRIMARY_KEY_SQL = f"""
SELECT table_name, batch_no, order_id, order_item_id, product_id, seller_id, payment_sequential, problem, row_count
FROM ({_KEY_VIOLATIONS})"""

CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM (
    SELECT order_id, order_item_id, product_id, seller_id,
           order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
           product_id NOT IN (SELECT product_id FROM products) AS missing_product
    FROM order_items)
WHERE missing_order OR missing_product"""

CHECK_STRING_WIDTH_SQL = union_all_sql(
    f"""SELECT '{feed.name}' AS table_name, '{name}' AS column_name, {width} AS declared_width,
               count(*) FILTER (length({name}) > {width}) AS too_wide_count, max(length({name}))::INT AS max_length
        FROM {feed.name}"""
    for feed in FEEDS.values()
    for name, width in feed.widths.items()
)

_TIMELINE_CHECKS = {
    "unreadable_time": " OR ".join(
        f"({name} <> '' AND {parse_timestamp_sql(name)} IS NULL)"
        for name in ORDERS.time_columns
    ),
    "no_purchase_time": f"{parse_timestamp_sql('order_purchase_timestamp')} IS NULL",
    "out_of_sequence": " OR ".join(
        f"{parse_timestamp_sql(later)} < {parse_timestamp_sql(earlier)}"
        for earlier, later in combinations(ORDERS.time_columns[:4], 2)
    ),
    "delivered_without_time": f"order_status = 'delivered' AND {parse_timestamp_sql('order_delivered_customer_date')} IS NULL",
}

ORDER_TIMELINE_CHECK_SQL = union_all_sql(
    f"SELECT order_id, '{problem}' AS problem FROM shop_orders WHERE {condition}"
    for problem, condition in _TIMELINE_CHECKS.items()
)

PAYMENT_RECONCILIATION_SQL = f"""
WITH amounts AS (
    SELECT order_id, 'due' AS side, unnest([price, freight_value]) AS amount FROM order_items
    UNION ALL SELECT order_id, 'paid', payment_value FROM order_payments)
SELECT order_id, {total("if(side = 'due', amount, 0)")} AS amount_due,
       {total("if(side = 'paid', amount, 0)")} AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(28, 2) AS difference,
       CASE WHEN bool_and(side = 'paid') THEN 'no_items' WHEN bool_and(side = 'due') THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid' END AS finding
FROM amounts GROUP BY order_id HAVING finding IS NOT NULL"""

_MISMATCHED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM w.{name}, '{name}', NULL)"
    for name in ORDERS.columns[1:]
)

WAREHOUSE_DRIFT_SQL = f"""
SELECT s.order_id, if(w.order_id IS NULL, 'missing', 'stale') AS drift,
       if(w.order_id IS NULL, NULL, concat_ws(',', {_MISMATCHED_COLUMNS})) AS changed_columns
FROM {current_table_sql(ORDERS)} s LEFT JOIN {synced_table_sql(ORDERS)} w ON w.order_id = s.order_id
WHERE changed_columns IS DISTINCT FROM ''"""
