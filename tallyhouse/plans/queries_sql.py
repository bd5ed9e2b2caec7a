"""DuckDB reference queries for the expected output of the batch jobs."""

from tallyhouse.marts import queries_sql as marts
from tallyhouse.sql_parts import (
    DATED_ORDERS,
    PURCHASE_DAY,
    accepted_batches_sql,
    columns,
    current_table_sql,
    synced_table_sql,
    typed_columns_sql,
    union_all_sql,
)
from tallyhouse.tables import (
    BASE_TABLES,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TableSpec,
)

BRONZE_INGEST_SQL = union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, 'bronze/ecom/{spec.name}' AS dataset_path, count(*) AS row_count,
               {len(spec.columns)} AS column_count FROM {spec.name}"""
    for spec in BASE_TABLES
)

REPLICATE_TABLE_SQL = CATALOG_SCAN_SQL = "SELECT * FROM shop_orders"
SILVER_BUILD_SQL = marts.FACT_SALES_LEFT_SQL
MEDALLION_PUBLISH_SQL = marts.SALES_BY_CATEGORY_LEFT_SQL
MATERIALIZE_VIEW_SQL = marts.DIM_PRODUCTS_INNER_SQL
MATERIALIZE_TABLE_SQL = marts.BILLS_PIVOT_BY_MONTH_SQL
CREATE_TYPED_TABLE_SQL = "SELECT * FROM products"

ROW_COUNT_AUDIT_SQL = union_all_sql(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for layer, table, query in (
        *[("bronze", spec.name, f"FROM {spec.name}") for spec in BASE_TABLES],
        ("silver", "dim_products", marts.DIM_PRODUCTS_LEFT_SQL),
        ("silver", "fact_sales", marts.FACT_SALES_LEFT_SQL),
        ("gold", "sales_values_by_category", marts.SALES_BY_CATEGORY_LEFT_SQL),
        ("warehouse", "sales_values_by_category", marts.SALES_BY_CATEGORY_LEFT_SQL),
    )
)

MODEL_BUILD_SQL = union_all_sql(
    f"SELECT '{model}' AS model, '{materialization}' AS materialization, count(*) AS row_count FROM ({query})"
    for model, materialization, query in (
        ("category_translation", "table", "FROM category_translation"),
        ("raw_orders", "view", "FROM shop_orders"),
        ("raw_order_items", "view", "FROM order_items"),
        ("raw_order_payments", "view", "FROM order_payments"),
        ("raw_products", "view", "FROM products"),
        ("dim_products", "view", marts.DIM_PRODUCTS_INNER_SQL),
        ("fact_sales", "view", marts.FACT_SALES_INNER_SQL),
        ("sales_by_category", "table", marts.SALES_BY_CATEGORY_SQL),
        ("sales_by_category_banded", "view", marts.SALES_BY_CATEGORY_BANDED_SQL),
        ("bills_pivot_by_month", "table", marts.BILLS_PIVOT_BY_MONTH_SQL),
    )
)


def _load_log_sql(spec: TableSpec) -> str:
    key_columns = ", ".join(spec.key)
    feed_table = FEEDS[spec].name
    return f"""
        WITH arrivals AS (
            SELECT min(batch_no) AS batch_no FROM {feed_table} ANTI JOIN {spec.name} USING ({key_columns})
            WHERE batch_no IN {accepted_batches_sql(spec)} GROUP BY {key_columns}),
        batches AS (
            SELECT batch_no, count(*) AS staged_rows, batch_no IN {accepted_batches_sql(spec)} AS accepted,
                   (SELECT count(*) FROM arrivals a WHERE a.batch_no = f.batch_no) AS inserted_rows
            FROM {feed_table} f GROUP BY batch_no)
        SELECT '{spec.name}' AS table_name, batch_no, staged_rows, accepted,
               if(accepted, staged_rows - inserted_rows, 0) AS replaced_rows, inserted_rows,
               ((SELECT count(*) FROM {spec.name}) + sum(inserted_rows) OVER (ORDER BY batch_no))::BIGINT
                   AS target_rows
        FROM batches"""


WAREHOUSE_SYNC_SQL = union_all_sql(map(_load_log_sql, FEEDS))
WAREHOUSE_SYNC_ORDERS_SQL = (
    f"SELECT {typed_columns_sql(ORDERS)} FROM {synced_table_sql(ORDERS)}"
)
WAREHOUSE_SYNC_ITEMS_SQL = (
    f"SELECT {typed_columns_sql(ITEMS)} FROM {synced_table_sql(ITEMS)}"
)
WAREHOUSE_SYNC_PRODUCTS_SQL = f"SELECT * FROM {synced_table_sql(PRODUCTS)}"

WAREHOUSE_TO_MART_SQL = f"""
WITH {", ".join(f"synced_{spec.name} AS {synced_table_sql(spec)}" for spec in FEEDS)}
SELECT * FROM (
    WITH {", ".join(f"{spec.name} AS (FROM synced_{spec.name})" for spec in FEEDS)}
    {marts.SALES_BY_CATEGORY_SQL})"""

CUSTOM_TABLE_LOAD_SQL = """
SELECT o_custkey AS customer_key, o_orderpriority AS priority, max(o_orderdate)::DATE::TIMESTAMP AS last_order,
       count(*) AS order_count
FROM orders WHERE o_custkey IS NOT NULL AND o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY o_custkey, o_orderpriority, o_orderdate >= '2000-01-01'
QUALIFY row_number() OVER (PARTITION BY o_custkey, o_orderpriority ORDER BY max(o_orderdate) DESC) = 1"""

DAILY_PARTITION_LOAD_SQL = (
    f"SELECT {typed_columns_sql(ORDERS)} FROM {DATED_ORDERS} WHERE daily = '2017-11-24'"
)

PARTITION_BACKFILL_SQL = f"""
SELECT {typed_columns_sql(ORDERS)}, daily AS partition_day
FROM {DATED_ORDERS} WHERE daily BETWEEN '2017-01-01' AND '2018-09-02'"""

_CALENDAR = """calendar AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-09-02', INTERVAL 1 DAY))::DATE AS partition_day)"""

OVERLAPPING_DAY_LOADS_SQL = f"""
WITH {_CALENDAR},
days AS (
    SELECT partition_day, (partition_day BETWEEN '2017-11-22' AND '2017-11-27')::INT AS loads,
           (SELECT count(*) FROM {DATED_ORDERS} WHERE daily = partition_day) AS purchases,
           (SELECT count(*) FROM load_runs
            WHERE day_key = strftime(partition_day, '%Y-%m-%d') AND run_status = 'success') AS earlier
    FROM calendar)
SELECT partition_day, loads * purchases AS bronze_rows, purchases AS warehouse_rows, earlier + loads AS successful_runs
FROM days"""

PARTITION_CATCHUP_SQL = f"""
WITH {_CALENDAR}
SELECT partition_day, arg_max(run_status, run_id) AS last_status, count(run_id) AS earlier_runs,
       (SELECT count(*) FROM {DATED_ORDERS} WHERE daily = partition_day) AS row_count
FROM calendar LEFT JOIN load_runs ON day_key = strftime(partition_day, '%Y-%m-%d')
GROUP BY partition_day
HAVING last_status IS DISTINCT FROM 'success'"""

PARTITION_RERUN_SQL = f"""
WITH earlier AS (SELECT order_id, daily FROM {DATED_ORDERS} WHERE daily >= '2017-01-01'),
later AS (SELECT order_id, {PURCHASE_DAY} AS daily FROM {current_table_sql(ORDERS)} WHERE daily >= '2017-01-01'),
warehouse AS (FROM later UNION ALL FROM earlier ANTI JOIN later USING (order_id)),
touched AS (
    SELECT DISTINCT daily AS partition_day
    FROM (FROM earlier UNION ALL FROM later) SEMI JOIN order_changes USING (order_id))
SELECT partition_day,
       (SELECT count(*) FROM earlier WHERE daily = partition_day) AS bronze_before,
       (SELECT count(*) FROM later WHERE daily = partition_day) AS bronze_after,
       (SELECT count(*) FROM warehouse WHERE daily = partition_day) AS warehouse_after
FROM touched"""

MART_INCREMENTAL_REFRESH_SQL = f"""
WITH orders_now AS {current_table_sql(ORDERS)}, items_now AS {current_table_sql(ITEMS)}, payments_now AS {current_table_sql(PAYMENTS)}
SELECT * FROM (
    WITH shop_orders AS (FROM orders_now), order_items AS (FROM items_now), order_payments AS (FROM payments_now)
    {marts.SALES_BY_CATEGORY_SQL})"""

UPSERT_BY_KEY_SQL = f"SELECT {columns(PAYMENTS)} FROM {current_table_sql(PAYMENTS)}"
DELETE_BY_KEY_SQL = (
    f"SELECT * FROM order_items ANTI JOIN item_changes USING ({', '.join(ITEMS.key)})"
)
APPEND_ROWS_SQL = (
    f"SELECT * FROM shop_orders UNION ALL SELECT {columns(ORDERS)} FROM order_changes"
)
TRUNCATE_RELOAD_SQL = f"SELECT {columns(PAYMENTS)} FROM payment_changes"

_PROFILE_JSON_SCHEMA = """{
    "first_name": "VARCHAR", "last_name": "VARCHAR", "is_alive": "BOOLEAN", "age": "BIGINT",
    "address": {"street_address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "postal_code": "VARCHAR"},
    "phone_numbers": [{"type": "VARCHAR", "number": "VARCHAR"}], "children": ["VARCHAR"], "spouse": "VARCHAR"}"""

_PROFILE_TYPES = {
    "'VARCHAR'": """first_name last_name spouse address.street_address address.city address.state
                    address.postal_code phone_numbers[*].type phone_numbers[*].number children[*]""",
    "'BOOLEAN'": "is_alive",
    "'BIGINT', 'UBIGINT'": "age",
    "'OBJECT'": "address phone_numbers[*]",
    "'ARRAY'": "phone_numbers children",
}


def _type_check_sql(path: str, allowed_types: str) -> str:
    actual_type = f"json_type(body, '$.{path}')"
    return f"list_has_all([{allowed_types}, 'NULL'], {actual_type if '*' in path else f'[{actual_type}]'})"


_FIELD_TYPES_VALID = " AND ".join(
    _type_check_sql(path, allowed_types)
    for allowed_types, paths in _PROFILE_TYPES.items()
    for path in paths.split()
)

JSON_ROUNDTRIP_SQL = f"""
WITH readable AS MATERIALIZED (SELECT * FROM profile_documents WHERE json_valid(body))
SELECT document_id, unnest(json_transform(body, '{_PROFILE_JSON_SCHEMA}'))
FROM readable WHERE json_type(body) = 'OBJECT' AND {_FIELD_TYPES_VALID}"""

ORDER_STATUS_HISTORY_SQL = """
WITH versions AS (
    SELECT order_id, order_status, NULL::TIMESTAMP AS changed_at FROM shop_orders
    UNION ALL
    SELECT order_id, order_status, changed_at FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1),
starts AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR lag(order_status) OVER w IS DISTINCT FROM order_status)
SELECT order_id, (row_number() OVER w)::INT AS version_no, order_status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)"""


def _category_lookup_sql(condition: str) -> str:
    return f"""coalesce(
        (SELECT arg_max([product_category_name], (c.changed_at, c.change_id)) FROM product_changes c
         WHERE c.product_id = i.product_id AND {condition}),
        (SELECT [product_category_name] FROM products p WHERE p.product_id = i.product_id))[1]"""


CATEGORY_AT_SALE_TIME_SQL = f"""
SELECT *, category_then IS DISTINCT FROM category_now AS recategorised
FROM (SELECT {", ".join(ITEMS.key)}, {_category_lookup_sql("c.changed_at <= i.created_at")} AS category_then,
             {_category_lookup_sql("true")} AS category_now
      FROM {current_table_sql(ITEMS)} i)"""
