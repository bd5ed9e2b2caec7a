"""DuckDB reference SQL for the mart queries, computed on the fully expanded sales fact."""

from tallyhouse.marts.sales import REPORT_MONTHS
from tallyhouse.sql_parts import (
    BILL_COUNT,
    CATEGORIES,
    DATED_ORDERS,
    DELIVERED_ORDERS,
    DELIVERED_SALES,
    DELIVERED_SALES_WITH_CATEGORY,
    SUBTOTAL_LEVEL,
    bill_class_sql,
    current_table_sql,
    total,
)
from tallyhouse.tables import PRODUCTS

_SOLD_OR_UNPAID = f"""(
    SELECT order_id, product_id, daily, monthly, category, payment_value
    FROM {DELIVERED_ORDERS} JOIN order_items USING (order_id) LEFT JOIN order_payments USING (order_id)
    LEFT JOIN {CATEGORIES} USING (product_id)
    WHERE daily IS NOT NULL)"""

_DATED_CATEGORY_SALES = f"(SELECT * FROM {DELIVERED_SALES_WITH_CATEGORY} WHERE daily IS NOT NULL AND category IS NOT NULL)"

DIM_PRODUCTS_INNER_SQL = """
SELECT product_id, product_category_name_english
FROM products JOIN category_translation USING (product_category_name)"""

DIM_PRODUCTS_LEFT_SQL = """
SELECT product_id, product_category_name_english
FROM products LEFT JOIN category_translation USING (product_category_name)"""

FACT_SALES_INNER_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp, product_id, payment_value, order_status
FROM shop_orders JOIN order_items USING (order_id) JOIN order_payments USING (order_id)"""

FACT_SALES_LEFT_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp, product_id, payment_value, order_status
FROM shop_orders LEFT JOIN order_items USING (order_id) LEFT JOIN order_payments USING (order_id)"""

DAILY_PRODUCT_SALES_SQL = f"""
SELECT daily, product_id, sum(payment_value)::DOUBLE AS sales FROM {DELIVERED_SALES} GROUP BY ALL"""

DAILY_PRODUCT_BILLS_SQL = f"SELECT daily, product_id, {BILL_COUNT} AS bills FROM {DELIVERED_SALES} GROUP BY ALL"

DAILY_CATEGORY_INNER_SQL = f"""
SELECT *, sales / bills AS values_per_bills
FROM (SELECT daily, product_id, monthly, category, sum(payment_value)::DOUBLE AS sales, {BILL_COUNT} AS bills
      FROM {DELIVERED_SALES_WITH_CATEGORY} GROUP BY ALL)"""

DAILY_CATEGORY_LEFT_SQL = f"""
SELECT daily, product_id, {total("payment_value")}::DOUBLE AS sales, {BILL_COUNT} AS bills,
       category AS product_category_name_english
FROM {_SOLD_OR_UNPAID} GROUP BY ALL"""

MONTHLY_CATEGORY_TOTALS_SQL = f"""
SELECT monthly, category, sum(payment_value)::DOUBLE AS total_sales, {BILL_COUNT} AS total_bills
FROM {DELIVERED_SALES_WITH_CATEGORY} GROUP BY ALL"""

SALES_BY_CATEGORY_SQL = f"""
SELECT *, total_sales / total_bills AS values_per_bills FROM ({MONTHLY_CATEGORY_TOTALS_SQL})"""

VALUE_PER_BILL_SQL = (
    f"SELECT monthly, category, values_per_bills FROM ({SALES_BY_CATEGORY_SQL})"
)

SALES_BY_CATEGORY_LEFT_SQL = f"""
SELECT *, total_sales / total_bills AS values_per_bills
FROM (SELECT monthly, category AS product_category_name_english,
             {total("payment_value")}::DOUBLE AS total_sales, {BILL_COUNT} AS total_bills
      FROM {_SOLD_OR_UNPAID} WHERE category IS NOT NULL GROUP BY ALL)"""

SALES_BY_CATEGORY_BANDED_SQL = f"""
SELECT *, {bill_class_sql("total_bills")} AS class FROM ({SALES_BY_CATEGORY_SQL})"""

_MONTH_COLUMNS = ", ".join(
    f"{BILL_COUNT} FILTER (monthly = '{month}') AS \"{month}\""
    for month in REPORT_MONTHS
)

BILLS_PIVOT_BY_MONTH_SQL = f"SELECT category, {_MONTH_COLUMNS} FROM {DELIVERED_SALES_WITH_CATEGORY} GROUP BY category"

SALES_SUBTOTALS_SQL = f"""
SELECT {SUBTOTAL_LEVEL} AS level, monthly, category, sum(payment_value)::DOUBLE AS total_sales,
       {BILL_COUNT} AS total_bills, count(DISTINCT order_id) AS order_count
FROM {DELIVERED_SALES_WITH_CATEGORY} GROUP BY CUBE (monthly, category)"""

CATEGORY_GROWTH_SQL = f"""
WITH months AS (
    SELECT monthly, date_trunc('month', daily) AS starts, category, {total("payment_value")}::DOUBLE AS sales
    FROM {_DATED_CATEGORY_SALES} GROUP BY ALL)
SELECT m.monthly, m.category, m.sales AS total_sales,
       coalesce(p.sales, 0) AS previous_month_sales, coalesce(y.sales, 0) AS previous_year_sales,
       m.sales / nullif(p.sales, 0) AS month_ratio, m.sales / nullif(y.sales, 0) AS year_ratio
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.starts = m.starts - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category = m.category AND y.starts = m.starts - INTERVAL 12 MONTH"""

BAND_TRANSITIONS_SQL = f"""
WITH months AS (
    SELECT category, year(daily) * 12 + month(daily) AS month_no, {BILL_COUNT} AS bills FROM {_DATED_CATEGORY_SALES} GROUP BY ALL),
calendar AS (
    SELECT category, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM months GROUP BY category),
classes AS (
    SELECT category, month_no, {bill_class_sql("coalesce(bills, 0)")} AS class
    FROM calendar LEFT JOIN months USING (category, month_no))
SELECT a.class AS from_class, b.class AS to_class, count(*) AS transition_count,
       count(DISTINCT a.category) AS category_count
FROM classes a JOIN classes b ON b.category = a.category AND b.month_no = a.month_no + 1
GROUP BY ALL"""

ROLLING_CATEGORY_SALES_SQL = f"""
WITH sold AS (
    SELECT category, daily, {total("payment_value")} AS amount, {BILL_COUNT} AS bills FROM {_DATED_CATEGORY_SALES} GROUP BY ALL),
calendar AS (
    SELECT category, unnest(generate_series(min(daily), max(daily), INTERVAL 1 DAY))::DATE AS daily
    FROM sold GROUP BY category)
SELECT c.category, c.daily,
       coalesce(sum(amount) FILTER (s.daily = c.daily), 0)::DOUBLE AS sales,
       coalesce(sum(s.bills) FILTER (s.daily = c.daily), 0)::BIGINT AS bills,
       coalesce(sum(amount) FILTER (s.daily > c.daily - 7), 0)::DOUBLE AS sales_7d,
       coalesce(sum(amount), 0)::DOUBLE AS sales_28d
FROM calendar c LEFT JOIN sold s ON s.category = c.category AND s.daily BETWEEN c.daily - 27 AND c.daily
GROUP BY c.category, c.daily"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT monthly, category,
       (row_number() OVER (PARTITION BY monthly, category ORDER BY amount DESC, product_id))::INT AS product_rank,
       product_id, amount::DOUBLE AS sales, bills
FROM (SELECT monthly, category, product_id, {total("payment_value")} AS amount, {BILL_COUNT} AS bills
      FROM {_DATED_CATEGORY_SALES} GROUP BY ALL)
QUALIFY product_rank <= 5"""

FANOUT_OVERSTATEMENT_SQL = f"""
WITH fact AS (
    SELECT monthly, order_id, count(*) AS combinations, sum(payment_value) AS shown FROM {DELIVERED_SALES} GROUP BY ALL),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL)
SELECT *, fact_sales::DOUBLE / nullif(true_sales, 0)::DOUBLE AS overstatement
FROM (SELECT monthly, count(*) AS order_count, sum(combinations)::BIGINT AS fact_rows,
             {total("shown")} AS fact_sales, {total("paid")} AS true_sales
      FROM fact JOIN payments USING (order_id) GROUP BY ALL)"""

ALLOCATED_SALES_BY_CATEGORY_SQL = f"""
WITH weighed AS (
    SELECT order_id, product_id, greatest(coalesce(price, 0)::DOUBLE + coalesce(freight_value, 0), 0) AS weight
    FROM order_items),
shares AS (
    SELECT *, coalesce(weight / nullif(sum(weight) OVER o, 0), 1 / count(*) OVER o) AS share
    FROM weighed WINDOW o AS (PARTITION BY order_id)),
payments AS (SELECT order_id, {total("payment_value")} AS paid FROM order_payments GROUP BY ALL)
SELECT monthly, category, sum(share * paid) AS allocated_sales, count(*) AS unit_count
FROM {DELIVERED_ORDERS} JOIN shares USING (order_id) JOIN payments USING (order_id)
LEFT JOIN {CATEGORIES} USING (product_id)
GROUP BY ALL"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH revenues AS (
    SELECT product_id, {total("price")} AS revenue
    FROM {DELIVERED_ORDERS} JOIN order_items USING (order_id) GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS whole
    FROM revenues WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked"""

MART_EXCLUSIONS_SQL = f"""
WITH items AS (SELECT order_id, product_id IN (SELECT product_id FROM {CATEGORIES}) AS known FROM order_items),
judged AS (
    SELECT monthly, (SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = o.order_id) AS paid,
           CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN order_id NOT IN (SELECT order_id FROM items) THEN 'no_items'
                WHEN order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payments'
                WHEN order_id NOT IN (SELECT order_id FROM items WHERE known) THEN 'no_category'
                WHEN order_id IN (SELECT order_id FROM items WHERE NOT known) THEN 'partly_included'
                ELSE 'included' END AS outcome
    FROM {DATED_ORDERS} o)
SELECT monthly, outcome, count(*) AS order_count, {total("paid")} AS amount_paid FROM judged GROUP BY ALL"""

MART_VARIANT_DIFF_SQL = f"""
SELECT coalesce(i.monthly, l.monthly) AS monthly,
       coalesce(i.category, l.product_category_name_english) AS category,
       CASE WHEN l.total_bills IS NULL THEN 'only_inner' WHEN i.total_bills IS NULL THEN 'only_left'
            ELSE 'values' END AS difference,
       i.total_sales AS inner_sales, i.total_bills AS inner_bills,
       l.total_sales AS left_sales, l.total_bills AS left_bills
FROM ({SALES_BY_CATEGORY_SQL}) i FULL JOIN ({SALES_BY_CATEGORY_LEFT_SQL}) l
  ON i.monthly = l.monthly AND i.category = l.product_category_name_english
WHERE i.total_sales IS DISTINCT FROM l.total_sales OR i.total_bills IS DISTINCT FROM l.total_bills"""

MART_RECATEGORISATION_SQL = f"""
WITH today AS (
    SELECT product_id, product_category_name_english AS new_category
    FROM {current_table_sql(PRODUCTS)} JOIN category_translation USING (product_category_name))
SELECT monthly, category AS old_category, new_category, {total("payment_value")}::DOUBLE AS moved_sales,
       {BILL_COUNT} AS moved_bills
FROM {DELIVERED_SALES} LEFT JOIN {CATEGORIES} USING (product_id) LEFT JOIN today USING (product_id)
WHERE category IS DISTINCT FROM new_category
GROUP BY ALL"""

UNTRANSLATED_CATEGORIES_SQL = f"""
SELECT p.product_category_name,
       CASE WHEN p.product_category_name IS NULL THEN 'no_category'
            WHEN t.product_category_name IS NULL THEN 'no_translation' ELSE 'null_english' END AS reason,
       count(DISTINCT p.product_id) AS product_count, count(i.order_id) AS unit_count,
       {total("price")} AS item_value
FROM products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN order_items i ON i.product_id = p.product_id
WHERE product_category_name_english IS NULL
GROUP BY ALL"""
