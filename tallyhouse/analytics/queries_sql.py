"""Brute-force DuckDB reference SQL for the exact analytics queries."""

from tallyhouse.analytics.queries import PAYMENT_TYPES
from tallyhouse.sql_parts import (
    CATEGORIES,
    DATED_ORDERS,
    DELIVERED_ORDERS,
    day_of,
    parse_timestamp_sql,
    total,
)

PAYMENT_MIX_SQL = f"""
SELECT monthly, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       {total("payment_value")} AS amount,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY monthly), 0)::DOUBLE AS amount_share,
       avg(payment_installments) AS mean_installments
FROM {DELIVERED_ORDERS} JOIN order_payments USING (order_id)
GROUP BY monthly, payment_type"""

_TYPE_COLUMNS = ", ".join(
    f"coalesce(sum(payment_value) FILTER (payment_type = '{name}'), 0) AS {name}"
    for name in PAYMENT_TYPES
)

PIVOT_SUM_SQL = f"""
SELECT monthly, {_TYPE_COLUMNS} FROM {DELIVERED_ORDERS} JOIN order_payments USING (order_id) GROUP BY monthly"""

CUSTOMER_COHORTS_SQL = f"""
WITH purchases AS (
    SELECT *, min(daily) OVER (PARTITION BY customer_id) AS first_day
    FROM {DELIVERED_ORDERS} WHERE customer_id IS NOT NULL AND daily IS NOT NULL),
cells AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, date_diff('month', first_day, daily)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers, {total("payment_value")} AS amount_paid
    FROM purchases LEFT JOIN order_payments USING (order_id) GROUP BY ALL)
SELECT c.cohort, c.month_offset, c.active_customers, s.active_customers AS cohort_size,
       c.active_customers / s.active_customers AS retention, c.amount_paid
FROM cells c JOIN cells s ON s.cohort = c.cohort AND s.month_offset = 0"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH deliveries AS (
    SELECT monthly,
           date_diff('second', {parse_timestamp_sql("order_purchase_timestamp")}, {parse_timestamp_sql("order_delivered_customer_date")})
               / 86400 AS lead_days,
           {day_of("order_delivered_customer_date")} > {day_of("order_estimated_delivery_date")} AS late
    FROM {DELIVERED_ORDERS})
SELECT monthly, count(*) AS order_count, avg(lead_days) AS mean_days, quantile_cont(lead_days, 0.5) AS median_days,
       quantile_cont(lead_days, 0.9) AS p90_days, count(*) FILTER (late) AS late_count,
       late_count / nullif(count(late), 0) AS late_share
FROM deliveries WHERE lead_days >= 0 GROUP BY monthly"""

SELLER_SCORECARD_SQL = f"""
SELECT seller_id, count(*) AS unit_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       {total("if(order_status = 'delivered', price, 0)")} AS delivered_revenue, count(late) AS timed_units,
       count(*) FILTER (late) / nullif(count(late), 0) AS late_share
FROM (SELECT *, {parse_timestamp_sql("order_delivered_carrier_date")} > {parse_timestamp_sql("shipping_limit_date")} AS late
      FROM order_items JOIN shop_orders USING (order_id))
GROUP BY seller_id"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH live AS MATERIALIZED (
    SELECT daily AS bought, {day_of("order_delivered_customer_date")} AS arrived,
           {day_of("order_estimated_delivery_date")} AS promised
    FROM {DATED_ORDERS}
    WHERE daily IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')),
calendar AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS daily FROM live)
SELECT daily, count(*) FILTER (bought = daily) AS new_orders,
       count(*) FILTER (arrived IS NULL OR arrived > daily) AS open_orders,
       count(*) FILTER ((arrived IS NULL OR arrived > daily) AND promised < daily) AS overdue_orders
FROM calendar JOIN live ON bought <= daily GROUP BY daily"""

CO_PURCHASE_PAIRS_SQL = """
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_items) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2"""

PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM ({CO_PURCHASE_PAIRS_SQL})),
reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM order_items
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)"""

FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS basket_count
    FROM order_items JOIN {CATEGORIES} USING (product_id) WHERE category IS NOT NULL),
held (order_id, members, basket_count) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], basket_count FROM baskets
    UNION ALL
    SELECT h.order_id, list_append(members, category), h.basket_count
    FROM held h JOIN baskets b ON b.order_id = h.order_id AND coalesce(category > members[-1], true)
    QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(5, h.basket_count / 1000))
SELECT array_to_string(members, '|') AS categories, len(members)::INT AS set_size, count(*) AS order_count,
       count(*) / basket_count AS support
FROM held WHERE len(members) > 0 GROUP BY members, basket_count"""
