"""Customer payment mix and cohort retention. Each payment is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.text import exprs
from tallyhouse.functions.times import month_number
from tallyhouse.marts.orders import delivered, payment_totals
from tallyhouse.operators.joins import lookup_join


def summarize_payment_types(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments for delivered orders by purchase month and type, with each type's monthly share."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        *exprs(
            "count(*) AS payments",
            "sum(payment_value) AS paid",
            "sum(payment_installments) AS installments",
            "count(payment_installments) AS plans",
        )
    )
    return (
        lookup_join(order_payments, delivered(orders), "order_id")
        .groupBy("monthly", "payment_type")
        .agg(
            *exprs("sum(payments) AS payment_count", "count(*) AS order_count"),
            sum_money("paid").alias("amount"),
            expr("try_divide(sum(installments), sum(plans)) AS mean_installments"),
        )
        .selectExpr(
            "* EXCEPT (mean_installments)",
            "try_divide(double(amount), double(sum(amount) OVER (PARTITION BY monthly))) AS amount_share",
            "mean_installments",
        )
    )


def get_delivered_purchases(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return delivered orders that have a customer and a purchase time, left-joined to their `paid` total."""
    valid_orders = delivered(orders).dropna(subset=["customer_id", "daily"])
    return valid_orders.join(payment_totals(payments), "order_id", "left")


def build_cohorts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate active customers and spend by cohort (month of first purchase) and month offset."""
    # This aggregation leaves one row per customer and month, regardless of order count.
    monthly_activity = (
        get_delivered_purchases(orders, payments)
        .groupBy("customer_id", "monthly")
        .agg(expr("sum(paid) AS paid"))
        .selectExpr("*", "min(monthly) OVER (PARTITION BY customer_id) AS cohort")
    )
    size_expr = (
        "first(active_customers) OVER (PARTITION BY cohort ORDER BY month_offset)"
    )
    return (
        monthly_activity.groupBy(
            "cohort",
            (month_number("monthly") - month_number("cohort")).alias("month_offset"),
        )
        .agg(
            expr("count(*) AS active_customers"), sum_money("paid").alias("amount_paid")
        )
        .selectExpr(
            "* EXCEPT (amount_paid)",
            f"{size_expr} AS cohort_size",
            f"active_customers / {size_expr} AS retention",
            "amount_paid",
        )
    )
