"""Predict the probability of late delivery from the information available at purchase time.

The model is a logistic regression on promised lead time, order size and weight, and sellers' historical late rates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.text import exprs
from tallyhouse.learning.store import ModelStore, StoredModel, feature_vector
from tallyhouse.marts.orders import filter_by_status, with_timestamps
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.shop import Shop
from tallyhouse.workspace import ScratchSpace

# Smoothing pseudo-count: shrinks the late rate of sellers with few orders towards the global rate.
_PRIOR_ORDERS = 20


def get_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return delivered orders with `bought`, `promised` and the `is_late` label, dropping rows with nulls."""
    return (
        with_timestamps(filter_by_status(orders))
        .selectExpr(
            "order_id",
            "bought",
            "promised",
            "date(arrived) > date(promised) AS is_late",
        )
        .dropna()
    )


def aggregate_shipments(shop: Shop) -> DataFrame:
    """Return the item count (`units`) and maximum item weight (`heaviest`) per order and seller."""
    items = lookup_join(shop.items, shop.products, "product_id", "left")
    return items.groupBy("order_id", "seller_id").agg(
        *exprs("count(*) AS units", "max(product_weight_g) AS heaviest")
    )


def fit(
    store: ModelStore, labelled_orders: DataFrame, shipments: DataFrame
) -> StoredModel:
    """Fit on the output of `get_labelled_orders`. With only one class, the model predicts the overall late rate."""
    late_rate = labelled_orders.selectExpr("coalesce(avg(int(is_late)), 0)").first()[0]
    seller_counts = (
        lookup_join(shipments, labelled_orders, "order_id")
        .groupBy("seller_id")
        .agg(*exprs("count(*) AS past_orders", "count_if(is_late) AS past_late"))
    )
    with ScratchSpace(store.spark) as scratch:
        seller_stats, fitted = scratch.store(seller_counts), None
        if 0 < late_rate < 1:
            examples = _build_features(
                labelled_orders, shipments, seller_stats, late_rate, in_record=True
            )
            examples = scratch.store(
                examples.selectExpr("features", "double(is_late) AS label")
            )
            fitted = LogisticRegression(regParam=1e-4, tol=1e-5).fit(examples)
        return store.save({"late_share": late_rate}, fitted, sellers=seller_stats)


def score(model: StoredModel, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add the late-delivery `risk` to `orders`, using only their `order_id`, `bought` and `promised` columns."""
    late_rate = model.facts["late_share"]
    fitted = model.fitted(LogisticRegressionModel)
    if fitted is None:
        return orders.withColumn("risk", lit(float(late_rate)))
    examples = _build_features(
        orders, shipments, model.table("sellers"), late_rate, in_record=False
    )
    return fitted.transform(examples).select(
        *orders.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute the Brier score and, if both classes are present, the area under the ROC curve."""
    labelled = scored.selectExpr("risk", "double(is_late) AS label")
    metrics = labelled.selectExpr(
        "count(*) AS orders",
        "avg(label) AS late_share",
        "avg(pow(risk - label, 2)) AS brier_score",
    ).first()
    has_both_classes = 0 < (metrics.late_share or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"area_under_roc": auc}


def _build_features(
    orders: DataFrame,
    shipments: DataFrame,
    seller_stats: DataFrame,
    late_rate: float,
    in_record: bool,
) -> DataFrame:
    """Add `features`. With `in_record`, leave each order out of its sellers' statistics to avoid target leakage."""
    own_late, own_order = ("int(is_late)", 1) if in_record else (0, 0)
    seller_late_rate = f"""(coalesce(past_late, 0) - {own_late} + {_PRIOR_ORDERS * late_rate}D)
                       / (coalesce(past_orders, 0) - {own_order} + {_PRIOR_ORDERS})"""
    order_stats = (
        lookup_join(
            lookup_join(shipments, orders, "order_id"),
            seller_stats,
            "seller_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            *exprs(
                f"avg(ln({seller_late_rate})) AS lateness",
                "sum(units) AS units",
                "max(heaviest) AS heaviest",
            )
        )
    )
    features = feature_vector(
        "asinh(coalesce(datediff(date(promised), date(bought)), 0))",
        f"coalesce(lateness, ln({late_rate}D))",
        "log1p(coalesce(units, 0))",
        "log1p(greatest(heaviest, 0))",
        "coalesce(heaviest, 0) <= 0",
    )
    return orders.join(order_stats, "order_id", "left").select(
        *orders.columns, features
    )
