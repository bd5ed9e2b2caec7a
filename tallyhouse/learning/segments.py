"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from tallyhouse.analytics.customers import get_delivered_purchases
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.text import exprs
from tallyhouse.learning.store import ModelStore, StoredModel, feature_vector
from tallyhouse.workspace import materialize

_FEATURES = {
    name: f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "order_count", "amount_paid")
}


def compute_rfm_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute per-customer RFM features from delivered purchases, with recency in days before the shop's latest."""
    customers = materialize(
        get_delivered_purchases(orders, payments)
        .groupBy("customer_id")
        .agg(
            *exprs("max(daily) AS last_day", "count(*) AS order_count"),
            sum_money("paid").alias("amount_paid"),
        )
    )
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day").alias(
        "recency_days"
    )
    return customers.select("customer_id", recency, "order_count", "amount_paid")


def fit(
    store: ModelStore, rfm: DataFrame, num_segments: int = 5, seed: int = 1
) -> StoredModel:
    """Fit feature means, standard deviations and cluster centroids on the output of `compute_rfm_features`."""
    moments = [
        f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0)) AS {n}"
        for n, x in _FEATURES.items()
    ]
    feature_stats = rfm.selectExpr(*moments).first().asDict()
    if feature_stats["order_count"][0] is None:
        return store.save(feature_stats)
    kmeans = KMeans(k=num_segments, seed=seed, tol=0.01)
    return store.save(
        feature_stats, kmeans.fit(rfm.select(_scale_features(feature_stats)))
    )


def score(model: StoredModel, rfm: DataFrame) -> DataFrame:
    """Assign each customer to the `segment` with the nearest centroid."""
    fitted = model.fitted(KMeansModel)
    if fitted is None:
        return rfm.withColumn("segment", lit(0))
    return (
        fitted.setPredictionCol("segment")
        .transform(rfm.select("*", _scale_features(model.facts)))
        .drop("features")
    )


def _scale_features(feature_stats: Mapping[str, Sequence[float]]) -> Column:
    def standardise(name: str) -> str:
        mean, stddev = feature_stats[name]
        return f"({_FEATURES[name]} - {mean}D) / {stddev}D" if stddev else "0"

    return feature_vector(*map(standardise, _FEATURES))
