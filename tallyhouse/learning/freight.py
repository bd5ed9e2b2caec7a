"""Estimate an item's freight charge by linear regression on product weight and size."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.learning.store import ModelStore, StoredModel, feature_vector
from tallyhouse.operators.joins import lookup_join

# Volumetric weight divisor that carriers apply to bulky parcels, in cubic centimetres per gram.
_VOLUME_PER_GRAM = 6


def with_parcel_weights(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `weight` and volumetric weight (`bulk`) in grams, using 0 for unknown values."""
    volume = "double(product_length_cm) * product_height_cm * product_width_cm"
    parcels = products.selectExpr(
        "product_id",
        "greatest(double(product_weight_g), 0) AS weight",
        f"greatest({volume} / {_VOLUME_PER_GRAM}, 0) AS bulk",
    )
    return lookup_join(items, parcels, "product_id", "left").fillna(
        0, ["weight", "bulk"]
    )


def fit(store: ModelStore, items: DataFrame) -> StoredModel:
    """Fit on items from `with_parcel_weights` that have a freight value. The solver needs a single pass."""
    examples = items.filter("freight_value IS NOT NULL").select(
        _build_features(), expr("double(freight_value) AS label")
    )
    mean_freight, has_variance = examples.selectExpr(
        "coalesce(avg(label), 0)", "min(label) < max(label)"
    ).first()
    fitted = (
        LinearRegression(solver="normal", regParam=1e-6).fit(examples)
        if has_variance
        else None
    )
    return store.save({"mean_freight": mean_freight}, fitted)


def score(model: StoredModel, items: DataFrame) -> DataFrame:
    """Add `predicted_freight`, which is never null or negative, to items from `with_parcel_weights`."""
    fitted = model.fitted(LinearRegressionModel)
    if fitted is None:
        predictions = items.withColumn("prediction", lit(model.facts["mean_freight"]))
    else:
        predictions = fitted.transform(items.select("*", _build_features()))
    return predictions.select(
        *items.columns, expr("greatest(prediction, 0D) AS predicted_freight")
    )


def evaluate(model: StoredModel, scored: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and of a baseline that predicts the training mean."""
    metrics = scored.selectExpr(
        "count(freight_value) AS items",
        "avg(abs(predicted_freight - freight_value)) AS mean_absolute_error",
        f"avg(abs({model.facts['mean_freight']}D - freight_value)) AS baseline_error",
    )
    return metrics.first().asDict()


def _build_features() -> Column:
    return feature_vector(
        "weight", "bulk", "greatest(weight, bulk)", "weight = 0", "bulk = 0"
    )
