"""Predict a product's category from its seven numeric features.

The model is a diagonal linear discriminant on log-transformed features, with per-category means and one pooled
variance per feature. It is fitted in a single aggregation, supports single-product categories, and omits
missing features from the likelihood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.text import exprs
from tallyhouse.learning.store import ModelStore, StoredModel
from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import PRODUCTS
from tallyhouse.workspace import materialize

FEATURE_COLUMNS = PRODUCTS.columns[2:]


def with_split_roles(shop: Shop) -> DataFrame:
    """Add each product's `role`: `unlabelled` if its category is not in the lookup, else `holdout` or `training`."""
    role_expr = """CASE WHEN listed IS NULL THEN 'unlabelled'
                   WHEN right(product_id, 1) IN ('0', '1', '2') THEN 'holdout' ELSE 'training' END"""
    known_categories = shop.translation.selectExpr(
        "product_category_name", "true AS listed"
    )
    return shop.products.join(
        known_categories, "product_category_name", "left"
    ).selectExpr(*PRODUCTS.columns, f"{role_expr} AS role")


def fit(store: ModelStore, products: DataFrame) -> StoredModel:
    """Fit the classifier on correctly labelled products."""
    moments = [
        f"struct(count({x}) AS n, avg({x}) AS mean, var_pop({x}) AS variance) AS {name}"
        for name, x in _log_feature_exprs().items()
    ]
    category_stats = materialize(
        products.groupBy(expr("product_category_name AS name")).agg(
            *exprs("count(*) AS products", *moments)
        )
    )
    pooled_moments = [
        f"""array(coalesce(try_divide(sum({m}.n * {m}.mean), sum({m}.n)), 0),
                  greatest(try_divide(sum({m}.n * {m}.variance), sum(greatest({m}.n - 1, 0))), 1e-4)) AS {m}"""
        for m in FEATURE_COLUMNS
    ]
    pooled_stats = (
        category_stats.selectExpr("count(*) AS categories", *pooled_moments)
        .first()
        .asDict()
    )
    centroid_exprs = [
        f"coalesce({name}.mean, {pooled_stats[name][0]}D) AS {name}"
        for name in FEATURE_COLUMNS
    ]
    return store.save(
        pooled_stats,
        centres=category_stats.selectExpr(
            "name", "ln(products) AS prior", *centroid_exprs
        ),
    )


def score(model: StoredModel, products: DataFrame) -> DataFrame:
    """Add the most probable category as `predicted_category`, and its probability as `confidence`.

    Distinct feature vectors are cross-joined with the categories in blocks, and each tile's scores are aggregated
    locally, so no task holds the whole model.
    """
    features_sql = ", ".join(
        f"{value} AS {name}" for name, value in _log_feature_exprs().items()
    )
    distance = " + ".join(
        f"coalesce(pow(x.{m} - c.{m}, 2) / {2 * model.facts[m][1]}D, 0)"
        for m in FEATURE_COLUMNS
    )
    centroids = materialize(
        model.table("centres").selectExpr(
            "struct(*) AS c", "xxhash64(name) AS code", "0 AS model"
        )
    )

    def aggregate_scores(vectors: DataFrame, *aggregates: str) -> DataFrame:
        keyed_vectors = materialize(vectors.withColumn("model", lit(0)))
        pairs = fan_out_join(
            centroids.select("model").distinct(), keyed_vectors, centroids, "model"
        )
        return (
            pairs.selectExpr("*", f"c.prior - ({distance}) AS fit")
            .groupBy(vectors.columns)
            .agg(*exprs(*aggregates))
        )

    product_features = products.selectExpr("*", f"struct({features_sql}) AS x")
    max_scores = aggregate_scores(
        product_features.select("x").distinct(), "max(fit) AS best"
    )
    # A second pass computes the softmax relative to the maximum score to avoid underflow. Categories use a
    # numeric code here because aggregating a string would force a sort-based aggregation of all scores.
    predictions = aggregate_scores(
        max_scores,
        "max(if(fit = best, code, NULL)) AS code",
        "1 / sum(exp(fit - best)) AS confidence",
    )
    named_predictions = lookup_join(
        predictions,
        centroids.selectExpr("code", "c.name AS predicted_category"),
        "code",
    )
    return lookup_join(product_features, named_predictions, "x", "left").select(
        *products.columns, "predicted_category", "confidence"
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the product count and classification accuracy."""
    accuracy = "avg(int(predicted_category <=> product_category_name)) AS accuracy"
    return scored.selectExpr("count(*) AS products", accuracy).first().asDict()


def _log_feature_exprs() -> dict[str, str]:
    return {name: f"log1p(if({name} >= 0, {name}, NULL))" for name in FEATURE_COLUMNS}
