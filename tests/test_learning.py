"""Tests that the models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import categories, queries
from tallyhouse.learning.forecast import TRAINING_MONTHS, forecast_bills
from tallyhouse.marts.queries_sql import MONTHLY_CATEGORY_TOTALS_SQL
from tallyhouse.sources.shop import FrameSource, Shop
from tallyhouse.sql_parts import DATED_ORDERS, total
from tallyhouse.tables import BASE_TABLES, ORDERS
from tests.support import assert_matches_sql, run_sql, running_ahead

PURCHASES_SQL = f"""
SELECT DISTINCT customer_id, product_id, daily < '2018-05-01' AS earlier
FROM {DATED_ORDERS} JOIN order_items USING (order_id) WHERE customer_id IS NOT NULL AND daily IS NOT NULL"""

# Query name -> (reference SQL for the non-predicted columns, predicate the predicted columns must satisfy).
EXPECTED_OUTPUTS = {
    "category_bills_forecast": (
        f"""WITH mart AS ({MONTHLY_CATEGORY_TOTALS_SQL})
            SELECT category, monthly, coalesce(total_bills, 0) AS actual_bills
            FROM (SELECT DISTINCT category, unnest(['2018-06', '2018-07', '2018-08']) AS monthly
                  FROM (FROM mart WHERE category IS NOT NULL AND monthly BETWEEN '2016-10' AND '2018-05'))
            LEFT JOIN mart USING (category, monthly)""",
        "forecast_bills BETWEEN 0 AND 1e300",
    ),
}


@pytest.fixture(scope="module")
def usual(spark, folders):
    return Shop.at(spark, folders["usual"])


def override_tables(shop, overrides):
    return Shop(
        FrameSource({spec: shop.read(spec) for spec in BASE_TABLES} | overrides)
    )


def collect_predictions(df):
    """Return a dict mapping the first column to the last, for comparing two runs."""
    return {row[0]: row[-1] for row in df.collect()}


@pytest.fixture(scope="module")
def soundness(request, spark, folders):
    def validate_predictions(name, tables):
        (reference_sql, predicate), data_dir = EXPECTED_OUTPUTS[name], folders[tables]
        result_df = getattr(queries, name)(spark, data_dir)
        assert_matches_sql(
            result_df.select(run_sql(data_dir, reference_sql).column_names),
            data_dir,
            reference_sql,
        )
        assert result_df.where(f"({predicate}) IS NOT TRUE").isEmpty()

    with running_ahead(request, validate_predictions) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_every_expected_row_has_valid_prediction(soundness, name, tables):
    soundness(name=name, tables=tables)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, folders):
    shop = Shop.at(spark, folders["large"])
    forecast = (
        forecast_bills(shop).toPandas().set_index(["category", "monthly"]).sort_index()
    )
    mart = run_sql(folders["large"], MONTHLY_CATEGORY_TOTALS_SQL).to_pandas()
    category_means = mart[mart.monthly.isin(TRAINING_MONTHS)].groupby(
        "category"
    ).total_bills.sum() / len(TRAINING_MONTHS)
    forecast_error = (forecast.actual_bills - forecast.forecast_bills).abs().sum()
    assert (
        forecast_error
        < forecast.actual_bills.sub(category_means, level="category").abs().sum()
    )

    train_only_forecast = forecast_bills(
        override_tables(
            shop, {ORDERS: shop.orders.where("order_purchase_timestamp < '2018-06'")}
        )
    )
    train_only_forecast = (
        train_only_forecast.toPandas().set_index(["category", "monthly"]).sort_index()
    )
    pd.testing.assert_series_equal(
        train_only_forecast.forecast_bills, forecast.forecast_bills
    )
