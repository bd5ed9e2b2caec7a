"""Forecast monthly bills per category using a robust level and a damped trend.

The level is the median of the last few months, so it is robust to one-off spikes. The trend blends the category's
least-squares slope with its share of the shop-wide slope, with more shrinkage for small categories. Each slope is
a single weighted sum to which months without bills contribute zero, so missing months need no gap filling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import exprs, string_literal
from tallyhouse.marts.sales import months_between, clean_totals, aggregate_shop_totals
from tallyhouse.sources.shop import Shop
from tallyhouse.workspace import materialize

TRAINING_MONTHS = tuple(months_between("2016-10", "2018-05"))
FORECAST_MONTHS = tuple(months_between("2018-06", "2018-08"))

# These two values performed best in rolling backtests on the training months.
_LEVEL_MONTHS = 5
_DAMPING = 0.8
# Number of training bills at which the category slope and the shop-wide slope have equal weight.
_SHRINKAGE_BILLS = 500


def forecast_bills(
    shop: Shop,
    training_months: Sequence[str] = TRAINING_MONTHS,
    forecast_months: Sequence[str] = FORECAST_MONTHS,
) -> DataFrame:
    """Return forecast and actual bills in `forecast_months` for each category with a bill in `training_months`."""
    months = [*training_months, *forecast_months]
    n_train = len(training_months)
    if (
        n_train < _LEVEL_MONTHS
        or not forecast_months
        or months != months_between(months[0], months[-1])
    ):
        raise ValueError(
            f"give at least {_LEVEL_MONTHS} training months and one ahead, all consecutive"
        )
    mean_step = (n_train + 1) / 2
    sum_of_squares = n_train * (n_train**2 - 1) / 12
    recent_bills = ", ".join(
        _bills_at_step(n_train - lag) for lag in range(_LEVEL_MONTHS)
    )
    forecast_structs = ", ".join(
        f"struct({string_literal(month)} AS monthly, {_damped_horizon(n)}D AS reach, {_bills_at_step(n_train + n)} AS actual_bills)"
        for n, month in enumerate(forecast_months, 1)
    )
    trends = materialize(
        clean_totals(aggregate_shop_totals(shop))
        .selectExpr(
            "*",
            f"array_position(array({', '.join(map(string_literal, months))}), monthly) AS step",
        )
        .filter("step > 0")
        .groupBy("category")
        .agg(
            *exprs(
                f"sum(bills) FILTER (WHERE step <= {n_train}) AS trained",
                f"sum(bills * (step - {mean_step}D)) FILTER (WHERE step <= {n_train}) / {sum_of_squares}D AS slope",
                f"sort_array(array({recent_bills}))[{_LEVEL_MONTHS // 2}] AS level",
                f"array({forecast_structs}) AS coming",
            )
        )
        .filter("trained > 0")
    )
    category_weight = f"trained / (trained + {_SHRINKAGE_BILLS})"
    slope = f"{category_weight} * slope + (1 - {category_weight}) * trained * shop_slope_per_bill"
    return (
        trends.withColumn(
            "shop_slope_per_bill",
            trends.agg(expr("sum(slope) / sum(trained)")).scalar(),
        )
        .selectExpr("category", "level", f"{slope} AS slope", "inline(coming)")
        .selectExpr(
            "category",
            "monthly",
            "actual_bills",
            "greatest(level + slope * reach, 0D) AS forecast_bills",
        )
    )


def _bills_at_step(step: int) -> str:
    return f"sum(if(step = {step}, bills, 0))"


def _damped_horizon(lead: int) -> float:
    """Return the damped number of months from the midpoint of the level window to `lead` months past its end."""
    return sum(_DAMPING**month for month in range(1, _LEVEL_MONTHS // 2 + lead + 1))
