"""Query entry points for the sales mart and its reports, over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_double
from tallyhouse.marts import reconciliation, revenue, sales, trends
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import Shop
from tallyhouse.tables import PRODUCT_CHANGES


def dim_products_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose category is in the lookup table, with the English category name."""
    return sales.dim_products(Shop.at(spark, data_dir), "inner")


def dim_products_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, with the English category name where available."""
    return sales.dim_products(Shop.at(spark, data_dir), "left")


def fact_sales_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item-payment pair for orders that have both."""
    return sales.fact_sales(Shop.at(spark, data_dir), "inner")


def fact_sales_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table, including orders without items or payments."""
    return sales.fact_sales(Shop.at(spark, data_dir), "left")


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delivered sales per day and product, including products missing from the catalogue."""
    totals = sales.sum_measures(
        sales.bills(Shop.at(spark, data_dir)), "daily", "product_id"
    )
    return totals.select("daily", "product_id", as_double("sales").alias("sales"))


def daily_product_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, paid orders per day and product."""
    return sales.sum_measures(
        sales.bills(Shop.at(spark, data_dir)), "daily", "product_id"
    ).drop("sales")


def daily_category_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, bill count and value per bill for each product with a translated category."""
    return sales.aggregate_daily_product_sales(Shop.at(spark, data_dir), "inner")


def daily_category_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and bill count per product, including unpaid orders and products without a category."""
    return sales.aggregate_daily_product_sales(Shop.at(spark, data_dir), "left")


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and bill count per category without writing the mart."""
    return sales.build_monthly_mart(Shop.at(spark, data_dir)).drop("values_per_bills")


def value_per_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per bill for each category, as a ratio of sums rather than a mean of daily ratios."""
    return sales.build_monthly_mart(Shop.at(spark, data_dir)).select(
        "monthly", "category", "values_per_bills"
    )


def sales_by_category(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the main mart to the gold layer and read it back."""
    mart = Lake.at(spark, lake_root).dataset("gold", "sales_by_category")
    mart.replace(sales.build_monthly_mart(Shop.at(spark, data_dir)))
    return mart.read()


def sales_by_category_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left-join variant of the mart, which counts unpaid orders as bills."""
    return sales.build_monthly_mart(Shop.at(spark, data_dir), "left")


def sales_by_category_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and publish a view over it that assigns classes A to D by bill count."""
    schema = CatalogSchema.scratch(spark)
    mart = schema.table("sales_by_category")
    mart.replace(sales.build_monthly_mart(Shop.at(spark, data_dir)))
    return schema.publish_view(
        "sales_by_category_banded", sales.build_banded_view_sql(mart.name)
    )


def bills_pivot_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's bill counts into one column per month of the reporting period."""
    return sales.pivot_bills_by_month(
        sales.build_monthly_mart(Shop.at(spark, data_dir))
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with month and category subtotals, a grand total and distinct order counts."""
    return trends.compute_subtotals(Shop.at(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year sales growth per category."""
    return trends.compute_sales_growth(Shop.at(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month category transitions between bill count classes."""
    return trends.count_class_transitions(Shop.at(spark, data_dir))


def rolling_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with rolling one-week and four-week totals."""
    return trends.compute_rolling_sales(Shop.at(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per month and category."""
    return trends.get_top_products(Shop.at(spark, data_dir))


def fanout_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out in the fact table overstates monthly revenue."""
    return revenue.overstatement(Shop.at(spark, data_dir))


def allocated_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by category, counting each payment once."""
    return revenue.allocated_sales(Shop.at(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes at 80% and 95% of cumulative revenue."""
    return revenue.abc_classes(Shop.at(spark, data_dir))


def mart_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders are included in the mart and why the rest are excluded."""
    return reconciliation.summarize_exclusions(Shop.at(spark, data_dir))


def mart_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the inner-join and left-join variants of the mart."""
    return reconciliation.compare_mart_variants(Shop.at(spark, data_dir))


def mart_recategorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that move between the mart's categories due to catalogue changes."""
    shop = Shop.at(spark, data_dir)
    return reconciliation.compute_recategorised_sales(shop, shop.read(PRODUCT_CHANGES))


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category names that are missing a translation, and the impact of each."""
    return reconciliation.find_missing_translations(Shop.at(spark, data_dir))
