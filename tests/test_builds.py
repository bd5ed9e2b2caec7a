"""Tests for step ordering, failure handling and resuming in the medallion pipeline and analytics schema."""

from datetime import datetime

import pytest

from tallyhouse.errors import MissingColumnsError, InvalidTimestampError
from tallyhouse.marts import sales
from tallyhouse.plans.medallion import LayeredBuild
from tallyhouse.plans.models import RAW_VIEWS, AnalyticsSchema, ModelBuildError
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.shop import ParquetSource
from tallyhouse.tables import ORDERS, PAYMENTS, TRANSLATION
from tests.example_shop import (
    INNER_JOIN_MART,
    LEFT_JOIN_MART,
    TABLES,
    with_purchase_time,
)
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    inject_task_failure,
    create_dataframe,
    create_shop,
    write_parquet,
)


def test_bronze_ingests_selected_tables_even_if_empty(spark, lake):
    pipeline = LayeredBuild(create_shop(spark, {ORDERS: TABLES[ORDERS]}), lake)
    pipeline.bronze([ORDERS, PAYMENTS])
    assert to_multiset(pipeline.bronze_report()) == to_multiset(
        [
            ("shop_orders", "bronze/ecom/shop_orders", 7, 8),
            ("order_payments", "bronze/ecom/order_payments", 0, 5),
        ]
    )
    assert lake.dataset("bronze", PAYMENTS.name).read().schema == PAYMENTS.schema


def test_bronze_raises_on_missing_source_column(spark, lake, tmp_path):
    write_parquet(tmp_path / "shop_orders.parquet", PAYMENTS, [])
    with pytest.raises(MissingColumnsError, match="customer_id"):
        LayeredBuild(ParquetSource(spark, str(tmp_path)), lake).bronze([ORDERS])


@pytest.mark.parametrize("home", ["lake", "database"])
def test_full_extract_upsert_retains_rows_deleted_from_source(
    request, spark, lake, home
):
    table = request.getfixturevalue(home).warehouse(ORDERS)
    for orders in (
        [("o1", "c1", "created", "2017-01-05"), ("o2", "c2")],
        [("o2", None, "shipped", "soon")],
    ):
        LayeredBuild(create_shop(spark, {ORDERS: orders}), lake).upsert(ORDERS, table)
    stored_df = table.read().select(ORDERS.columns[:4])
    assert to_multiset(stored_df) == to_multiset(
        [("o1", "c1", "created", datetime(2017, 1, 5)), ("o2", None, "shipped", None)]
    )


def test_resumed_pipeline_skips_completed_steps(spark, lake, monkeypatch):
    original_fact_sales = sales.fact_sales
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(
            sales,
            "fact_sales",
            lambda *args: inject_task_failure(original_fact_sales(*args)),
        )
        LayeredBuild(create_shop(spark, TABLES), lake, run_id="nightly").run()
    assert not lake.dataset("silver", "fact_sales").exists()

    # Resume with an empty source so that any re-ingestion would show up in every downstream step.
    resumed_pipeline = LayeredBuild(create_shop(spark, {}), lake, run_id="nightly")
    assert to_multiset(resumed_pipeline.run().read()) == to_multiset(LEFT_JOIN_MART)
    steps = {
        (entry["layer"], entry["table_name"]): entry
        for entry in resumed_pipeline.log.entries()
    }
    assert len(steps) == 9
    assert {
        layer: step["row_count"]
        for (layer, _), step in steps.items()
        if step["written_by"] == 2
    } == {
        "silver": 13,
        "gold": 3,
        "warehouse": 3,
    }
    assert lake.dataset("silver", "dim_products").last_commit().number == 1


def test_strict_pipeline_fails_before_gold_and_preserves_published_data(spark, lake):
    published_table = LayeredBuild(
        create_shop(spark, with_purchase_time("o4", "")), lake, strict=True
    ).run()
    failing_pipeline = LayeredBuild(
        create_shop(spark, with_purchase_time("o4", "soon")), lake, strict=True
    )
    with pytest.raises(InvalidTimestampError, match="soon"):
        failing_pipeline.run()
    assert {entry["layer"] for entry in failing_pipeline.log.entries()} == {
        "bronze",
        "silver",
    }
    assert to_multiset(published_table.read()) == to_multiset(LEFT_JOIN_MART)


@pytest.fixture
def base(spark):
    schema = CatalogSchema.scratch(spark, "shop")
    for spec in RAW_VIEWS:
        schema.table(spec.name).replace(create_dataframe(spark, spec, TABLES[spec]))
    return schema


@pytest.fixture
def analytics(spark, base):
    translation_df = create_dataframe(spark, TRANSLATION, TABLES[TRANSLATION])
    return AnalyticsSchema(
        base, translation_df, CatalogSchema.scratch(spark), strict=True
    )


def test_builds_only_selected_model_and_its_dependencies(spark, analytics):
    analytics.build("dim_products")
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(analytics.target.name)
    }
    assert table_types == {
        "category_translation": "EXTERNAL",
        "raw_products": "VIEW",
        "dim_products": "VIEW",
    }
    with pytest.raises(ValueError, match="unknown model"):
        analytics.build("dim_sellers")


def test_failed_model_keeps_previous_version_until_rebuild_succeeds(
    spark, base, analytics
):
    def build_with_purchase_time(order_id, purchase_time):
        base.table(ORDERS.name).replace(
            create_dataframe(
                spark, ORDERS, with_purchase_time(order_id, purchase_time)[ORDERS]
            )
        )
        analytics.build()

    def read_banded_sales():
        return to_multiset(analytics.target.table("sales_by_category_banded").read())

    # Unpaid orders are excluded from the fact table, so this invalid timestamp does not fail the build.
    build_with_purchase_time("o3", "soon")
    with pytest.raises(ModelBuildError) as exc_info:
        build_with_purchase_time("o7", "")
    assert list(exc_info.value.failures) == ["sales_by_category"]
    assert exc_info.value.skipped == [
        "sales_by_category_banded",
        "bills_pivot_by_month",
    ]
    assert read_banded_sales() == to_multiset((*row, "D") for row in INNER_JOIN_MART)
    build_with_purchase_time("o7", "2016-10-01")
    assert ("2016-10", "books", 12.5, 1, 12.5, "D") in read_banded_sales()
