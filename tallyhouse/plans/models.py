"""The analytics schema: a lookup table, bronze and silver views, and the inner-join mart with its two reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.errors import LoadError
from tallyhouse.marts import sales
from tallyhouse.marts.orders import PURCHASE_TIME, filter_by_status
from tallyhouse.operators.constraints import require_parseable_timestamps
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.shop import FrameSource, Shop, Source
from tallyhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION

RAW_VIEWS = {
    ORDERS: "raw_orders",
    ITEMS: "raw_order_items",
    PAYMENTS: "raw_order_payments",
    PRODUCTS: "raw_products",
}


@dataclass(frozen=True)
class Model:
    """A view defined by a SQL query, or a materialized table defined by a function that returns a DataFrame."""

    definition: str | Callable[[], DataFrame]
    needs: tuple[str, ...] = ()

    @property
    def materialization(self) -> str:
        return "view" if isinstance(self.definition, str) else "table"


class ModelBuildError(LoadError):
    """One or more models failed to build. They and their `skipped` dependents keep their previous versions."""

    def __init__(
        self, failures: Mapping[str, Exception], skipped: Iterable[str]
    ) -> None:
        self.failures = dict(failures)
        self.skipped = list(skipped)
        super().__init__(
            f"failed: {', '.join(self.failures)}; skipped: {', '.join(self.skipped) or 'none'}"
        )


class AnalyticsSchema:
    """Builds the models in `target` from the base tables in the `source` catalog schema and a lookup table.

    If `strict`, the mart build fails when a delivered fact row has a non-null, unparseable purchase timestamp.
    """

    def __init__(
        self,
        source: CatalogSchema,
        translation_df: DataFrame,
        target: CatalogSchema,
        strict: bool = False,
    ) -> None:
        self.target = target
        self.strict = strict
        qualify = target.qualified
        orders_view, items_view, payments_view, products_view = RAW_VIEWS.values()
        # Topological order: each model must be listed after its dependencies.
        self.models = {
            "category_translation": Model(lambda: translation_df),
            **{view: Model(source.query_of(spec)) for spec, view in RAW_VIEWS.items()},
            "dim_products": Model(
                f"""SELECT product_id, {sales.ENGLISH_NAME} FROM {qualify(products_view)}
                    JOIN {qualify("category_translation")} USING (product_category_name)""",
                needs=(products_view, "category_translation"),
            ),
            "fact_sales": Model(
                sales.build_fact_view_sql(
                    target.spark,
                    qualify(orders_view),
                    qualify(items_view),
                    qualify(payments_view),
                ),
                needs=(orders_view, items_view, payments_view),
            ),
            "sales_by_category": Model(
                self._mart,
                needs=(orders_view, items_view, payments_view, "dim_products"),
            ),
            "sales_by_category_banded": Model(
                sales.build_banded_view_sql(qualify("sales_by_category")),
                needs=("sales_by_category",),
            ),
            "bills_pivot_by_month": Model(
                lambda: sales.pivot_bills_by_month(self._read("sales_by_category")),
                needs=("sales_by_category",),
            ),
        }

    @classmethod
    def over(
        cls, source: Source, lake: Lake, name: str, strict: bool = False
    ) -> AnalyticsSchema:
        """Create the analytics schema `name` in the lake, registering the source tables in `<name>_base`."""
        base, target = (
            CatalogSchema(lake.spark, n, f"{lake.root}/catalog/{n}")
            for n in (f"{name}_base", name)
        )
        base.register(source, RAW_VIEWS)
        return cls(base, source.read(TRANSLATION), target, strict)

    def build(self, selected_model: str | None = None) -> list[str]:
        """Publish all models, or only `selected_model` and its dependencies, and return their names."""
        model_names = (
            self._with_needs(selected_model) if selected_model else list(self.models)
        )
        failures: dict[str, Exception] = {}
        skipped: list[str] = []
        for name in model_names:
            if any(
                dependency in failures or dependency in skipped
                for dependency in self.models[name].needs
            ):
                skipped.append(name)
                continue
            try:
                self._publish(name)
            except Exception as error:
                failures[name] = error
        if failures:
            raise ModelBuildError(failures, skipped) from next(iter(failures.values()))
        return model_names

    def report(self, model_names: Iterable[str]) -> DataFrame:
        """Return the materialization and row count of each model."""
        count_dfs = {
            name: self._read(name).selectExpr(
                f"'{self.models[name].materialization}' AS materialization",
                "count(*) AS row_count",
            )
            for name in model_names
        }
        return union_with_label(count_dfs, "model")

    def _with_needs(self, selected_model: str) -> list[str]:
        if selected_model not in self.models:
            raise ValueError(
                f"unknown model {selected_model!r}; choose from {', '.join(self.models)}"
            )
        required_models = {selected_model}
        for name, model in reversed(self.models.items()):
            if name in required_models:
                required_models.update(model.needs)
        return [name for name in self.models if name in required_models]

    def _publish(self, name: str) -> None:
        definition = self.models[name].definition
        if isinstance(definition, str):
            self.target.publish_view(name, definition)
        else:
            self.target.table(name).replace(definition())

    def _read(self, name: str) -> DataFrame:
        return self.target.table(name).read()

    def _mart(self) -> DataFrame:
        """Compute the mart from the raw views, which gives the same result without the fact view's join fan-out."""
        shop = Shop(
            FrameSource(
                {
                    spec: self._read(RAW_VIEWS[spec])
                    for spec in (ORDERS, ITEMS, PAYMENTS)
                }
            )
        )
        if self.strict:
            orders_with_items_df = semi_join(
                filter_by_status(shop.orders), shop.items, "order_id"
            )
            fact_orders_df = semi_join(orders_with_items_df, shop.payments, "order_id")
            require_parseable_timestamps(
                fact_orders_df, PURCHASE_TIME, allow_empty=False
            )
        return sales.format_mart(
            sales.aggregate_category_totals(
                sales.bills(shop), self._read("dim_products")
            )
        )
