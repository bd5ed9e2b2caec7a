"""Shop table definitions shared by all jobs: columns, types, primary keys, string lengths and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class Field:
    """A column definition.

    `holds_time` marks a string column that the warehouse stores as a timestamp. `stamped` marks an audit column
    that defaults to the load time when omitted. `parent` names the table that a foreign key column references.
    """

    name: str
    type: DataType
    width: int | None = None
    holds_time: bool = False
    stamped: bool = False
    parent: str | None = None


def text(name: str, max_length: int | None = None, parent: str | None = None) -> Field:
    return Field(name, StringType(), max_length, parent=parent)


def timestamp_text(name: str) -> Field:
    return Field(name, StringType(), 32, holds_time=True)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def bigint(name: str) -> Field:
    return Field(name, LongType())


def money(name: str) -> Field:
    return Field(name, MONEY)


def timestamp(name: str, stamped: bool = False) -> Field:
    return Field(name, TimestampNTZType(), stamped=stamped)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key. An empty `key` means that loads never match existing rows."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_columns := set(self.key) - set(self.columns):
            raise ValueError(
                f"the key of {self.name} names unknown columns: {sorted(unknown_columns)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def time_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.holds_time]

    @property
    def audit_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.stamped]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def parents(self) -> dict[str, str]:
        return {field.name: field.parent for field in self.fields if field.parent}

    def typed(self) -> TableSpec:
        """Return the warehouse spec, with timestamp columns in place of timestamp strings."""
        return replace(
            self,
            fields=tuple(timestamp(f.name) if f.holds_time else f for f in self.fields),
        )

    def unlinked(self) -> TableSpec:
        """Return the spec without foreign keys, for a warehouse whose tables are loaded independently."""
        return replace(
            self, fields=tuple(replace(field, parent=None) for field in self.fields)
        )

    def exported(self) -> TableSpec:
        """Return the CSV export spec, which excludes the audit columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if not field.stamped)
        )

    def feed(self, name: str) -> TableSpec:
        """Return the change feed spec. Its records are full row versions that may be duplicated or have null keys."""
        change_fields = (
            bigint("change_id"),
            integer("batch_no"),
            timestamp("changed_at"),
        )
        return TableSpec(name, change_fields + self.fields, self.key)


TRANSLATION = TableSpec(
    "category_translation",
    (text("product_category_name", 64), text("product_category_name_english", 64)),
    key=("product_category_name",),
)

# "lenght" is how the source database spells it.
PRODUCTS = TableSpec(
    "products",
    (
        text("product_id", 32),
        text("product_category_name", 64),
        integer("product_name_lenght"),
        integer("product_description_lenght"),
        integer("product_photos_qty"),
        integer("product_weight_g"),
        integer("product_length_cm"),
        integer("product_height_cm"),
        integer("product_width_cm"),
    ),
    key=("product_id",),
)

ORDERS = TableSpec(
    "shop_orders",
    (
        text("order_id", 32),
        text("customer_id", 32),
        text("order_status", 16),
        timestamp_text("order_purchase_timestamp"),
        timestamp_text("order_approved_at"),
        timestamp_text("order_delivered_carrier_date"),
        timestamp_text("order_delivered_customer_date"),
        timestamp_text("order_estimated_delivery_date"),
    ),
    key=("order_id",),
)

ITEMS = TableSpec(
    "order_items",
    (
        text("order_id", 32, parent=ORDERS.name),
        integer("order_item_id"),
        text("product_id", 32, parent=PRODUCTS.name),
        text("seller_id", 32),
        timestamp_text("shipping_limit_date"),
        money("price"),
        money("freight_value"),
        timestamp("created_at", stamped=True),
        timestamp("updated_at", stamped=True),
    ),
    key=("order_id", "order_item_id", "product_id", "seller_id"),
)

PAYMENTS = TableSpec(
    "order_payments",
    (
        text("order_id", 32),
        integer("payment_sequential"),
        text("payment_type", 16),
        integer("payment_installments"),
        money("payment_value"),
    ),
    key=("order_id", "payment_sequential"),
)

BASE_TABLES = (ORDERS, ITEMS, PAYMENTS, PRODUCTS, TRANSLATION)

ORDER_CHANGES = ORDERS.feed("order_changes")
ITEM_CHANGES = ITEMS.feed("item_changes")
PAYMENT_CHANGES = PAYMENTS.feed("payment_changes")
PRODUCT_CHANGES = PRODUCTS.feed("product_changes")

FEEDS = {
    ORDERS: ORDER_CHANGES,
    ITEMS: ITEM_CHANGES,
    PAYMENTS: PAYMENT_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
}

PROFILE_DOCUMENTS = TableSpec(
    "profile_documents", (bigint("document_id"), text("body")), ("document_id",)
)

LOAD_RUNS = TableSpec(
    "load_runs",
    (
        bigint("run_id"),
        text("day_key"),
        text("run_status"),
        timestamp("started_at"),
        timestamp("ended_at"),
    ),
    key=("run_id",),
)
