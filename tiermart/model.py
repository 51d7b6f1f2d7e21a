"""Marketplace table definitions: columns, types, keys and upstream sources.

Casts, constraints, checks and stored schemas are all derived from these declarations.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# DataFrames by table name, such as the silver tables of one snapshot.
Tables = Mapping[str, DataFrame]

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# A lenient variant of silver that quarantines invalid rows instead of failing the table.
SCREENED = "screened"

# Spark SQL type for each field kind.
SPARK_TYPES = {
    "text": "string",
    "state": "string",
    "int": "int",
    "smallint": "smallint",
    "money": "decimal(12,2)",
    "double": "double",
    "time": "timestamp",
    "date": "date",
    "boolean": "boolean",
}

STATE_LENGTH = 2


@dataclass(frozen=True)
class Field:
    """A column definition. `renamed_from` is its name in the source CSV files, if different."""

    name: str
    kind: str = "text"
    required: bool = False
    renamed_from: str | None = None

    @property
    def source(self) -> str:
        return self.renamed_from or self.name

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition: its columns, key and source tables in the upstream layer."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    sources: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def source_columns(self) -> list[str]:
        return [field.source for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The non-key columns that must not be null."""
        return [field.name for field in self.fields if field.required]

    @property
    def state_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kind == "state"]

    @property
    def cast_fields(self) -> list[Field]:
        """The non-string fields, whose source values can fail to cast."""
        return [field for field in self.fields if field.spark_type != "string"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.source_columns)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# The nine source files in a batch, with their columns in file order.
SOURCE_TABLES = _index_by_name(
    Table(
        "orders",
        key=("order_id",),
        fields=(
            Field("order_id"),
            Field("customer_id", required=True),
            Field("order_status", required=True),
            Field(
                "order_purchase_ts",
                "time",
                required=True,
                renamed_from="order_purchase_timestamp",
            ),
            Field("order_approved_at", "time"),
            Field(
                "delivered_carrier_at",
                "time",
                renamed_from="order_delivered_carrier_date",
            ),
            Field(
                "delivered_customer_at",
                "time",
                renamed_from="order_delivered_customer_date",
            ),
            Field(
                "estimated_delivery_at",
                "time",
                renamed_from="order_estimated_delivery_date",
            ),
        ),
    ),
    Table(
        "order_items",
        key=("order_id", "order_item_id"),
        fields=(
            Field("order_id"),
            Field("order_item_id", "int"),
            Field("product_id", required=True),
            Field("seller_id", required=True),
            Field("shipping_limit_date", "time"),
            Field("price", "money", required=True),
            Field("freight_value", "money", required=True),
        ),
    ),
    Table(
        "customers",
        key=("customer_id",),
        fields=(
            Field("customer_id"),
            Field("customer_unique_id", required=True),
            Field("customer_zip_code_prefix", required=True),
            Field("customer_city", required=True),
            Field("customer_state", "state", required=True),
        ),
    ),
    Table(
        "products",
        key=("product_id",),
        fields=(
            Field("product_id"),
            Field("product_category_name"),
            Field("product_name_length", "int", renamed_from="product_name_lenght"),
            Field(
                "product_description_length",
                "int",
                renamed_from="product_description_lenght",
            ),
            Field("product_photos_qty", "int"),
            Field("product_weight_g", "int"),
            Field("product_length_cm", "int"),
            Field("product_height_cm", "int"),
            Field("product_width_cm", "int"),
        ),
    ),
    Table(
        "sellers",
        key=("seller_id",),
        fields=(
            Field("seller_id"),
            Field("seller_zip_code_prefix", required=True),
            Field("seller_city", required=True),
            Field("seller_state", "state", required=True),
        ),
    ),
    Table(
        "order_reviews",
        key=("review_id", "order_id"),
        fields=(
            Field("review_id"),
            Field("order_id"),
            Field("review_score", "smallint", required=True),
            Field("review_comment_title"),
            Field("review_comment_message"),
            Field("review_creation_date", "time", required=True),
            Field(
                "review_answer_ts",
                "time",
                required=True,
                renamed_from="review_answer_timestamp",
            ),
        ),
    ),
    Table(
        "order_payments",
        key=("order_id", "payment_sequential"),
        fields=(
            Field("order_id"),
            Field("payment_sequential", "int"),
            Field("payment_type", required=True),
            Field("payment_installments", "int", required=True),
            Field("payment_value", "money", required=True),
        ),
    ),
    Table(
        "geolocation",
        key=("geolocation_zip_code_prefix",),
        fields=(
            Field("geolocation_zip_code_prefix"),
            Field("geolocation_lat", "double", required=True),
            Field("geolocation_lng", "double", required=True),
            Field("geolocation_city", required=True),
            Field("geolocation_state", "state", required=True),
        ),
    ),
    Table(
        "category_translation",
        key=("product_category_name",),
        fields=(Field("product_category_name"), Field("product_category_name_english")),
    ),
)


def _silver_table(source: Table) -> Table:
    """Derive a silver table definition from its source, adding the English category to products."""
    if source.name != "products":
        return replace(source, sources=(source.name,))
    product_id, category, *numeric_fields = source.fields
    return replace(
        source,
        fields=(
            product_id,
            category,
            Field("product_category_name_en"),
            *numeric_fields,
        ),
        sources=("products", "category_translation"),
    )


SILVER_TABLES = {
    name: _silver_table(table)
    for name, table in SOURCE_TABLES.items()
    if name != "category_translation"
}

GOLD_TABLES = _index_by_name(
    Table(
        "dim_dates",
        key=("date_key",),
        sources=("orders",),
        fields=(
            Field("date_key", "date"),
            Field("year", "smallint", required=True),
            Field("quarter", "smallint", required=True),
            Field("month", "smallint", required=True),
            Field("month_name", required=True),
            Field("week_of_year", "smallint", required=True),
            Field("day_of_week", "smallint", required=True),
            Field("day_name", required=True),
            Field("is_weekend", "boolean", required=True),
            Field("year_month", required=True),
        ),
    ),
    Table(
        "dim_customers",
        key=("customer_unique_id",),
        sources=("customers", "orders"),
        fields=(
            Field("customer_unique_id"),
            Field("customer_city", required=True),
            Field("customer_state", "state", required=True),
            Field("first_order_date", "date"),
            Field("last_order_date", "date"),
            Field("total_orders", "int", required=True),
        ),
    ),
    Table(
        "dim_products",
        key=("product_id",),
        sources=("products",),
        fields=(*SILVER_TABLES["products"].fields, Field("product_volume_cm3", "int")),
    ),
    Table(
        "dim_sellers",
        key=("seller_id",),
        sources=("sellers",),
        fields=(
            Field("seller_id"),
            Field("seller_city", required=True),
            Field("seller_state", "state", required=True),
        ),
    ),
    Table(
        "fact_order_items",
        key=("order_id", "order_item_id"),
        sources=(
            "orders",
            "order_items",
            "customers",
            "order_reviews",
            "order_payments",
        ),
        fields=(
            Field("order_id"),
            Field("order_item_id", "int"),
            Field("customer_unique_id", required=True),
            Field("product_id", required=True),
            Field("seller_id", required=True),
            Field("order_purchase_date", "date", required=True),
            Field("order_status", required=True),
            Field("price", "money", required=True),
            Field("freight_value", "money", required=True),
            Field("total_value", "money", required=True),
            Field("payment_type"),
            Field("payment_installments", "int"),
            Field("review_score", "smallint"),
            Field("order_approved_at", "time"),
            Field("delivered_carrier_at", "time"),
            Field("delivered_customer_at", "time"),
            Field("estimated_delivery_at", "time"),
            Field("days_to_deliver", "int"),
            Field("days_delivery_vs_estimate", "int"),
            Field("delivered_on_time", "boolean"),
        ),
    ),
)

# ID columns shuffled when building each gold table. None is a tie-breaker, so they can be packed.
PACKED_IDS = {
    "dim_customers": {"customer_id", "customer_unique_id"},
    "fact_order_items": {
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
    },
}

LAYER_TABLES = {
    BRONZE: SOURCE_TABLES,
    SILVER: SILVER_TABLES,
    GOLD: GOLD_TABLES,
    SCREENED: {
        name: SOURCE_TABLES[name] for name in SILVER_TABLES if name != "geolocation"
    },
}

# Every stored row records its snapshot, the run that loaded it, and that run's timestamp.
AUDIT_COLUMNS = ("_snapshot_id", "_run_id", "_inserted_at")
_AUDIT_SCHEMA = "_snapshot_id string, _run_id string, _inserted_at timestamp"


def stored_schema(layer: str, table_name: str) -> str:
    """Return the DDL schema of a table in a layer, including audit and lineage columns.

    In silver, `_unreadable` lists the columns whose raw values failed to cast.
    """
    table = LAYER_TABLES[layer][table_name]
    if layer == BRONZE:
        return f"{table.text_schema}, {_AUDIT_SCHEMA}, _source_file string"
    if layer == SILVER:
        return (
            f"{table.schema}, {_AUDIT_SCHEMA}, _source_table string, _unreadable string"
        )
    if layer == SCREENED:
        return f"{table.schema}, {_AUDIT_SCHEMA}, raw struct<{table.text_schema}>, disposition string"
    return f"{table.schema}, {_AUDIT_SCHEMA}"
