"""Silver and gold tables computed directly from the current data in a directory of raw tables.

Silver tables here include all typed rows, even invalid ones. Gold tables use only valid rows.
"""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import BRONZE, SILVER_TABLES, SOURCE_TABLES
from tiermart.operators.validity import cast_rows_with_audit
from tiermart.sources.raw import RawTables
from tiermart.storage.scratch import scratch_folder
from tiermart.storage.warehouse import Warehouse
from tiermart.transforms import gold, orders
from tiermart.transforms.silver import load_latest_clean_tables, build_silver_candidate
from tiermart.transforms.stamps import add_lineage_columns


def _current_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = SILVER_TABLES[name]
    raw = RawTables(spark, data_dir, table.sources)
    return (
        build_silver_candidate(name, raw.current_tables())
        .withColumn("_snapshot_id", F.lit(raw.newest_snapshot()).cast("string"))
        .selectExpr(
            *table.columns, "_snapshot_id", f"'{BRONZE}.{name}' AS _source_table"
        )
    )


def read_latest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of the raw order items as is, without scanning older versions."""
    return RawTables(spark, data_dir, ["order_items"]).current("order_items")


def safe_cast_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all versions of the order items, recording which columns failed to cast in each row."""
    table = SOURCE_TABLES["order_items"]
    items_df = RawTables(spark, data_dir, [table.name]).all_rows(table.name)
    return cast_rows_with_audit(items_df, table, carry=["_snapshot_id"])


def silver_geolocation_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver geolocation with the lineage columns that a pipeline run would add.

    Rows get the target snapshot ID even if the source data comes from an older snapshot.
    """
    raw = RawTables(spark, data_dir)
    geo_df = build_silver_candidate("geolocation", raw.current_tables()).drop(
        "_unreadable"
    )
    run_id, now = str(uuid4()), datetime.now(UTC)
    return add_lineage_columns(
        geo_df, raw.newest_snapshot(), run_id, now, source_table="bronze.geolocation"
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their five time columns cast to timestamps."""
    return _current_silver(spark, data_dir, "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with price and freight cast to decimals."""
    return _current_silver(spark, data_dir, "order_items")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with their state trimmed and upper-cased."""
    return _current_silver(spark, data_dir, "customers")


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with their state trimmed and upper-cased."""
    return _current_silver(spark, data_dir, "sellers")


def silver_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with typed scores and timestamps, leaving comments unchanged."""
    return _current_silver(spark, data_dir, "order_reviews")


def silver_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with amounts cast to decimals."""
    return _current_silver(spark, data_dir, "order_payments")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed products with their English category, using each source's latest version."""
    return _current_silver(spark, data_dir, "products")


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete, typed geolocation record per zip code prefix."""
    return _current_silver(spark, data_dir, "geolocation")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing dates in the purchase range into a stored date dimension and return it."""
    calendar = Warehouse(spark, scratch_folder(spark, "calendar")).calendar
    calendar.insert_if_absent(
        gold.dim_dates(load_latest_clean_tables(spark, data_dir, ["orders"]))
    )
    return calendar.read()


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with latest location, first/last order dates and order count."""
    return gold.dim_customers(
        load_latest_clean_tables(spark, data_dir, ["customers", "orders"])
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its English category and volume."""
    table_names = SILVER_TABLES["products"].sources
    return gold.dim_products(load_latest_clean_tables(spark, data_dir, table_names))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller with its location."""
    return gold.dim_sellers(load_latest_clean_tables(spark, data_dir, ["sellers"]))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold item with customer, amounts, payment, review and delivery metrics."""
    return gold.fact_order_items(
        load_latest_clean_tables(spark, data_dir, orders.FACT_TABLES)
    )


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment for payment mix analysis."""
    table_names = ["order_payments", "orders", "customers"]
    return gold.fact_payments(load_latest_clean_tables(spark, data_dir, table_names))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with item totals, payment, review and delivery metrics."""
    table_names = ["orders", "order_items", "order_payments", "order_reviews"]
    return gold.order_summary(load_latest_clean_tables(spark, data_dir, table_names))


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time in days and how it compares with the estimate."""
    valid_df = load_latest_clean_tables(spark, data_dir, ["orders"])["orders"]
    return orders.with_delivery_metrics(valid_df).select(
        "order_id", *orders.DELIVERY_METRICS
    )


def dominant_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type of each paid order's largest payment and the order's maximum installments."""
    silver = load_latest_clean_tables(spark, data_dir, ["order_payments"])
    return orders.dominant_payments(silver["order_payments"])


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of the most recently answered review for each reviewed order."""
    silver = load_latest_clean_tables(spark, data_dir, ["order_reviews"])
    return orders.latest_reviews(silver["order_reviews"])
