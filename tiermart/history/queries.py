"""Change reports and merged tables over all versions in a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.history import versions
from tiermart.model import GOLD_TABLES
from tiermart.sources.raw import RawTables
from tiermart.storage.keyed import KeyedTable
from tiermart.storage.scratch import scratch_folder
from tiermart.transforms.gold import fact_order_items
from tiermart.transforms.orders import FACT_TABLES, SALES_TABLES
from tiermart.transforms.silver import build_clean_tables


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders added, removed and changed between consecutive versions."""
    return versions.diff_versions(
        RawTables(spark, data_dir, ["orders"]), "orders"
    ).selectExpr(
        "snapshot_id",
        "order_id",
        "CASE action WHEN 'insert' THEN 'added' WHEN 'delete' THEN 'removed' "
        "ELSE 'changed' END AS change_type",
        "changed_columns",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per product and period of unchanged attributes."""
    return versions.build_scd2_history(
        RawTables(spark, data_dir, ["products"]), "products"
    ).select(
        "product_id",
        "period",
        "valid_from",
        "valid_to",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving, deleted and invalid rows restated monthly revenue per snapshot."""
    return versions.compute_restated_revenue(RawTables(spark, data_dir, SALES_TABLES))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an insert-only merge for each orders version, keeping every order as first seen."""
    raw = RawTables(spark, data_dir, ["orders"])
    target = KeyedTable(
        spark,
        scratch_folder(spark, "order-register"),
        "order_id string, order_status string, order_purchase_ts timestamp, "
        "delivered_customer_at timestamp, first_snapshot_id string",
        ["order_id"],
    )
    for version in raw.versions["orders"]:
        snapshot_col = F.lit(version.snapshot_id).alias("first_snapshot_id")
        target.insert_if_absent(raw.valid("orders", version).select("*", snapshot_col))
    return target.read()


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product versions into a catalog, updating only category, weight and last snapshot."""
    raw = RawTables(spark, data_dir, ["products"])
    target = KeyedTable(
        spark,
        scratch_folder(spark, "catalog"),
        "product_id string, product_category_name string, product_weight_g int, "
        "product_photos_qty int, first_snapshot_id string, last_snapshot_id string",
        ["product_id"],
    )
    for version in raw.versions["products"]:
        snapshot_cols = dict.fromkeys(
            ["first_snapshot_id", "last_snapshot_id"], F.lit(version.snapshot_id)
        )
        target.upsert(
            raw.valid("products", version).withColumns(snapshot_cols),
            update=["product_category_name", "product_weight_g", "last_snapshot_id"],
        )
    return target.read()


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous snapshot's fact table, merge in the latest, and return the changes."""
    raw = RawTables(spark, data_dir, FACT_TABLES)
    table = GOLD_TABLES["fact_order_items"]
    fact = KeyedTable(spark, scratch_folder(spark, "fact"), table.schema, table.key)
    if len(raw.snapshots) > 1:
        fact.upsert(
            fact_order_items(build_clean_tables(raw.tables_as_of(raw.snapshots[-2])))
        )
    current = fact_order_items(build_clean_tables(raw.current_tables()))
    return fact.synchronize(current, show=["total_value"])
