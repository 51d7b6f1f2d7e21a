"""Business reports built from the latest valid records in a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tiermart.marts import baskets, customers, estimates, logistics, sales
from tiermart.sources.raw import RawTables
from tiermart.storage.scratch import materialize
from tiermart.transforms.orders import FACT_TABLES, SALES_TABLES
from tiermart.transforms.silver import load_latest_clean_tables

_ORDERS_AND_BUYERS = ("orders", "customers")


def monthly_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, review score and on-time rate per month and dominant payment type."""
    return sales.monthly_payment_rollup(
        load_latest_clean_tables(spark, data_dir, FACT_TABLES)
    )


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily sales per buyer state, with rolling and running totals."""
    return sales.daily_sales_series(
        load_latest_clean_tables(spark, data_dir, SALES_TABLES)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by English category, buyer state and month, with all subtotals."""
    table_names = [*SALES_TABLES, "products", "category_translation"]
    return sales.sales_cube(load_latest_clean_tables(spark, data_dir, table_names))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five products by revenue for each category and month."""
    silver = load_latest_clean_tables(spark, data_dir, [*SALES_TABLES, "products"])
    return sales.top_products_per_category(silver)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes covering 80, 15 and 5 percent of revenue."""
    return sales.product_abc_classes(
        load_latest_clean_tables(spark, data_dir, SALES_TABLES)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every seller on sales, reviews and late handovers, and rank it within its state."""
    table_names = [*SALES_TABLES, "sellers", "order_reviews"]
    return sales.seller_scorecard(
        load_latest_clean_tables(spark, data_dir, table_names)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(load_latest_clean_tables(spark, data_dir, SALES_TABLES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort of new buyers that reorders in each later month."""
    return customers.cohort_retention(
        load_latest_clean_tables(spark, data_dir, _ORDERS_AND_BUYERS)
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders and compute the time since their previous order."""
    return customers.repeat_purchase_gaps(
        load_latest_clean_tables(spark, data_dir, _ORDERS_AND_BUYERS)
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freight and delivery time on every lane from seller state to buyer state."""
    silver = load_latest_clean_tables(spark, data_dir, [*SALES_TABLES, "sellers"])
    return logistics.shipping_lanes(silver)


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seller-to-buyer distance and freight per kilometre for each item sold."""
    table_names = [*SALES_TABLES, "sellers", "geolocation"]
    return logistics.shipping_distance(
        load_latest_clean_tables(spark, data_dir, table_names)
    )


def sellers_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers within 50 km of each buyer zip prefix, to find underserved areas."""
    table_names = ["customers", "sellers", "geolocation"]
    return logistics.sellers_within_reach(
        load_latest_clean_tables(spark, data_dir, table_names)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per buyer state and day."""
    return logistics.open_order_backlog(
        load_latest_clean_tables(spark, data_dir, _ORDERS_AND_BUYERS)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by days of delay against the delivery estimate."""
    silver = load_latest_clean_tables(spark, data_dir, ["orders", "order_reviews"])
    return logistics.review_score_by_delay(silver)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with support, confidence and lift."""
    return baskets.basket_pairs(
        load_latest_clean_tables(spark, data_dir, ["order_items"])
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of three or four products that appear in at least five orders."""
    return baskets.frequent_product_sets(
        load_latest_clean_tables(spark, data_dir, ["order_items"])
    )


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are linked by being bought together at least three times."""
    return baskets.copurchase_groups(
        load_latest_clean_tables(spark, data_dir, ["order_items"])
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers from sketches materialized per category and month."""
    silver = load_latest_clean_tables(spark, data_dir, [*SALES_TABLES, "products"])
    return estimates.buyer_estimates(
        materialize(estimates.buyer_sketches(silver), "sketches")
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per buyer state and month."""
    return estimates.delivery_percentiles(
        load_latest_clean_tables(spark, data_dir, _ORDERS_AND_BUYERS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent order, product and seller IDs in each batch of order items."""
    items = RawTables(spark, data_dir, ["order_items"]).all_rows("order_items")
    return estimates.hot_keys(items, ["order_id", "product_id", "seller_id"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of orders, stratified by status and month, for manual review."""
    return estimates.audit_sample(load_latest_clean_tables(spark, data_dir, ["orders"]))
