"""Entry points for models trained on the latest valid records in a directory of raw tables.

Predictive models use a time-based or holdout split, and return the ground truth alongside each
prediction where available, so that accuracy can be evaluated directly from the output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.casts import is_not_blank
from tiermart.learning import segments
from tiermart.learning.categories import predict_categories
from tiermart.learning.demand import forecast_category_demand
from tiermart.learning.freight import predicted_freight
from tiermart.learning.late_delivery import predict_late_delivery_risk
from tiermart.learning.recommendations import recommend_products
from tiermart.learning.reviews import unhappy_risk
from tiermart.transforms.orders import SALES_TABLES, sold_items
from tiermart.transforms.silver import load_latest_clean_tables

TRAINING_CUTOFF = date(2024, 1, 1)
FORECAST_START = date(2024, 4, 1)

# Labelled products whose ID ends in one of these are held out from training and scored instead.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at purchase time which orders will miss their estimated delivery date."""
    silver = load_latest_clean_tables(
        spark, data_dir, [*SALES_TABLES, "sellers", "geolocation"]
    )
    return predict_late_delivery_risk(silver, TRAINING_CUTOFF)


def freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's freight cost from product size, price and shipping distance."""
    table_names = [*SALES_TABLES, "products", "sellers", "geolocation"]
    return predicted_freight(
        load_latest_clean_tables(spark, data_dir, table_names), TRAINING_CUTOFF
    )


def review_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which reviews are negative from their text."""
    return unhappy_risk(
        load_latest_clean_tables(spark, data_dir, ["order_reviews"]), TRAINING_CUTOFF
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled products and for a holdout set of labelled ones."""
    products_df = load_latest_clean_tables(spark, data_dir, ["products"])["products"]
    is_holdout = F.expr("right(product_id, 1)").isin(*HOLDOUT_ID_SUFFIXES)
    is_training = F.expr(is_not_blank("product_category_name")) & ~is_holdout
    return predict_categories(
        products_df.filter(is_training), products_df.filter(~is_training)
    ).selectExpr(
        "product_id",
        "predicted_category",
        f"if({is_not_blank('category')}, category, NULL) AS true_category",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return segments.segment_customers(
        load_latest_clean_tables(spark, data_dir, SALES_TABLES)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer with a purchase before the training cutoff."""
    items_df = sold_items(load_latest_clean_tables(spark, data_dir, SALES_TABLES))
    return recommend_products(
        items_df.filter(F.col("order_purchase_date") < TRAINING_CUTOFF)
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the units sold per category for eight weeks."""
    silver = load_latest_clean_tables(spark, data_dir, [*SALES_TABLES, "products"])
    return forecast_category_demand(silver, FORECAST_START)
