"""Order-level transformations shared by the fact tables and most reports.

Items, payments and reviews are aggregated to one row per order before joining. This prevents join
fan-out, lets partial aggregation reduce very large orders before the shuffle, and results in
one-to-one joins that share the same partitioning by `order_id`.
"""

from pyspark.sql import DataFrame

from tiermart.functions.measures import sum_money, year_month
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import first_per_key

# SALES_TABLES determine whether an item was sold; FACT_TABLES add payment and review details.
SALES_TABLES = ("order_items", "orders", "customers")
FACT_TABLES = (*SALES_TABLES, "order_payments", "order_reviews")

REVENUE = sum_money("price + freight_value")
PURCHASE_MONTH = f"{year_month('order_purchase_ts')} AS year_month"
DELIVERY_METRICS = ("days_to_deliver", "days_delivery_vs_estimate", "delivered_on_time")


def with_delivery_metrics(orders_df: DataFrame) -> DataFrame:
    """Add the purchase date and delivery metrics. A metric is null if any of its inputs is null.

    Durations use calendar days, but the on-time flag compares timestamps. Estimates are midnight
    of the promised day, so an order delivered at noon that day is 0 days late but not on time.
    """
    return orders_df.selectExpr(
        "*",
        "to_date(order_purchase_ts) AS order_purchase_date",
        "datediff(delivered_customer_at, order_purchase_ts) AS days_to_deliver",
        "datediff(delivered_customer_at, estimated_delivery_at) AS days_delivery_vs_estimate",
        "delivered_customer_at <= estimated_delivery_at AS delivered_on_time",
    )


def dominant_payments(payments_df: DataFrame) -> DataFrame:
    """Return the type of each order's largest payment and the order's maximum installments."""
    largest_payment = (
        "min(struct(-payment_value AS negated, payment_sequential, payment_type))"
    )
    return aggregate_by(
        payments_df,
        ["order_id"],
        payment_type=f"{largest_payment}.payment_type",
        payment_installments="max(payment_installments)",
    )


def latest_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the score of each order's last answered review, breaking ties by lowest review ID."""
    scores_df = reviews_df.selectExpr(
        "order_id", "-unix_micros(review_answer_ts) AS age", "review_id", "review_score"
    )
    return first_per_key(scores_df, ["order_id"], ["age", "review_id"]).drop(
        "age", "review_id"
    )


def with_review(orders_df: DataFrame, silver: Tables) -> DataFrame:
    """Add `review_score` to an order-level DataFrame."""
    return orders_df.join(latest_reviews(silver["order_reviews"]), "order_id", "left")


def with_payment_and_review(orders_df: DataFrame, silver: Tables) -> DataFrame:
    """Add `payment_type`, `payment_installments` and `review_score` to an order-level DataFrame."""
    joined_df = orders_df.join(
        dominant_payments(silver["order_payments"]), "order_id", "left"
    )
    return with_review(joined_df, silver)


def with_buyer(orders_df: DataFrame, silver: Tables) -> DataFrame:
    """Inner join orders to their customer records and add the delivery metrics."""
    return lookup_join(
        with_delivery_metrics(orders_df), silver["customers"], ["customer_id"]
    )


def sold_orders(silver: Tables, orders_df: DataFrame | None = None) -> DataFrame:
    """Return orders that have a customer and at least one item, with `item_count` and `revenue`.

    Pass `orders_df` to use orders that are already enriched with additional columns.
    """
    orders_df = silver["orders"] if orders_df is None else orders_df
    totals_df = aggregate_by(
        silver["order_items"], ["order_id"], item_count="count(*)", revenue=REVENUE
    )
    return with_buyer(orders_df.join(totals_df, "order_id"), silver)


def sold_items(silver: Tables, orders_df: DataFrame | None = None) -> DataFrame:
    """Inner join items to their orders and customers, regardless of order status.

    Pass `orders_df` to use orders that are already enriched with additional columns.
    """
    orders_df = silver["orders"] if orders_df is None else orders_df
    return lookup_join(
        silver["order_items"], with_buyer(orders_df, silver), ["order_id"]
    )
