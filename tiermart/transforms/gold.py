"""Gold star schema: four dimensions and the fact tables, built only from silver tables."""

from pyspark.sql import DataFrame

from tiermart.functions.measures import sum_money, year_month
from tiermart.model import GOLD_TABLES, SILVER_TABLES, Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import first_per_key, last_per_key
from tiermart.transforms.orders import (
    DELIVERY_METRICS,
    REVENUE,
    sold_items,
    with_buyer,
    with_delivery_metrics,
    with_payment_and_review,
)

# Aggregate expression over orders that yields every date from the first to the last purchase.
PURCHASE_DAYS = (
    "sequence(to_date(min(order_purchase_ts)), to_date(max(order_purchase_ts)))"
)


def dim_dates(silver: Tables) -> DataFrame:
    """Build one row per day in the purchase date range. Uses ISO weeks, and Sunday is day 0."""
    dates_df = silver["orders"].selectExpr(f"explode({PURCHASE_DAYS}) AS date_key")
    return dates_df.selectExpr(
        "date_key",
        "smallint(year(date_key)) AS year",
        "smallint(quarter(date_key)) AS quarter",
        "smallint(month(date_key)) AS month",
        "date_format(date_key, 'MMMM') AS month_name",
        "smallint(weekofyear(date_key)) AS week_of_year",
        "smallint(dayofweek(date_key) - 1) AS day_of_week",
        "date_format(date_key, 'EEEE') AS day_name",
        "dayofweek(date_key) IN (1, 7) AS is_weekend",
        f"{year_month('date_key')} AS year_month",
    )


def dim_customers(silver: Tables) -> DataFrame:
    """Build one row per customer with an order, using the location of their latest order.

    `customer_id` is issued per order, so customers are identified by `customer_unique_id`.
    """
    orders_df = with_buyer(silver["orders"], silver).selectExpr(
        "customer_unique_id",
        "order_purchase_ts",
        "order_id",
        "customer_city",
        "customer_state",
    )
    customers_df = last_per_key(
        orders_df,
        ["customer_unique_id"],
        ["order_purchase_ts", "order_id"],
        first_order_date="to_date(min(order_purchase_ts))",
        last_order_date="to_date(max(order_purchase_ts))",
        total_orders="int(count(*))",
    )
    return customers_df.selectExpr(*GOLD_TABLES["dim_customers"].columns)


def dim_products(silver: Tables) -> DataFrame:
    """Build the product dimension. Volume is null if a measurement is null or on int overflow."""
    volume_expr = (
        "try_multiply(bigint(product_length_cm) * product_height_cm, product_width_cm)"
    )
    return silver["products"].selectExpr(
        *SILVER_TABLES["products"].columns,
        f"try_cast({volume_expr} AS int) AS product_volume_cm3",
    )


def dim_sellers(silver: Tables) -> DataFrame:
    """Build the seller dimension with each seller's city and state."""
    return silver["sellers"].selectExpr(*GOLD_TABLES["dim_sellers"].columns)


def fact_order_items(silver: Tables) -> DataFrame:
    """Build one row per sold item with its order's customer, payment, review and delivery data."""
    items_df = sold_items(silver, with_payment_and_review(silver["orders"], silver))
    return items_df.selectExpr(
        "*", "try_cast(price + freight_value AS decimal(12,2)) AS total_value"
    ).selectExpr(*GOLD_TABLES["fact_order_items"].columns)


def fact_payments(silver: Tables) -> DataFrame:
    """Build one row per payment with its share of the total paid, for orders with a customer.

    An order's top payment type has the highest total value, with ties broken alphabetically.
    """
    payments_df = silver["order_payments"]
    type_totals_df = aggregate_by(
        payments_df,
        ["order_id", "payment_type AS top_type"],
        paid=sum_money("payment_value"),
    )
    order_totals_df = first_per_key(
        type_totals_df,
        ["order_id"],
        ["-paid", "top_type"],
        order_paid=sum_money("paid"),
    )
    orders_df = with_buyer(silver["orders"].join(order_totals_df, "order_id"), silver)
    return lookup_join(payments_df, orders_df, ["order_id"]).selectExpr(
        "order_id",
        "payment_sequential",
        "customer_unique_id",
        "order_purchase_date",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_paid",
        "try_divide(double(payment_value), double(order_paid)) AS share_of_order",
        "payment_type = top_type AS is_top_type",
    )


def order_summary(silver: Tables) -> DataFrame:
    """Build one row per order with item totals, payment, review and delivery metrics.

    Orders without items or a customer record are included.
    """
    totals_df = aggregate_by(
        silver["order_items"],
        ["order_id"],
        item_count="count(*)",
        seller_count="count(DISTINCT seller_id)",
        order_value=REVENUE,
    )
    orders_df = with_delivery_metrics(silver["orders"]).join(
        totals_df, "order_id", "left"
    )
    return with_payment_and_review(orders_df, silver).selectExpr(
        "order_id",
        "coalesce(item_count, 0) AS item_count",
        "coalesce(seller_count, 0) AS seller_count",
        "coalesce(order_value, 0) AS order_value",
        "payment_type",
        "payment_installments",
        "review_score",
        *DELIVERY_METRICS,
    )


STAR_SCHEMA = {
    "dim_dates": dim_dates,
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_sellers": dim_sellers,
    "fact_order_items": fact_order_items,
}
