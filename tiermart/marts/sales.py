"""Sales marts: revenue by period, region, product and seller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.generators import inline_rows
from tiermart.functions.measures import sum_money, year_month, weighted_mean
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import top_n_per_key
from tiermart.operators.sequences import (
    fill_gaps,
    cumulative_value_counts,
    with_range_blocks,
    with_preceding_totals,
)
from tiermart.storage.scratch import materialize
from tiermart.transforms.enrichment import with_product
from tiermart.transforms.orders import (
    PURCHASE_MONTH,
    REVENUE,
    sold_items,
    sold_orders,
    with_buyer,
    with_payment_and_review,
    with_review,
)


def monthly_payment_rollup(silver: Tables) -> DataFrame:
    """Aggregate sales by month and dominant payment type.

    The average review score and on-time rate are weighted by item count.
    """
    return aggregate_by(
        sold_orders(silver, with_payment_and_review(silver["orders"], silver)),
        [PURCHASE_MONTH, "payment_type"],
        items="sum(item_count)",
        order_count="count(*)",
        revenue=sum_money("revenue"),
        avg_review_score=weighted_mean("review_score", "item_count"),
        on_time_share=weighted_mean("int(delivered_on_time)", "item_count"),
    ).withColumnRenamed("items", "item_count")


def daily_sales_series(silver: Tables) -> DataFrame:
    """Return gap-filled daily sales per buyer state, with 7-day rolling and running revenue."""
    daily_sales = aggregate_by(
        sold_orders(silver),
        ["customer_state", "order_purchase_date AS date_key"],
        order_count="count(*)",
        revenue=sum_money("revenue"),
    )
    bounds = "to_date(min(order_purchase_ts)) AS first, to_date(max(order_purchase_ts)) AS last"
    date_range = silver["orders"].selectExpr(f"struct({bounds})").scalar()

    def windowed_revenue_expr(preceding: str) -> str:
        window = (
            f"PARTITION BY customer_state ORDER BY date_key ROWS {preceding} PRECEDING"
        )
        return f"CAST(sum(revenue) OVER ({window}) AS decimal(22,2))"

    return fill_gaps(
        daily_sales,
        ["customer_state"],
        "date_key",
        date_range["first"],
        date_range["last"],
    ).selectExpr(
        "*",
        f"{windowed_revenue_expr('6')} AS revenue_7d",
        f"{windowed_revenue_expr('UNBOUNDED')} AS revenue_to_date",
    )


def sales_cube(silver: Tables) -> DataFrame:
    """Aggregate sales by English category, buyer state and month, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for category, 2 for state and 1 for
    month. Items are pre-aggregated to one row per order and category, plus one per order. Each
    order has a single state and month, so only buyers need a distinct count.
    """
    items = with_product(silver["order_items"], silver).selectExpr(
        "order_id",
        "price",
        "freight_value",
        inline_rows(
            "category_level, category_en", ["0, product_category_name_en", "4, NULL"]
        ),
    )
    order_totals = aggregate_by(
        items,
        ["order_id", "category_level", "category_en"],
        items="count(*)",
        amount=REVENUE,
    )
    order_sales = lookup_join(
        order_totals, with_buyer(silver["orders"], silver), ["order_id"]
    )
    grouping_sets = [
        "0, state, month",
        "1, state, NULL",
        "2, NULL, month",
        "3, NULL, NULL",
    ]
    expanded_sales = order_sales.selectExpr(
        *order_totals.columns,
        "customer_unique_id",
        "customer_state AS state",
        f"{year_month('order_purchase_ts')} AS month",
    ).selectExpr("*", inline_rows("level, customer_state, year_month", grouping_sets))
    return aggregate_by(
        expanded_sales,
        [
            "category_level + level AS rolled_up",
            "category_en",
            "customer_state",
            "year_month",
        ],
        item_count="sum(items)",
        order_count="count(*)",
        buyer_count="count(DISTINCT customer_unique_id)",
        revenue=sum_money("amount"),
    )


def top_products_per_category(silver: Tables, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue per category and month, breaking ties by lowest ID."""
    totals = aggregate_by(
        sold_items(silver),
        [PURCHASE_MONTH, "product_id"],
        item_count="count(*)",
        revenue=REVENUE,
    )
    categorized = with_product(totals, silver).selectExpr(
        "*", "product_category_name AS category"
    )
    group_keys = ["category", "year_month"]
    top_products = top_n_per_key(
        categorized, group_keys, ["revenue DESC", "product_id"], n
    )
    return top_products.select(
        *group_keys, "place", "product_id", "item_count", "revenue"
    )


def product_abc_classes(
    silver: Tables, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of the higher-ranked products.
    """
    totals = aggregate_by(sold_items(silver), ["product_id"], revenue=REVENUE).filter(
        "revenue > 0"
    )
    blocks = with_range_blocks(totals, F.desc("revenue"), F.asc("product_id"))
    ranked = with_preceding_totals(
        blocks,
        [],
        ["revenue DESC", "product_id"],
        "range_block",
        products_before="1",
        revenue_before="revenue",
    )
    return ranked.withColumn(
        "total", blocks.selectExpr("sum(revenue)").scalar()
    ).selectExpr(
        "product_id",
        "revenue",
        "products_before + 1 AS place",
        "double(revenue_before + revenue) / double(total) AS cumulative_share",
        f"CASE WHEN revenue_before * 100 < total * {a_percent} THEN 'A' "
        f"WHEN revenue_before * 100 < total * {b_percent} THEN 'B' ELSE 'C' END AS abc_class",
    )


def seller_scorecard(silver: Tables) -> DataFrame:
    """Return each seller's sales, late handovers, review score and revenue rank in its state."""
    seller_orders = aggregate_by(
        sold_items(silver, with_review(silver["orders"], silver)),
        ["seller_id", "order_id", "customer_unique_id", "review_score"],
        items="count(*)",
        amount=REVENUE,
        late_items="count_if(delivered_carrier_at > shipping_limit_date)",
    )
    aggregates = {
        "item_count": "sum(items)",
        "order_count": "count(*)",
        "buyer_count": "count(DISTINCT customer_unique_id)",
        "revenue": sum_money("amount"),
        "late_handovers": "sum(late_items)",
    }
    sales = aggregate_by(
        seller_orders, ["seller_id"], **aggregates, avg_review_score="avg(review_score)"
    )
    scorecards = materialize(
        silver["sellers"]
        .join(sales, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "seller_state",
            *(f"coalesce({name}, 0) AS {name}" for name in aggregates),
            "avg_review_score",
        ),
        "scorecards",
    )
    with_sort_key = scorecards.selectExpr("*", "-revenue AS standing")
    cumulative_counts = cumulative_value_counts(
        with_sort_key, ["seller_state"], "standing"
    )
    return lookup_join(
        with_sort_key, cumulative_counts, ["seller_state", "standing"]
    ).selectExpr(*scorecards.columns, "int(rows_below + 1) AS state_rank")
