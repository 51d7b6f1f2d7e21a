"""Logistics marts: shipping lanes, delivery times and the impact of delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.generators import inline_rows
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.proximity import distance_join
from tiermart.operators.sequences import fill_gaps
from tiermart.storage.scratch import materialize
from tiermart.transforms.enrichment import with_coordinates, shipped_items
from tiermart.transforms.orders import (
    sold_items,
    with_buyer,
    with_delivery_metrics,
    with_review,
)

# Orders with these statuses are not going to be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

LOW_SCORE_THRESHOLD = 2


def shipping_lanes(silver: Tables) -> DataFrame:
    """Aggregate freight, delivery days and on-time rate by seller state and buyer state.

    Exact percentiles are computed from a histogram with one row per lane and number of days.
    """
    lane_keys = ["seller_state", "customer_state"]
    histogram = aggregate_by(
        lookup_join(sold_items(silver), silver["sellers"], ["seller_id"]),
        [*lane_keys, "days_to_deliver AS days"],
        items="count(*)",
        freight="sum(freight_value)",
        delivered="count(days_to_deliver)",
        promised="count(delivered_on_time)",
        on_time="count_if(delivered_on_time)",
    )
    lane_window = f"PARTITION BY {', '.join(lane_keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(delivered) OVER ({lane_window} ORDER BY days) AS delivered_by_then",
        f"sum(delivered) OVER ({lane_window}) AS delivered_in_all",
    )

    def percentile_expr(percent: int) -> str:
        return f"min(if(delivered_by_then * 100 >= delivered_in_all * {percent}, days, NULL))"

    return aggregate_by(
        cumulative,
        lane_keys,
        item_count="sum(items)",
        avg_freight="double(sum(freight)) / sum(items)",
        delivered_items="sum(delivered)",
        median_days=percentile_expr(50),
        p90_days=percentile_expr(90),
        on_time_share="try_divide(sum(on_time), sum(promised))",
    )


def shipping_distance(silver: Tables) -> DataFrame:
    """Return the seller-to-buyer distance and freight per kilometre for each item sold."""
    return shipped_items(silver).selectExpr(
        "order_id",
        "order_item_id",
        "distance_km",
        "try_divide(double(freight_value), distance_km) AS freight_per_km",
    )


def sellers_within_reach(silver: Tables, radius_km: float = 50.0) -> DataFrame:
    """Count the buyers in each geocoded buyer zip prefix and the sellers within `radius_km`.

    `nearest_km` is the distance to the nearest of those sellers.
    """
    buyer_prefixes = materialize(
        aggregate_by(
            with_coordinates(silver, "customer").filter("customer_lat IS NOT NULL"),
            [
                "customer_zip_code_prefix AS prefix",
                "customer_lat AS lat",
                "customer_lng AS lng",
            ],
            buyer_count="count(DISTINCT customer_unique_id)",
        ),
        "buyer-prefixes",
    )
    seller_locations = aggregate_by(
        with_coordinates(silver, "seller").filter("seller_lat IS NOT NULL"),
        ["seller_lat AS lat", "seller_lng AS lng"],
        sellers="count(*)",
    )
    # Deduplicate coordinates before the join: prefixes can share a point, such as a placeholder.
    nearby_sellers = aggregate_by(
        distance_join(
            buyer_prefixes.select("lat", "lng").distinct(), seller_locations, radius_km
        ),
        ["lat", "lng"],
        sellers="sum(sellers)",
        nearest_km="min(distance_km)",
    )
    return lookup_join(
        buyer_prefixes, nearby_sellers, ["lat", "lng"], "left"
    ).selectExpr(
        "prefix AS zip_code_prefix",
        "buyer_count",
        "coalesce(sellers, 0) AS seller_count",
        "nearest_km",
    )


def open_order_backlog(silver: Tables) -> DataFrame:
    """Count open and overdue orders per buyer state and day.

    The counts are running sums of deltas: +1 when an order opens or becomes overdue, and -1 when
    it is delivered. Each order therefore produces three rows however long it stays open.
    """
    deliverable_orders = silver["orders"].filter(
        ~F.col("order_status").isin(*ABANDONED_STATUSES)
    )
    order_dates = with_buyer(deliverable_orders, silver).selectExpr(
        "customer_state",
        "order_purchase_date AS opened",
        "to_date(delivered_customer_at) AS closed",
        "if(estimated_delivery_at IS NULL, NULL, "
        "greatest(order_purchase_date, to_date(estimated_delivery_at) + 1)) AS due",
    )
    order_intervals = order_dates.selectExpr(
        "*",
        "if(closed <= opened, 0, 1) AS waits",
        "if(due IS NULL OR closed <= due, 0, 1) AS overruns",
    )
    deltas_expr = inline_rows(
        "date_key, is_purchase, opens, falls_due",
        [
            "opened, true, waits, 0",
            "due, false, 0, overruns",
            "closed, false, -waits, -overruns",
        ],
    )
    daily_deltas = materialize(
        aggregate_by(
            order_intervals.selectExpr("customer_state", deltas_expr),
            ["customer_state", "date_key"],
            purchases="count_if(is_purchase)",
            opens="sum(opens)",
            falls_due="sum(falls_due)",
        ),
        "backlog-steps",
    )
    purchase_days = daily_deltas.filter("purchases > 0")
    start, end = (
        purchase_days.selectExpr(f"{agg}(date_key)").scalar() for agg in ("min", "max")
    )
    deltas_in_range = daily_deltas.filter(F.col("date_key").between(start, end))
    running_window = "OVER (PARTITION BY customer_state ORDER BY date_key)"
    return fill_gaps(
        deltas_in_range, ["customer_state"], "date_key", start, end
    ).selectExpr(
        "customer_state",
        "date_key",
        f"sum(opens) {running_window} AS open_orders",
        f"sum(falls_due) {running_window} AS overdue_orders",
    )


def review_score_by_delay(silver: Tables) -> DataFrame:
    """Aggregate order counts and review scores by days of delay against the delivery estimate."""
    return aggregate_by(
        with_review(with_delivery_metrics(silver["orders"]), silver),
        ["days_delivery_vs_estimate AS delay_days"],
        order_count="count(*)",
        reviewed_orders="count(review_score)",
        avg_review_score="avg(review_score)",
        low_score_share=f"avg(int(review_score <= {LOW_SCORE_THRESHOLD}))",
    )
