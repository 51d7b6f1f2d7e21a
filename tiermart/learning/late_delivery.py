"""Predict at purchase time whether an order will miss its estimated delivery date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tiermart.learning.fitting import is_missing, with_features, fit_and_score_risk
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.storage.scratch import materialize
from tiermart.transforms.enrichment import SHIPPING_KM, with_coordinates

# Durations scale roughly linearly up to this many days and logarithmically beyond it, so that a
# bad date cannot dominate an average or a linear term.
ASINH_SCALE_DAYS = 10

# Smooth each seller's mean delay towards the global mean with a prior of this many orders.
PRIOR_ORDERS = 3

FEATURES = {
    "promised_days": "promised_days",
    "no_promise": is_missing("promised_days"),
    "distance_km": "distance_km",
    "no_distance": is_missing("distance_km"),
    "seller_delay": "seller_delay",
    "sellers": "ln(sellers)",
    **{f"month_{month}": f"int(purchase_month = {month})" for month in range(2, 13)},
}


def _scaled_days_since_purchase(timestamp_col: str) -> str:
    days_expr = (
        f"(unix_seconds({timestamp_col}) - unix_seconds(order_purchase_ts)) / 86400"
    )
    return f"{ASINH_SCALE_DAYS} * asinh({days_expr} / {ASINH_SCALE_DAYS})"


def _build_seller_features(orders_df: DataFrame, silver: Tables) -> DataFrame:
    """Return each order's seller count, maximum distance and maximum seller delay versus average.

    Seller delay is leave-one-out: a training order's own handover is excluded to avoid leakage.
    """
    parcels_df = lookup_join(
        silver["order_items"].select("order_id", "seller_id").distinct(),
        orders_df,
        ["order_id"],
    ).withColumn("usual_days", orders_df.selectExpr("avg(handover_days)").scalar())
    parcel_features_df = materialize(
        lookup_join(
            parcels_df, with_coordinates(silver, "seller"), ["seller_id"], "left"
        ).selectExpr(
            "order_id",
            "seller_id",
            f"{SHIPPING_KM} AS km",
            "handover_days - usual_days AS delay",
        ),
        "parcels",
    )
    seller_stats_df = aggregate_by(
        parcel_features_df, ["seller_id"], delays="sum(delay)", handovers="count(delay)"
    )
    smoothed_count_expr = f"handovers - int(delay IS NOT NULL) + {PRIOR_ORDERS}"
    return aggregate_by(
        lookup_join(parcel_features_df, seller_stats_df, ["seller_id"]),
        ["order_id"],
        sellers="count(*)",
        distance_km="max(km)",
        seller_delay=f"max((coalesce(delays, 0) - coalesce(delay, 0)) / ({smoothed_count_expr}))",
    )


def predict_late_delivery_risk(silver: Tables, cutoff: date) -> DataFrame:
    """Predict the late-delivery risk of orders purchased on or after `cutoff`.

    Fits a logistic regression on orders delivered before `cutoff`, using promised delivery days,
    purchase month, distance and each seller's historical time to carrier handover. No
    post-purchase data from a scored order is used.
    """
    before_cutoff = f"< TIMESTAMP '{cutoff}'"
    is_late = "delivered_customer_at > estimated_delivery_at"
    is_training = f"({is_late}) IS NOT NULL AND order_purchase_ts {before_cutoff} AND delivered_customer_at {before_cutoff}"
    handover_days_expr = _scaled_days_since_purchase("delivered_carrier_at")
    orders_df = materialize(
        lookup_join(
            silver["orders"],
            with_coordinates(silver, "customer"),
            ["customer_id"],
            "left",
        ).selectExpr(
            "order_id",
            "customer_lat",
            "customer_lng",
            "month(order_purchase_ts) AS purchase_month",
            f"{_scaled_days_since_purchase('estimated_delivery_at')} AS promised_days",
            f"if({is_training}, {handover_days_expr}, NULL) AS handover_days",
            f"{is_late} AS outcome",
            f"{is_training} AS is_training",
            f"NOT order_purchase_ts {before_cutoff} AS is_scored",
        ),
        "orders",
    )
    enriched_df = orders_df.join(
        _build_seller_features(orders_df, silver), "order_id", "left"
    )
    features_df = with_features(materialize(enriched_df, "order-features"), FEATURES)
    classifier = LogisticRegression(regParam=1e-3, tol=1e-4)
    scored_df = fit_and_score_risk(
        classifier, features_df.filter("is_training"), features_df.filter("is_scored")
    )
    return scored_df.selectExpr("order_id", "risk AS late_risk", "outcome AS was_late")
