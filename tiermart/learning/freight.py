"""Freight cost regression, used to quote new items and detect anomalous charges."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tiermart.learning.fitting import is_missing, with_features
from tiermart.model import Tables
from tiermart.storage.scratch import materialize
from tiermart.transforms.enrichment import shipped_items, with_product

# A row with this residual on the asinh scale gets half weight in the next fit.
RESIDUAL_SCALE = 0.5
NUM_REFITS = 2

_BASE_FEATURES = ("log_weight", "log_volume", "log_price", "root_distance")

FEATURES = {
    **{name: name for name in _BASE_FEATURES},
    **{f"{name}_squared": f"{name} * {name}" for name in _BASE_FEATURES},
    **{f"no_{name}": is_missing(name) for name in _BASE_FEATURES},
    "weight_by_distance": "log_weight * root_distance",
}


def predicted_freight(silver: Tables, cutoff: date) -> DataFrame:
    """Predict freight for items purchased on or after `cutoff`, training on all earlier items.

    Charges vary multiplicatively, so the label is their asinh, a log-like transform that also
    handles zero and refunds. Each fit solves the normal equations in one pass, and iteratively
    reweighted least squares downweights outliers. Non-positive sizes are treated as missing, and
    predictions are clipped between 0 and the highest charge in the training set.
    """
    log_dimensions = (f"ln(product_{dim}_cm)" for dim in ("length", "height", "width"))
    base_features_df = with_product(shipped_items(silver), silver).selectExpr(
        "order_id",
        "order_item_id",
        "freight_value",
        f"order_purchase_date < DATE '{cutoff}' AS is_training",
        "ln(product_weight_g) - ln(1000) AS log_weight",
        f"{' + '.join(log_dimensions)} - ln(1000) AS log_volume",
        "ln(price) AS log_price",
        "sqrt(distance_km) AS root_distance",
    )
    features_df = with_features(
        materialize(base_features_df, "item-features"), FEATURES
    )
    train_df = features_df.filter("is_training").selectExpr(
        "features", "asinh(freight_value) AS label"
    )
    test_df = features_df.filter("NOT is_training")
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        prediction_expr = f"sinh({max(max_label or 0, 0)}D)"
    else:
        regression = LinearRegression(
            solver="normal", regParam=1e-4, weightCol="weight"
        )
        model = regression.fit(train_df.selectExpr("*", "1D AS weight"))
        weight_expr = (
            f"1 / (1 + pow((label - prediction) / {RESIDUAL_SCALE}, 2)) AS weight"
        )
        for _ in range(NUM_REFITS):
            weighted_df = model.transform(train_df).selectExpr(
                "features", "label", weight_expr
            )
            model = regression.fit(weighted_df)
        test_df = model.transform(test_df)
        prediction_expr = f"sinh(greatest(least(prediction, {max_label}D), 0))"
    return test_df.selectExpr(
        "order_id",
        "order_item_id",
        f"{prediction_expr} AS predicted_freight",
        "freight_value",
    )
