"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tiermart.learning.fitting import with_features
from tiermart.marts.customers import buyer_activity
from tiermart.model import Tables

# Log-transform the long-tailed order counts and spend so outliers do not form singleton clusters.
CLUSTERING_FEATURES = {
    "recency": "double(recency_days)",
    "orders": "ln(1 + frequency)",
    "spend": "ln(1 + greatest(double(monetary), 0))",
}


def segment_customers(
    silver: Tables, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's activity and `segment`, using k-means on standardized features."""
    activity_df = buyer_activity(silver)
    feature_stats = activity_df.selectExpr(
        *(
            f"struct(min({expr}) < max({expr}) AS varies, avg({expr}) AS mean, "
            f"stddev_pop({expr}) AS deviation) AS {name}"
            for name, expr in CLUSTERING_FEATURES.items()
        )
    ).first()
    standardized_features = {
        name: f"({expr} - {feature_stats[name].mean}D) / {feature_stats[name].deviation}D"
        for name, expr in CLUSTERING_FEATURES.items()
        if feature_stats[name].varies
    }
    if not standardized_features:
        return activity_df.selectExpr("*", "0 AS segment")
    features_df = with_features(activity_df, standardized_features)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
