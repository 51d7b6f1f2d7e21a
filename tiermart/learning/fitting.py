"""Shared helpers for feature assembly, model training and scoring."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, feature_exprs: Mapping[str, str]) -> DataFrame:
    """Add a `features` vector built from named SQL expressions, imputing nulls with 0.

    Pair each nullable feature with an `is_missing` indicator so a linear model can distinguish
    missing values from real zeros.
    """
    values = ", ".join(
        f"coalesce(double({expr}), 0D)" for expr in feature_exprs.values()
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def is_missing(expr: str) -> str:
    return f"int(({expr}) IS NULL)"


def fit_and_score_risk(
    classifier: Estimator, train_df: DataFrame, score_df: DataFrame
) -> DataFrame:
    """Fit on `features` and the boolean `outcome`, and add its probability to `score_df` as `risk`.

    Falls back to the Laplace-smoothed base rate unless `train_df` contains both classes.
    """
    sample_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(outcome)"
    ).first()
    if not 0 < positive_count < sample_count:
        return score_df.withColumn(
            "risk", F.lit((positive_count + 1) / (sample_count + 2))
        )
    model = classifier.fit(train_df.selectExpr("features", "double(outcome) AS label"))
    return model.transform(score_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
