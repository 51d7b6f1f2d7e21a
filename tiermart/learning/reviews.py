"""Text classification for detecting negative reviews."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from tiermart.functions.casts import is_not_blank
from tiermart.learning.fitting import fit_and_score_risk
from tiermart.marts.logistics import LOW_SCORE_THRESHOLD
from tiermart.model import Tables
from tiermart.storage.scratch import materialize

# Number of feature hashing buckets, which bounds the model size regardless of vocabulary size.
WORD_BUCKETS = 2**16

# Matches runs of letters and digits, and single symbols such as emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def unhappy_risk(silver: Tables, cutoff: date) -> DataFrame:
    """Score text reviews answered on or after `cutoff` with naive Bayes trained on earlier ones."""
    # Uppercase first to case-fold letters that have two lowercase forms.
    text_expr = (
        "lower(upper(concat_ws(' ', review_comment_title, review_comment_message)))"
    )
    text_reviews_df = silver["order_reviews"].filter(
        f"review_score BETWEEN 1 AND 5 AND {is_not_blank('review_comment_message')}"
    )
    tokenized_df = text_reviews_df.selectExpr(
        "review_id",
        "order_id",
        f"array_distinct(regexp_extract_all({text_expr}, r'{_WORD_PATTERN}', 0)) AS words",
        f"review_score <= {LOW_SCORE_THRESHOLD} AS outcome",
        f"review_answer_ts < TIMESTAMP '{cutoff}' AS is_training",
    )
    hashing_tf = HashingTF(
        numFeatures=WORD_BUCKETS, inputCol="words", outputCol="features"
    )
    features_df = hashing_tf.transform(materialize(tokenized_df, "review-words"))
    classifier = NaiveBayes(smoothing=0.1)
    scored_df = fit_and_score_risk(
        classifier,
        features_df.filter("is_training"),
        features_df.filter("NOT is_training"),
    )
    return scored_df.selectExpr(
        "review_id", "order_id", "risk AS unhappy_risk", "outcome AS is_unhappy"
    )
