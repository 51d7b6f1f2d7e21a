"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

A single task trains the model on a bounded sample of labelled texts, then inference runs in
parallel over the full text of every document. A score depends only on the text. Model accuracy
varies by language, so rejection thresholds are calibrated per language using all labels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.blocks import map_blocks, with_computed_columns
from tiermart.llm.convnet import BUCKETS_PER_WORD, ConvNet, HashedTexts, train
from tiermart.llm.documents import (
    document_key_columns,
    sample_per_class,
    sanitize_text,
    clean_labels,
)
from tiermart.llm.strings import Strings
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import broadcast_if_small, lookup_join
from tiermart.storage.scratch import brief_tables, materialize

# Assumes a false negative costs 7/3 as much as a false positive.
DEFAULT_THRESHOLD = 0.3
# Thresholds are multiples of 1 / SCORE_BINS.
SCORE_BINS = 100
# Regularization strength: the error cost added per unit of distance from the default threshold.
THRESHOLD_PENALTY = 3.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 4000,
    max_words: int = 5_000_000,
) -> ConvNet:
    """Train the model on the `docs` whose `label` in `labels` is 1 (toxic) or 0.

    Samples at most `texts_per_class` IDs per label. Whole texts are selected in hash order, skipping
    any that exceed the remaining `max_words` budget, and use 12 bytes of memory per word. Other
    labels are ignored, and conflicting labels resolve to 1. With no toxic examples, or only toxic
    ones, the model predicts a constant score near 0 or near 1, respectively.
    """
    sample = sample_per_class(
        docs.select("doc_id", "text"), clean_labels(labels), texts_per_class
    )
    sample = with_computed_columns(
        sample, sanitize_text("text"), _hash_word_buckets, "buckets binary"
    )
    sample = sample.select(
        F.xxhash64("text", "label").alias("draw"), "label", "buckets"
    )
    with brief_tables(docs.sparkSession, "toxicity") as store:
        sample = store(sample.dropDuplicates(["draw"]))
        word_counts = sample.selectExpr(
            "draw", f"length(buckets) DIV {4 * BUCKETS_PER_WORD}"
        )
        remaining_words, skipped_hashes, last_hash = max_words, [], None
        for last_hash, num_words in word_counts.orderBy("draw").head(
            2 * texts_per_class
        ):
            if num_words > remaining_words:
                skipped_hashes.append(last_hash)
            else:
                remaining_words -= num_words
        training_set = sample.filter(
            (F.col("draw") <= last_hash) & ~F.col("draw").isin(skipped_hashes)
        )
        model_rows = (
            training_set.coalesce(1).mapInArrow(_fit, "network binary").collect()
        )
    return (
        ConvNet.from_bytes(model_rows[0].network)
        if model_rows
        else train([], np.zeros(0))
    )


def score_toxicity(
    docs: DataFrame, model: ConvNet, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` column, from 0 to 1, without a shuffle.

    Null and empty texts are scored like out-of-vocabulary text, and long texts are not truncated.
    Duplicate rows get the same score, and other columns pass through unless they are named `score`.
    """
    return docs.withColumn(
        "score", _score_column(docs.sparkSession, model, text_column)
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the `threshold` that minimizes misclassification cost for each labelled `lang`.

    A false negative costs `1 - default` and a false positive costs `default`. Deviation from the
    default is penalized, so languages with few labels stay close to it.
    """
    labelled = lookup_join(
        scored.select("doc_id", "lang", "score"), clean_labels(labels), ["doc_id"]
    )
    bins = aggregate_by(
        labelled.filter("lang IS NOT NULL"),
        ["lang", f"floor(score * {SCORE_BINS}) AS bin"],
        cost_if_kept=f"sum(label) * {1 - default}D",
        cost_if_rejected=f"sum(1 - label) * {default}D",
    )
    candidates = bins.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(SCORE_BINS - 1)))
    )
    costs = aggregate_by(
        candidates,
        ["lang", f"cut / {SCORE_BINS} AS threshold"],
        cost="sum(if(bin < cut, cost_if_kept, cost_if_rejected))",
    )
    penalized_cost = (
        f"round(cost + {THRESHOLD_PENALTY} * abs(threshold - {default}), 6)"
    )
    return aggregate_by(
        costs,
        ["lang"],
        threshold=f"min_by(threshold, struct({penalized_cost}, threshold))",
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels`, score all `docs`, and compare each score to the threshold for its `lang`.

    Returns one row per input row: `doc_id`, `text_hash`, `score`, `threshold` and `rejected`. Null
    and unlabelled languages use the default threshold. Rows with a null ID are scored but never
    matched to a label. Either input may be empty, and other columns are ignored.
    """
    model = train_toxicity_model(docs, labels)
    scored = score_toxicity(
        docs.select(*document_key_columns(), "lang", "text"), model
    ).drop("text")
    scored = materialize(scored, "toxicity")
    joined, threshold = _join_thresholds(scored, calibrate_thresholds(scored, labels))
    rejected = (F.col("score") >= threshold).alias("rejected")
    return joined.select(
        "doc_id", "text_hash", "score", threshold.alias("threshold"), rejected
    )


def filter_toxic_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `classify_toxicity` would reject, leaving the rest unchanged.

    Labelled documents are scored first to calibrate the thresholds, which are then applied as a filter.
    """
    score = _score_column(docs.sparkSession, train_toxicity_model(docs, labels), "text")
    labelled_ids = materialize(clean_labels(labels).select("doc_id"), "labelled")
    labelled = docs.select("doc_id", "lang", "text").join(
        broadcast_if_small(labelled_ids), "doc_id", "semi"
    )
    thresholds = calibrate_thresholds(labelled.withColumn("score", score), labels)
    joined, threshold = _join_thresholds(docs.alias("docs"), thresholds)
    return joined.filter(score < threshold).select("docs.*")


def _score_column(spark: SparkSession, model: ConvNet, text_column: str) -> Column:
    return map_blocks(
        spark, sanitize_text(text_column), model.score, "score double", 1 << 18
    ).score


def _join_thresholds(df: DataFrame, thresholds: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join `thresholds` on `lang` and return the result and its effective threshold column."""
    lookup = broadcast_if_small(materialize(thresholds, "thresholds"))
    joined = df.join(lookup, df["lang"] == lookup["lang"], "left")
    return joined, F.coalesce(lookup["threshold"], F.lit(DEFAULT_THRESHOLD))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on rows sorted by the `draw` hash so that task retries produce the same model."""
    rows = sorted(row for batch in batches for row in zip(*batch.to_pydict().values()))
    texts = [
        np.frombuffer(buckets, np.uint32).reshape(-1, BUCKETS_PER_WORD)
        for *_, buckets in rows
    ]
    model = train(texts, np.array([label for _, label, _ in rows]))
    yield pa.record_batch({"network": [model.to_bytes()]})


def _hash_word_buckets(texts: pa.Array) -> tuple[pa.Array]:
    hashed = HashedTexts.of(texts)
    bucket_bytes = hashed.buckets.ravel().view(np.uint8)
    return (Strings(bucket_bytes, hashed.offsets * 4 * BUCKETS_PER_WORD).to_arrow(),)
