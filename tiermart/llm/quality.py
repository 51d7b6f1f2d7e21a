"""Document quality scoring from text and source, using hierarchical empirical Bayes.

A logistic regression maps a text's surface features to a log likelihood ratio of good versus poor
quality. This updates a prior: the classifier's estimate of the fraction of good documents under the
same path. The path mean is shrunk toward the host mean, and the host mean toward the corpus mean,
so sites with few pages have little influence. Shrinkage strength at each level is estimated from
the between-group variance. Priors are leave-one-out to avoid counting a document twice.

Texts are read once. All later steps are grouped sums over narrow rows with map-side aggregation.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    sample_per_class,
    sanitize_text,
    clean_labels,
)
from tiermart.llm.strings import (
    Strings,
    byte_set,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
)
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import broadcast_if_small, lookup_join
from tiermart.storage.scratch import brief_tables, materialize

L2_PENALTY = 1.0
NEWTON_STEPS = 15
# Weight of the parent mean, as a document pseudo-count. The upper bound represents zero
# between-group variance.
PRIOR_STRENGTH_BOUNDS = (1.0, 1e12)
# Clamp site priors away from 0 and 1 so that evidence from the text can still outweigh them.
PRIOR_MARGIN = 1e-3

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}=_",
]
_BYTE_TO_CLASS = np.select(
    [byte_set(byte_class) for byte_class in _BYTE_CLASSES],
    range(1, len(_BYTE_CLASSES) + 1),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_NON_WHITESPACE_BYTES = ~byte_set(string.whitespace.encode())


def surface_features(texts: pa.Array) -> tuple[pa.ListArray]:
    """Compute byte class frequency, word repetition and length features for each text."""
    strings, num_texts = Strings.of(texts), len(texts)
    bin_ids = (
        offsets_to_segment_ids(strings.offsets) * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[strings.data]
    )
    class_counts = np.bincount(
        bin_ids, minlength=num_texts * _NUM_BYTE_CLASSES
    ).reshape(num_texts, _NUM_BYTE_CLASSES)
    words = strings.words(_NON_WHITESPACE_BYTES)
    text_ids, (head, tail) = (
        offsets_to_segment_ids(words.offsets),
        words.strings.packed(),
    )
    # The upper 32 bits hold the text index, so equal keys mean the same word in the same text.
    keys = text_ids << 32 | (splitmix64(splitmix64(head) ^ tail) >> 32).astype(np.int64)
    word_counts = np.maximum(np.diff(words.offsets), 1)

    def compute_adjacent_repeat_rate(word_keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_ids[1:], word_keys[1:] == word_keys[:-1], num_texts)
            / word_counts
        )

    features = np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(strings.lengths, 1)[:, None]),
            compute_adjacent_repeat_rate(keys),
            compute_adjacent_repeat_rate(np.sort(keys)),
            np.log1p(strings.lengths / word_counts),
            np.log(word_counts),
        ]
    )
    return (
        to_list_array(np.arange(num_texts + 1) * features.shape[1], features.ravel()),
    )


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log likelihood ratio, with the prior log odds of a good label."""

    weights: list[float]
    intercept: float
    log_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, log_odds: float
    ) -> "TextClassifier":
        """Fit a ridge logistic regression. Evidence is always zero unless both classes occur."""
        if len(set(labels)) < 2:
            return cls([], 0.0, log_odds)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-2
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        # Use the sample's log odds as a fixed offset to keep its class balance out of the fit.
        offset = np.log(labels.mean() / (1 - labels.mean()))
        coefs = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            predicted = 0.5 + 0.5 * np.tanh((design @ coefs + offset) / 2)
            hessian = design.T * (predicted * (1 - predicted)) @ design
            gradient = design.T @ (predicted - labels) + L2_PENALTY * coefs
            coefs -= np.linalg.solve(
                hessian + L2_PENALTY * np.eye(len(coefs)), gradient
            )
        weights = coefs[:-1] / scale
        return cls(weights.tolist(), float(coefs[-1] - weights @ mean), log_odds)

    def evidence(self, features: Column) -> Column:
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    texts_per_class: int = 20_000,
) -> DataFrame:
    """Estimate the probability that each document is good, given its text, `host` and `path`.

    `labels` assigns some IDs a `label` of 1 (good) or 0, and the classifier is trained on at most
    2 * `texts_per_class` of their rows. Site statistics cover all documents. `path` should identify
    a section of the host, such as the first segment of a URL path.

    Returns one row per input row: `doc_id`, `text_hash`, the text-only `text_score`, `host_prior`,
    `path_prior` and the final `score`. Null texts are treated as empty, and long texts are not
    truncated. Documents with a null host get the corpus prior, and a null path is its own section.
    Null IDs are scored but never labelled. Duplicate rows are each counted and get identical
    scores. Unless both classes occur, all documents get the smoothed fraction of good labels. Empty
    input returns no rows, and other columns are ignored.
    """
    labels = clean_labels(labels)
    site_keys = [F.xxhash64(host), F.xxhash64(host, path, path.isNull())]
    site_keys = [F.when(host.isNotNull(), key) for key in site_keys]
    keyed_docs = docs.select(
        *document_key_columns(),
        "text",
        site_keys[0].alias("host"),
        site_keys[1].alias("path"),
    )
    features_df = with_computed_columns(
        keyed_docs, sanitize_text("text"), surface_features, "features array<float>"
    )
    with brief_tables(docs.sparkSession, "quality") as materialize_temp:
        features_df = materialize_temp(features_df.drop("text"))
        classifier = _train_classifier(features_df, labels, texts_per_class)
        scored = features_df.withColumn(
            "evidence", classifier.evidence(F.col("features"))
        )
        scored = scored.withColumn(
            "text_score", _sigmoid(F.col("evidence") + classifier.log_odds)
        )
        scored = materialize(scored.drop("features"), "quality")
    prior = F.least(
        F.greatest("path_prior", F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN)
    )
    score = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return with_site_priors(scored).select(
        "doc_id",
        "text_hash",
        "text_score",
        "host_prior",
        "path_prior",
        score.alias("score"),
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean `text_score` of each row's `host` and `path`.

    Both columns must be numeric keys, and each path must belong to only one host.
    """
    aggregations = {
        "size": "count(*)",
        "good": "sum(text_score)",
        "spread": "var_pop(text_score)",
    }
    path_stats = materialize(
        aggregate_by(scored, ["host", "path"], **aggregations), "paths"
    )
    global_mean = path_stats.selectExpr(
        "coalesce(sum(good) / sum(size), 0.5D)"
    ).first()[0]
    path_stats = path_stats.filter("host IS NOT NULL")
    host_stats = aggregate_by(
        path_stats, ["host"], host_size="sum(size)", host_good="sum(good)"
    )
    site_stats = materialize(
        lookup_join(path_stats, host_stats, ["host"]).drop("host"), "sites"
    )
    host_strength, path_strength = _estimate_prior_strengths(site_stats, global_mean)

    def shrink_mean(
        sum_column: str, count_column: str, parent_mean: Column, strength: float
    ) -> Column:
        others_sum = F.col(sum_column) - F.col("text_score")
        return F.coalesce(
            (others_sum + strength * parent_mean)
            / (F.col(count_column) - 1 + strength),
            parent_mean,
        )

    return (
        lookup_join(scored, broadcast_if_small(site_stats), ["path"], "left")
        .withColumn(
            "host_prior",
            shrink_mean("host_good", "host_size", F.lit(global_mean), host_strength),
        )
        .withColumn(
            "path_prior",
            shrink_mean("good", "size", F.col("host_prior"), path_strength),
        )
        .select(*scored.columns, "host_prior", "path_prior")
    )


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, texts_per_class: int
) -> TextClassifier:
    num_positive, num_negative = labels.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    sample = sample_per_class(
        features_df.select(*DOCUMENT_KEY, "features"), labels, texts_per_class
    )
    rows = sample.orderBy(F.xxhash64(*DOCUMENT_KEY)).head(2 * texts_per_class)
    features, targets = (
        np.array([row[name] for row in rows]) for name in ("features", "label")
    )
    return TextClassifier.fit(
        features, targets, math.log((num_positive + 1) / (num_negative + 1))
    )


def _estimate_prior_strengths(
    site_stats: DataFrame, global_mean: float
) -> tuple[float, float]:
    """Estimate the ratio of within-group to between-group variance for hosts and for paths.

    Uses method-of-moments estimates from a nested ANOVA with unequal group sizes.
    """
    anova = aggregate_by(
        site_stats,
        [],
        rows="sum(size)",
        paths="count(*)",
        hosts="round(sum(size / host_size))",
        within="sum(size * spread)",
        among_paths="sum(size * pow(good / size - host_good / host_size, 2))",
        among_hosts=f"sum(size * pow(host_good / host_size - {global_mean}D, 2))",
        path_weight="sum(size * (1 - size / host_size))",
        host_squares="sum(double(size) * host_size)",
    ).first()
    if not anova.rows:
        return PRIOR_STRENGTH_BOUNDS[1], PRIOR_STRENGTH_BOUNDS[1]
    within_dof = anova.rows - anova.paths
    within_variance = (
        anova.within / within_dof if within_dof else global_mean * (1 - global_mean)
    )

    def estimate_strength(
        sum_squares: float, dof: float, weight: float, error_mean_square: float
    ) -> float:
        excess = sum_squares - dof * error_mean_square
        estimate = (
            within_variance * weight / excess if dof and excess > 1e-9 else np.inf
        )
        return float(np.clip(estimate, *PRIOR_STRENGTH_BOUNDS))

    path_dof = anova.paths - anova.hosts
    path_mean_square = max(within_variance, anova.among_paths / max(path_dof, 1))
    host_weight = anova.rows - anova.host_squares / anova.rows
    return (
        estimate_strength(
            anova.among_hosts, anova.hosts - 1, host_weight, path_mean_square
        ),
        estimate_strength(
            anova.among_paths, path_dof, anova.path_weight, within_variance
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
