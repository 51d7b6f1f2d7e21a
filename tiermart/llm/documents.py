"""Shared helpers for working with document tables and filtering them by operator results.

A document table has an integer `doc_id` and a `text` column, and either may be null or duplicated.
Documents are therefore keyed by their ID and a hash of their text. Operator results include this
composite key, so they join back to the correct rows even when IDs are missing or reused.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.operators.frames import aggregate_by, union_all
from tiermart.operators.joins import broadcast_if_small
from tiermart.storage.scratch import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute `DOCUMENT_KEY` for a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def sanitize_text(column: str) -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose document key is not in `rejected`."""
    return _join_on_document_key(
        docs, materialize(rejected.select(DOCUMENT_KEY).distinct(), "rejected"), "anti"
    )


def select_retained_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per document marked `kept` in `results`, which has one row per input row.

    Rows that share a document key are deduplicated to the one that sorts first when cast to a string.
    """
    results_by_key = aggregate_by(
        results, DOCUMENT_KEY, kept="some(kept)", copies="count(*)"
    )
    rejected_or_duplicated = materialize(
        results_by_key.filter("NOT kept OR copies > 1"), "exceptions"
    )
    unique_docs = _join_on_document_key(docs, rejected_or_duplicated, "anti")
    duplicate_keys = rejected_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = F.struct("*")
    deduplicated = _join_on_document_key(docs, duplicate_keys, "semi").groupBy(
        *document_key_columns()
    )
    deduplicated = deduplicated.agg(
        F.min_by(row_struct, row_struct.cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select(DOCUMENT_KEY))
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (F.xxhash64(docs["text"]) == keys["text_hash"]), how
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, ignoring other values and resolving conflicts to 1."""
    cleaned = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(label AS INT) AS label"
    )
    cleaned = cleaned.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return aggregate_by(cleaned, ["doc_id"], label="max(label)")


def sample_per_class(df: DataFrame, labels: DataFrame, max_per_class: int) -> DataFrame:
    """Sample up to `max_per_class` IDs per `label` by ID hash and return their rows from `df`."""
    matched_labels = labels.join(df.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = union_all(
        matched_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return df.join(F.broadcast(sampled_labels), "doc_id")
