"""Queries that run each operator on a directory of input tables.

The tables are `documents`, `labels`, `benchmark` and `pages`. The results are audit reports, so
large outputs such as token IDs are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm import byte_bpe
from tiermart.llm.decontamination import find_contamination
from tiermart.llm.exact_dedup import exact_duplicates
from tiermart.llm.language import identify_language, train_language_model
from tiermart.llm.pii import DISCOVERED_PII_TYPE, SEED_PII_TYPES, find_personal_data
from tiermart.llm.pretokens import get_tokenizer_path
from tiermart.llm.quality import score_quality
from tiermart.llm.simhash import near_duplicates
from tiermart.llm.token_counts import count_tokens
from tiermart.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tiermart.llm.url_filter import classify_urls
from tiermart.operators.frames import create_local_df

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Crawl policy rules, as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Folds are deterministic and exclude null IDs."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read one label column, excluding the 25% of IDs held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_label_holdout())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def load_byte_bpe() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.from_ranks(get_tokenizer_path(BYTE_BPE_RANKS))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions.select("doc_id", is_holdout, "lang_pred", "score", "entropy")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    dedup_results = exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    components = near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of token IDs, decoded bytes and offsets."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, load_byte_bpe()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "offsets_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity. `predicted` uses the default threshold and `rejected` a per-language one."""
    docs = read_table(spark, data_dir, "documents")
    classified = classify_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return classified.select(
        "doc_id", _is_label_holdout(), "score", predicted, "threshold", "rejected"
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang")).select(
        "doc_id",
        _is_label_holdout(),
        "score",
        (F.col("score") >= 0.5).alias("kept"),
        "text_score",
        "host_prior",
        "path_prior",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by PII type, a digest of its seed spans, and all spans."""

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seed_spans_sql = f"filter(spans, s -> s.kind != '{DISCOVERED_PII_TYPE.name}')"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{pii_type.name}'))) AS n_{pii_type.name}"
            for pii_type in SEED_PII_TYPES
        ),
        f"sha2({serialize_spans(seed_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def _is_label_holdout() -> Column:
    return in_fold(2, 4)
