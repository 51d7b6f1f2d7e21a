"""Run a single type of check on the current delivery, without the cost of a full suite.

Each function reads only the tables and columns it needs and does not persist its results.
"""

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import SILVER_TABLES
from tiermart.operators.frames import union_all
from tiermart.quality import checks, dry_run, rules
from tiermart.quality.checks import evaluate
from tiermart.quality.dry_run import VERDICT_COLUMNS
from tiermart.sources.raw import RawTables
from tiermart.transforms.silver import load_latest_clean_tables


def dq_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no silver table would be empty."""
    results = dry_run.candidate_results(
        RawTables(spark, data_dir), lambda _: [checks.not_empty()]
    )
    return results.select(*VERDICT_COLUMNS)


def dq_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every version of the bronze tables has its key and audit columns."""
    results = dry_run.bronze_results(
        RawTables(spark, data_dir),
        lambda name, columns: [rules.schema_check(name, columns)],
    )
    return results.select("snapshot_id", *VERDICT_COLUMNS)


def dq_pk_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, including failed casts, in each primary key column of the silver tables."""
    results = dry_run.candidate_results(
        RawTables(spark, data_dir),
        lambda name: [*map(checks.key_filled, SILVER_TABLES[name].key)],
    )
    return results.select(*VERDICT_COLUMNS)


def dq_pk_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates (rows beyond the first per key) that each silver table would have."""
    results = dry_run.candidate_results(
        RawTables(spark, data_dir),
        lambda name: [checks.key_unique(SILVER_TABLES[name].key)],
    )
    return results.select(*VERDICT_COLUMNS)


def dq_row_ratio_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each silver table would meet its minimum row count ratio against bronze."""
    raw = RawTables(spark, data_dir)
    results = dry_run.candidate_results(
        raw, lambda name: [rules.bronze_ratio_check(name, raw.current_row_count(name))]
    )
    return results.select(*VERDICT_COLUMNS, "ratio")


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows that reference a missing order, customer, product or seller."""
    silver = load_latest_clean_tables(spark, data_dir, dry_run.LINKED_TABLES)
    return rules.silver_integrity_results(silver).select(*VERDICT_COLUMNS)


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows with a negative amount or installment count, or an out-of-range score."""
    silver = load_latest_clean_tables(spark, data_dir, rules.SILVER_RANGE_CHECKS)
    results = (
        evaluate(silver[name], name, range_checks)
        for name, range_checks in rules.SILVER_RANGE_CHECKS.items()
    )
    return union_all(results).select(*VERDICT_COLUMNS)


def dq_timestamp_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid orders whose milestone timestamps are out of sequence."""
    orders_df = load_latest_clean_tables(spark, data_dir, ["orders"])["orders"]
    return evaluate(orders_df, "orders", [rules.MILESTONE_ORDER_CHECK]).select(
        *VERDICT_COLUMNS
    )


def dq_row_ratio_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each gold table would meet its minimum row ratio against its source's valid rows."""
    silver = load_latest_clean_tables(spark, data_dir, dry_run.KEY_SOURCES)
    row_counts_df = rules.gold_and_source_row_counts(dry_run.star_keys(silver), silver)
    return rules.gold_ratio_results(row_counts_df).select(*VERDICT_COLUMNS, "ratio")


def dq_transform_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that the gold transforms would produce from non-null inputs."""
    silver = load_latest_clean_tables(spark, data_dir, dry_run.STAR_SOURCES)
    return rules.transform_null_results(dry_run.star_schema(silver), silver).select(
        *VERDICT_COLUMNS
    )
