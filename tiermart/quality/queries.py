"""Quality checks and diagnostics on a folder of raw tables, without publishing anything."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import SILVER_TABLES, SOURCE_TABLES
from tiermart.quality import checks, diagnostics, dry_run, plausibility, rules
from tiermart.quality.checks import Check
from tiermart.quality.dry_run import (
    CAST_TABLES,
    KEY_SOURCES,
    LINKED_TABLES,
    STAR_SOURCES,
    VERDICT_COLUMNS,
)
from tiermart.quality.results import ResultStore
from tiermart.sources.raw import RawTables
from tiermart.storage.scratch import scratch_folder
from tiermart.transforms.silver import build_clean_tables, load_latest_clean_tables


def _persist_results(results: DataFrame) -> DataFrame:
    """Store results as a new run, or as one new run per `snapshot_id`, and read them back."""
    run_id = F.lit(str(uuid4()))
    if "snapshot_id" in results.columns:
        run_id = F.concat_ws("/", run_id, "snapshot_id")
    store = ResultStore(
        results.sparkSession, scratch_folder(results.sparkSession, "results")
    )
    store.record(results.withColumn("run_id", run_id))
    return store.read()


def dq_suite_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every version of the nine bronze tables for emptiness, missing columns and null keys."""
    results = _persist_results(
        dry_run.bronze_results(RawTables(spark, data_dir), rules.bronze_checks)
    )
    return results.selectExpr("snapshot_id", *VERDICT_COLUMNS, "ratio AS null_rate")


def dq_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each silver table's blocking checks: non-empty, valid keys and row count against bronze."""
    results = dry_run.silver_gate_results(RawTables(spark, data_dir))
    return _persist_results(results).select(*VERDICT_COLUMNS, "ratio")


def dq_cast_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated raw values that were cast to null in each typed silver column."""
    results = dry_run.cast_results(RawTables(spark, data_dir, CAST_TABLES))
    return _persist_results(results).selectExpr(
        *VERDICT_COLUMNS, "get_json_object(details, '$.bronze_column') AS bronze_column"
    )


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint of the silver tables."""

    def build_constraints(name: str) -> list[Check]:
        table = SILVER_TABLES[name]
        return [*checks.column_constraints(table), checks.primary_key(table)]

    return dry_run.candidate_results(
        RawTables(spark, data_dir), build_constraints
    ).selectExpr(
        "table_name",
        "check_name AS constraint_name",
        "observed AS violations",
        "some(NOT passed) OVER (PARTITION BY table_name) AS table_fails",
    )


def dq_silver_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, value ranges and timestamp order on the valid rows."""
    silver = load_latest_clean_tables(spark, data_dir, LINKED_TABLES)
    return _persist_results(rules.silver_cross_results(silver)).select(*VERDICT_COLUMNS)


def dq_suite_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all 71 silver checks on the current delivery."""
    raw = RawTables(spark, data_dir)
    table_results = dry_run.silver_gate_results(raw).unionByName(
        dry_run.cast_results(raw)
    )
    cross_results = rules.silver_cross_results(build_clean_tables(raw.current_tables()))
    return _persist_results(table_results.unionByName(cross_results)).select(
        *VERDICT_COLUMNS, "ratio"
    )


def dq_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's tables for emptiness, invalid keys and row loss relative to silver."""
    silver = load_latest_clean_tables(spark, data_dir, KEY_SOURCES)
    results = dry_run.gold_table_results(dry_run.star_keys(silver), silver)
    return _persist_results(results).select(*VERDICT_COLUMNS, "ratio")


def dq_gold_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's foreign keys and value ranges, and detect nulls introduced in gold."""
    silver = load_latest_clean_tables(spark, data_dir, STAR_SOURCES)
    return _persist_results(
        rules.gold_cross_results(dry_run.star_schema(silver), silver)
    ).select(*VERDICT_COLUMNS)


def dq_suite_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all 31 gold checks on the current valid rows."""
    silver = load_latest_clean_tables(spark, data_dir, STAR_SOURCES)
    gold = dry_run.star_schema(silver)
    table_results = dry_run.gold_table_results(gold, silver)
    cross_results = rules.gold_cross_results(gold, silver)
    return _persist_results(table_results.unionByName(cross_results)).select(
        *VERDICT_COLUMNS, "ratio"
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values, across all versions, that cannot be cast to their column's type."""
    raw = RawTables(spark, data_dir, CAST_TABLES)
    return diagnostics.unreadable_values(
        {name: raw.all_rows(name) for name in raw.names}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of every version, to spot drift between deliveries."""
    raw = RawTables(spark, data_dir)
    return diagnostics.column_profile({name: raw.all_rows(name) for name in raw.names})


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys and the reason each parent row is missing."""
    raw = RawTables(spark, data_dir, LINKED_TABLES)
    return diagnostics.orphans_with_cause(raw, rules.SILVER_FOREIGN_KEYS)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total with its payment total, using valid rows only."""
    silver = load_latest_clean_tables(
        spark, data_dir, ["order_items", "order_payments"]
    )
    return diagnostics.payment_reconciliation(silver)


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift between consecutive versions."""
    table_names = filter(plausibility.numeric_columns, SOURCE_TABLES)
    return plausibility.value_drift(RawTables(spark, data_dir, table_names))


def misplaced_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zip prefixes whose deduplicated point is invalid or far from most of their points."""
    points_df = RawTables(spark, data_dir, ["geolocation"]).current("geolocation")
    return plausibility.misplaced_prefixes(points_df)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants in valid addresses to the most frequent spelling."""
    silver = load_latest_clean_tables(spark, data_dir, ["customers", "sellers"])
    return plausibility.city_spellings(silver)
