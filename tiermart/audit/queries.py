"""Audit reports over the load history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tiermart.audit import deliveries, health, runs, trends
from tiermart.quality.results import RESULT_KEY, ResultStore
from tiermart.sources.load_history import LoadHistory
from tiermart.storage.keyed import KeyedTable
from tiermart.storage.scratch import scratch_folder


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each delivered file has changed and needs to be loaded."""
    files = deliveries.with_changed_flag(LoadHistory(spark, data_dir).file_manifest())
    return files.select("snapshot_id", "filename", "previous_snapshot_id", "changed")


def effective_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve, for every snapshot and file, which snapshot holds the rows to read."""
    return deliveries.resolve_effective_snapshots(
        LoadHistory(spark, data_dir).file_manifest()
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, dropped and reordered CSV columns between deliveries."""
    return deliveries.detect_header_drift(LoadHistory(spark, data_dir).file_manifest())


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose row count deviates from recent ones, e.g. truncated or duplicated exports."""
    return deliveries.detect_row_count_anomalies(
        LoadHistory(spark, data_dir).file_manifest()
    )


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bronze load's inserted row count against its manifest."""
    history = LoadHistory(spark, data_dir)
    return deliveries.reconcile_row_counts(
        history.load_events(), history.file_manifest()
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the source tables and snapshots that fed each published table."""
    history = LoadHistory(spark, data_dir)
    edges = deliveries.lineage_edges(history.load_events(), history.file_manifest())
    key = ["run_id", "table_name", "source_table"]
    schema = edges.drop("snapshot_id").schema
    lineage = KeyedTable(spark, scratch_folder(spark, "lineage"), schema.toDDL(), key)
    lineage.upsert(edges)
    return lineage.read()


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current state of every run and table load from the event log."""
    return runs.build_load_ledger(LoadHistory(spark, data_dir).load_events())


def pending_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that each silver or gold run would need to load if resumed."""
    return runs.find_pending_tables(LoadHistory(spark, data_dir).load_events())


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's summary, status and alert flag from its loads and check results."""
    history = LoadHistory(spark, data_dir)
    return runs.compute_run_outcomes(history.load_events(), history.check_events())


def latest_good_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's latest successful run, whose snapshot the next layer reads."""
    return runs.get_latest_successful_runs(LoadHistory(spark, data_dir).load_events())


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the check result log into a table with one result per run, table and check.

    The table is backfilled up to the last day of the log, then that day is merged incrementally,
    as in a daily job. The final table does not depend on how the log is split into batches.
    """
    events = LoadHistory(spark, data_dir).check_events()
    last_day = events.selectExpr("date_trunc('day', max(checked_at))").scalar()
    store = ResultStore(spark, scratch_folder(spark, "results"))
    store.merge(events.filter(events.checked_at < last_day))
    store.merge(events.filter(events.checked_at >= last_day))
    return store.read().select(
        *RESULT_KEY, "passed", "severity", "details", "checked_at"
    )


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each check's streaks of consecutive failures and their recovery times."""
    history = LoadHistory(spark, data_dir)
    return trends.find_failure_streaks(history.check_events(), history.load_events())


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly pass rates and bad row counts per check."""
    history = LoadHistory(spark, data_dir)
    return trends.compute_monthly_trend(history.check_events(), history.load_events())


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was last loaded and the number of unsuccessful attempts since."""
    return health.compute_table_freshness(LoadHistory(spark, data_dir).load_events())


def load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly load duration and throughput per table to help detect slowdowns."""
    return health.compute_load_durations(LoadHistory(spark, data_dir).load_events())


def tainted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace files that failed a bronze check to their downstream silver and gold tables."""
    history = LoadHistory(spark, data_dir)
    return health.find_tainted_loads(
        history.load_events(), history.check_events(), history.file_manifest()
    )
