"""Logs of an externally loaded feed, stored as three Parquet tables in a folder.

A warehouse's own `Ledger` exposes the same three logs, so the audit reports run on either.
"""

from pyspark.sql import DataFrame, SparkSession

from tiermart.session import use_utc

FILE_MANIFEST_SCHEMA = (
    "snapshot_id string, filename string, file_hash string, file_size_bytes bigint, "
    "row_count bigint, header_def string, created_at timestamp"
)
LOAD_EVENTS_SCHEMA = (
    "event_id bigint, run_id string, snapshot_id string, layer string, table_name string, "
    "status string, rows_inserted bigint, message string, event_time timestamp"
)
CHECK_EVENTS_SCHEMA = (
    "check_id bigint, run_id string, table_name string, check_name string, passed boolean, "
    "severity string, details string, checked_at timestamp"
)


class LoadHistory:
    """Reader for append-only logs, which may contain duplicate and out-of-order events."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def file_manifest(self) -> DataFrame:
        """Return one row per file of each delivery, including unchanged files."""
        return self._read("file_manifest", FILE_MANIFEST_SCHEMA)

    def load_events(self) -> DataFrame:
        """Return one row per status change of a table load, or of its run if `table_name` is null."""
        return self._read("load_events", LOAD_EVENTS_SCHEMA)

    def check_events(self) -> DataFrame:
        """Return one row per reported quality check result."""
        return self._read("check_events", CHECK_EVENTS_SCHEMA)
