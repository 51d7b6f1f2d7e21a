"""Storage for quality check results, with one row per run, table and check."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiermart.operators.picks import last_per_key
from tiermart.sources.load_history import CHECK_EVENTS_SCHEMA
from tiermart.storage.folded import AggregatingTable

RESULT_KEY = ("run_id", "table_name", "check_name")


def latest_results(check_events: DataFrame) -> DataFrame:
    """Return the latest result per run, table and check. A resumed run may report a check again."""
    return last_per_key(check_events, RESULT_KEY, ["checked_at", "check_id"])


class ResultStore:
    """Check results keyed by run, table and check, with their details as JSON."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{CHECK_EVENTS_SCHEMA}, snapshot_id string, observed bigint, ratio double"
        )
        self._schema = StructType.fromDDL(schema)
        self._table = AggregatingTable(spark, folder, schema, latest_results)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, check_events: DataFrame) -> None:
        """Upsert check events. An older result never replaces a newer one."""
        self._table.upsert(check_events.to(self._schema))

    def record(self, results: DataFrame) -> None:
        """Upsert new results that have a `run_id`, timestamping them so they rank as the latest."""
        audit_exprs = (
            f"{time.time_ns()} AS check_id",
            "current_timestamp() AS checked_at",
        )
        self.merge(results.selectExpr("*", *audit_exprs))
