"""The append-only event log of all warehouse runs."""

import json
import threading
import time
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tiermart.model import BRONZE
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.operators.picks import last_per_key
from tiermart.storage.catalog import ENDED, LOADED, Catalog
from tiermart.storage.files import Files

_FILE_SCHEMA = "filename string, file_hash string, size_bytes bigint, header string, row_count bigint"
EVENT_SCHEMA = f"""
    event_id bigint, event_time timestamp, run_id string, snapshot_id string, layer string,
    table_name string, status string, is_correction boolean, outcome string, message string,
    rows_inserted bigint, rows_deleted bigint, duration_seconds double, folder string,
    sources map<string, string>, file struct<{_FILE_SCHEMA}>, unchanged map<string, struct<{_FILE_SCHEMA}>>,
    checks array<struct<
        table_name string, check_name string, severity string, passed boolean, details string>>
"""


class Ledger:
    """Stores events as small JSON commit files, numbered from zero in one directory per layer.

    The final event of a table load contains its status, data directory, lineage and check results.
    It is written atomically in a single file, so readers see all four or none.

    Reports query the events with Spark. Runs only use the `catalog`, which is checkpointed after
    each run, so they do not need to list or read the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = Files(spark)
        self._lock = threading.RLock()
        self._catalogs: dict[str, Catalog] = {}
        self._last_event_id = 0

    def record(
        self,
        layer: str,
        snapshot_id: str,
        run_id: str | None,
        events: Iterable[Mapping],
    ) -> None:
        """Atomically append events for one run."""
        run_fields = {"layer": layer, "snapshot_id": snapshot_id, "run_id": run_id}
        with self._lock:
            lines = [
                json.dumps({**self._next_stamp(), **run_fields, **event}) + "\n"
                for event in events
            ]
            if lines:
                catalog = self.catalog(layer)
                self._files.create_text(self._next_path(layer), "".join(lines))
                _apply_commit(catalog, lines)

    def catalog(self, layer: str) -> Catalog:
        """Return a layer's current state: the cached or checkpointed catalog plus newer commits."""
        with self._lock:
            if layer not in self._catalogs:
                self._catalogs[layer] = self._saved_catalog(layer)
            while self._files.exists(path := self._next_path(layer)):
                _apply_commit(
                    self._catalogs[layer], self._files.read_text(path).splitlines()
                )
            return self._catalogs[layer]

    def save_catalog(self, layer: str) -> None:
        with self._lock:
            self._files.write(
                self._catalog_path(layer), self.catalog(layer).to_json().encode()
            )

    def events(self, layer: str | None = None) -> DataFrame:
        """Return the events of all runs, optionally limited to one layer."""
        folder = f"{self.folder}/{layer}" if layer else self.folder
        if not self._files.exists(folder):
            return create_local_df(self.spark, [], EVENT_SCHEMA)
        df = self.spark.read.json(
            folder, EVENT_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
        )
        return df.filter("run_id IS NOT NULL")

    def runs(self, layer: str | None = None) -> DataFrame:
        """Return one row per run with its start, end and outcome. Unfinished runs are `started`."""
        events_df = self.events(layer).filter("table_name IS NULL")
        events_df = events_df.drop("sources", "file", "unchanged", "checks")
        latest_df = last_per_key(
            events_df, ["run_id"], ["event_id"], start_time="min(event_time)"
        )
        return latest_df.selectExpr(
            "run_id",
            "snapshot_id",
            "layer",
            "coalesce(outcome, status) AS status",
            "start_time",
            f"if(status = '{ENDED}', event_time, NULL) AS end_time",
            "message AS error_message",
        )

    def table_loads(self, layer: str | None = None) -> DataFrame:
        """Return one row per run and table with the latest load state and the run status."""
        state_expr = "struct(snapshot_id, layer, status, rows_inserted, rows_deleted, message, sources)"
        loads_df = aggregate_by(
            self.events(layer).filter("table_name IS NOT NULL"),
            ["run_id", "table_name"],
            state=f"max_by({state_expr}, event_id)",
            updated_at="max(event_time)",
        )
        runs_df = self.runs(layer).selectExpr("run_id", "status AS run_status")
        return loads_df.select("run_id", "table_name", "state.*", "updated_at").join(
            runs_df, "run_id"
        )

    def load_events(self, layer: str | None = None) -> DataFrame:
        """Return one row per status change of a table load, or of a run if `table_name` is null."""
        return self.events(layer).selectExpr(
            "event_id",
            "run_id",
            "snapshot_id",
            "layer",
            "table_name",
            "status",
            "rows_inserted",
            "message",
            "event_time",
        )

    def check_events(self) -> DataFrame:
        """Return one row per check result. Results reported together share a `check_id`."""
        return self.events().selectExpr(
            "event_id AS check_id",
            "run_id",
            "inline(checks)",
            "event_time AS checked_at",
        )

    def file_manifest(self) -> DataFrame:
        """Return one row of manifest metadata per run and loaded or unchanged file.

        `filename` is normalized to `<table>.csv` for reports. `delivered_as` is the original name.
        """
        files_expr = f"if(status = '{LOADED}' AND file IS NOT NULL, map(table_name, file), unchanged)"
        files_df = self.events(BRONZE).selectExpr(
            "*", f"explode({files_expr}) AS (name, delivered)"
        )
        return files_df.selectExpr(
            "snapshot_id",
            "concat(name, '.csv') AS filename",
            "delivered.file_hash",
            "delivered.size_bytes AS file_size_bytes",
            "delivered.row_count",
            "delivered.header AS header_def",
            "event_time AS created_at",
            "run_id",
            "delivered.filename AS delivered_as",
        )

    def lineage(self) -> DataFrame:
        """Return one row per published table and source table, with the snapshot that was read."""
        loads_df = self.events().filter(f"status = '{LOADED}'")
        return loads_df.selectExpr(
            "run_id",
            "layer",
            "table_name",
            "explode(sources) AS (source_table, effective_snapshot_id)",
        )

    def _next_path(self, layer: str) -> str:
        return f"{self.folder}/{layer}/{self._catalogs[layer].commits:012d}.json"

    def _catalog_path(self, layer: str) -> str:
        return f"{self.folder}/{layer}/_catalog.json"

    def _saved_catalog(self, layer: str) -> Catalog:
        """Load the catalog checkpoint. A missing or corrupt one only causes a full event replay."""
        if self._files.exists(self._catalog_path(layer)):
            with suppress(ValueError, Py4JJavaError):
                return Catalog.from_json(
                    self._files.read_text(self._catalog_path(layer))
                )
        return Catalog()

    def _next_stamp(self) -> dict:
        """Generate an event ID and timestamp. IDs are strictly increasing epoch nanoseconds."""
        event_id = self._last_event_id = max(time.time_ns(), self._last_event_id + 1)
        event_time = datetime.fromtimestamp(event_id / 1e9, UTC)
        return {
            "event_id": event_id,
            "event_time": event_time.isoformat(timespec="microseconds"),
        }


def _apply_commit(catalog: Catalog, lines: list[str]) -> None:
    for line in lines:
        catalog.apply(json.loads(line))
    catalog.commits += 1
