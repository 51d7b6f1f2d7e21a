"""Run write-audit-publish for each table of a layer and record progress in the ledger."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.model import LAYER_TABLES
from tiermart.plans.alerts import AlertHandler, send_alert
from tiermart.plans.outcomes import CheckResult, NoInputError, RunSummary, TableLoad
from tiermart.quality.checks import (
    CONSTRAINT,
    ERROR,
    ROW_COUNT,
    Check,
    evaluate,
    with_duplicate_counts,
)
from tiermart.session import run_concurrently
from tiermart.sources.manifest import DeliveredTable
from tiermart.storage import logs
from tiermart.storage.catalog import ENDED, FAILED, LOADED, PENDING, REJECTED, STARTED
from tiermart.storage.warehouse import Warehouse
from tiermart.transforms.stamps import add_lineage_columns

logger = logging.getLogger(__name__)

_ROW_COUNT_CHECK = Check("rows_inserted", CONSTRAINT, ROW_COUNT, verdict="true")


class Run:
    """An active run of one layer. Create it with `Run.start` or `Run.resume`.

    A correction run rebuilds part of a snapshot without making it the latest or last good snapshot.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        snapshot_id: str,
        run_id: str,
        is_correction: bool,
    ):
        self.warehouse = warehouse
        self.layer = layer
        self.snapshot_id = snapshot_id
        self.run_id = run_id
        self.is_correction = is_correction
        self.loaded_at = datetime.now(UTC)
        self.loads: dict[str, TableLoad] = {}
        self.skipped: list[str] = []
        self.retried: list[str] = []

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        layer: str,
        snapshot_id: str,
        run_id: str | None = None,
        is_correction: bool = False,
        unchanged: Mapping[str, DeliveredTable] | None = None,
    ) -> "Run":
        """Start a run and record the delivery's `unchanged` files. `run_id` must not be in use."""
        catalogs = map(warehouse.ledger.catalog, LAYER_TABLES)
        if run_id and any(run_id in catalog.runs for catalog in catalogs):
            raise ValueError(
                f"run {run_id} exists already; resume it or choose another ID"
            )
        run = cls(warehouse, layer, snapshot_id, run_id or str(uuid4()), is_correction)
        run._open({name: asdict(file) for name, file in (unchanged or {}).items()})
        return run

    @classmethod
    def resume(cls, warehouse: Warehouse, layer: str, run_id: str) -> "Run":
        """Resume a run, restoring its snapshot ID and table states from the ledger."""
        events_df = warehouse.ledger.events(layer).filter(F.col("run_id") == run_id)
        events = sorted(events_df.collect(), key=lambda event: event.event_id)
        if not events:
            raise NoInputError(f"there is no {layer} run {run_id}")
        if events[0].snapshot_id in warehouse.ledger.catalog(layer).expired:
            raise NoInputError(f"snapshot {events[0].snapshot_id} has expired")
        run = cls(
            warehouse, layer, events[0].snapshot_id, run_id, events[0].is_correction
        )
        loads = (
            TableLoad.from_event(event.asDict(True))
            for event in events
            if event.table_name
        )
        run.loads = {load.table_name: load for load in loads}
        run._open({})
        return run

    def is_loaded(self, table_name: str) -> bool:
        return table_name in self.loads and self.loads[table_name].status == LOADED

    def published_tables(self) -> dict[str, DataFrame]:
        """Return the snapshot's published tables, using earlier loads where this run has none."""
        return self.warehouse.snapshot(self.layer, self.snapshot_id)

    def stamped(self, df: DataFrame, source_table: str | None = None) -> DataFrame:
        return add_lineage_columns(
            df, self.snapshot_id, self.run_id, self.loaded_at, source_table
        )

    def write_and_audit(
        self,
        table_name: str,
        df: DataFrame,
        checks: Sequence[Check],
        gated: bool = True,
    ) -> TableLoad:
        """Stage a DataFrame returned by `stamped` and audit the written data without publishing it.

        A constraint violation fails the load. If `gated`, a failed error-level check rejects it.
        """
        staged = self.warehouse.stage(self.layer, table_name, self.snapshot_id, df)
        checks = with_duplicate_counts(staged.rows, checks)
        count_row, *check_rows = evaluate(
            staged.rows, table_name, [_ROW_COUNT_CHECK, *checks]
        ).collect()

        def format_failures(severity: str) -> str:
            failed = (
                row for row in check_rows if row.severity == severity and not row.passed
            )
            return ", ".join(f"{row.check_name} {row.details}" for row in failed)

        if violations := format_failures(CONSTRAINT):
            self.warehouse.discard(staged)
            return TableLoad(table_name, FAILED, message=f"breaks {violations}")
        results = [
            CheckResult.from_row(row)
            for row in check_rows
            if row.severity != CONSTRAINT
        ]
        if gated and (errors := format_failures(ERROR)):
            self.warehouse.discard(staged)
            return TableLoad(
                table_name, REJECTED, message=f"fails {errors}", checks=results
            )
        return TableLoad(
            table_name, LOADED, count_row.observed, folder=staged.folder, checks=results
        )

    def earlier_outcomes(self) -> dict[str, TableLoad]:
        """Return the latest loads of other snapshots, keyed by `basis`, excluding expired ones."""
        catalog = self.warehouse.ledger.catalog(self.layer)
        reusable_folders = {None, *catalog.folders_in_use()}
        return {
            event["basis"]: TableLoad.from_event(event)
            for event in catalog.audited.values()
            if event["snapshot_id"] != self.snapshot_id
            and event["folder"] in reusable_folders
        }

    def load_tables(
        self, table_names: Iterable[str], prepare: Callable[[str], TableLoad]
    ) -> None:
        """Load tables concurrently, skipping those this run has already loaded.

        A table is published by recording the result of `prepare` in the ledger. If `prepare`
        raises, that table is recorded as failed and the other loads continue.
        """
        table_names = list(table_names)
        pending = [name for name in table_names if not self.is_loaded(name)]
        self.skipped += [name for name in table_names if name not in pending]
        self.retried += [name for name in pending if name in self.loads]
        self._record(*({"table_name": name, "status": PENDING} for name in pending))

        def load_table(name: str) -> None:
            start_time = time.perf_counter()
            try:
                load = prepare(name)
            except Exception as error:
                logger.debug("%s.%s raised", self.layer, name, exc_info=True)
                load = TableLoad(name, FAILED, message=_format_error(error))
            self._commit(
                replace(load, duration_seconds=time.perf_counter() - start_time)
            )

        try:
            run_concurrently(self.warehouse.spark, load_table, pending)
        finally:
            self.warehouse.log.flush()

    def close(
        self,
        cross_table_df: DataFrame | None = None,
        alert_handlers: Iterable[AlertHandler] = (),
    ) -> RunSummary:
        """Record the run status and cross-table check results, and alert unless it succeeded."""
        rows = [] if cross_table_df is None else cross_table_df.collect()
        checks = [CheckResult.from_row(row) for row in rows]
        summary = RunSummary(
            self.run_id,
            self.layer,
            self.snapshot_id,
            self.loads,
            checks,
            self.skipped,
            self.retried,
        )
        outcome = {"outcome": summary.status, "message": summary.message}
        self._record(
            {"status": ENDED, **outcome, "checks": [asdict(check) for check in checks]}
        )
        self.warehouse.ledger.save_catalog(self.layer)
        self._log_failures(checks)
        message = f"run ended as {summary.status}"
        self._log(logging.INFO, logs.RUN_ENDED, message, status=summary.status)
        self.warehouse.log.flush()
        send_alert(summary, alert_handlers)
        return summary

    def _open(self, unchanged: Mapping[str, dict]) -> None:
        self._record({"status": STARTED, "unchanged": unchanged})
        self._log(
            logging.INFO,
            logs.RUN_STARTED,
            f"run started on snapshot {self.snapshot_id}",
        )

    def _commit(self, load: TableLoad) -> None:
        name = load.table_name
        replaced = load.folder and self.warehouse.published(
            self.layer, self.snapshot_id
        ).get(name)
        load = replace(load, rows_deleted=replaced.rows_inserted if replaced else 0)
        self._record(asdict(load) | {"loaded_at": self.loaded_at.isoformat()})
        self.loads[name] = load
        outcome = load.message or f"{load.rows_inserted} rows"
        self._log(
            logging.INFO if load.status == LOADED else logging.ERROR,
            logs.TABLE_LOAD,
            f"{name} {load.status} after {load.duration_seconds:.2f} s: {outcome}",
            table_name=name,
            status=load.status,
            rows_inserted=load.rows_inserted,
            duration_seconds=load.duration_seconds,
            cause=load.message,
        )
        self._log_failures(load.checks)

    def _log_failures(self, checks: Iterable[CheckResult]) -> None:
        for check in checks:
            if not check.passed:
                level = logging.ERROR if check.severity == ERROR else logging.WARNING
                message = f"{check.table_name} fails {check.check_name} {check.details}"
                self._log(level, logs.CHECK_FAILED, message, **asdict(check))

    def _log(self, level: int, event: str, message: str, **fields: object) -> None:
        context = {
            "layer": self.layer,
            "snapshot_id": self.snapshot_id,
            "run_id": self.run_id,
        }
        fields |= context | {
            "event": event,
            "delivery": self.warehouse.newest_snapshot(),
        }
        self.warehouse.log.write(logger, level, f"{self.layer}: {message}", **fields)

    def _record(self, *events: dict) -> None:
        tagged_events = [
            event | {"is_correction": self.is_correction} for event in events
        ]
        self.warehouse.ledger.record(
            self.layer, self.snapshot_id, self.run_id, tagged_events
        )


def _format_error(error: Exception) -> str:
    """Format an error and its causes as a single line without stack traces."""
    if isinstance(error, PythonException):
        return str(error).strip().splitlines()[-1]
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}".splitlines()[0]
    messages, cause = [], error.java_exception
    while cause is not None:
        messages.append((cause.getMessage() or cause.toString()).splitlines()[0])
        cause = cause.getCause()
    return " Caused by: ".join(dict.fromkeys(messages))
