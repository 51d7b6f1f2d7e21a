"""Result types for quality checks, table loads and runs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Row

from tiermart.quality.checks import ERROR
from tiermart.sources.manifest import DeliveredTable
from tiermart.storage.catalog import (
    FAILED,
    LOADED,
    REJECTED,
    SUCCESS,
    SUCCESS_WITH_WARNINGS,
)


class NoInputError(LookupError):
    """Raised before a run starts when a layer has no usable input."""


@dataclass(frozen=True)
class CheckResult:
    """The result of one data quality check. `details` is a JSON object."""

    table_name: str
    check_name: str
    severity: str
    passed: bool
    details: str

    @classmethod
    def from_row(cls, row: Row) -> "CheckResult":
        return cls(
            row.table_name, row.check_name, row.severity, row.passed, row.details
        )


@dataclass(frozen=True)
class TableLoad:
    """One attempt to load a table. `sources` maps each source table to the snapshot that was read.

    `basis` is a cache key: attempts that share it have the same input rows, rules and result.
    """

    table_name: str
    status: str
    rows_inserted: int = 0
    rows_deleted: int = 0
    message: str | None = None
    folder: str | None = None
    checks: list[CheckResult] = field(default_factory=list)
    sources: dict[str, str] = field(default_factory=dict)
    file: DeliveredTable | None = None
    basis: str | None = None
    duration_seconds: float | None = None

    @classmethod
    def from_event(cls, event: Mapping) -> "TableLoad":
        return cls(
            event["table_name"],
            event["status"],
            event["rows_inserted"] or 0,
            event["rows_deleted"] or 0,
            event["message"],
            event["folder"],
            [CheckResult(**check) for check in event["checks"] or []],
            event["sources"] or {},
            duration_seconds=event["duration_seconds"],
        )

    @property
    def net_rows(self) -> int:
        return self.rows_inserted - self.rows_deleted

    @property
    def failed_checks(self) -> list[CheckResult]:
        return [check for check in self.checks if not check.passed]


@dataclass(frozen=True)
class RunSummary:
    """The summary of a finished run.

    `skipped` lists the tables that needed no work: those with unchanged files, which have no entry
    in `loads`, or those a resumed run had already loaded, which keep their entry. `retried` lists
    the tables that a resumed run had previously attempted without success.
    """

    run_id: str
    layer: str
    snapshot_id: str
    loads: dict[str, TableLoad]
    cross_checks: list[CheckResult]
    skipped: list[str]
    retried: list[str]

    def tables(self, status: str) -> list[str]:
        return sorted(
            name for name, load in self.loads.items() if load.status == status
        )

    def action(self, table_name: str) -> str:
        """Return the action taken for a table: skipped, retried or started."""
        if table_name in self.skipped:
            return "skipped"
        return "retried" if table_name in self.retried else "started"

    @property
    def tables_loaded(self) -> int:
        return len(self.tables(LOADED))

    @property
    def tables_failed(self) -> int:
        return len(self.tables(FAILED))

    @property
    def tables_rejected(self) -> int:
        return len(self.tables(REJECTED))

    @property
    def total_rows(self) -> int:
        return sum(load.rows_inserted for load in self.loads.values())

    @property
    def failed_checks(self) -> list[CheckResult]:
        """The failed checks that affect the run status. Cross-table warnings are only recorded."""
        per_table = [
            check for load in self.loads.values() for check in load.failed_checks
        ]
        return per_table + [
            c for c in self.cross_checks if c.severity == ERROR and not c.passed
        ]

    @property
    def status(self) -> str:
        if self.tables_failed:
            return FAILED
        return SUCCESS_WITH_WARNINGS if self.failed_checks else SUCCESS

    @property
    def message(self) -> str | None:
        """The error messages for failed tables, or for rejected tables if none failed."""
        table_names = self.tables(FAILED) or self.tables(REJECTED)
        return (
            "; ".join(f"{name}: {self.loads[name].message}" for name in table_names)
            or None
        )

    def figures(self) -> dict:
        """Return the run's metadata and metrics as a plain dict for logs and reports."""
        return {
            "run_id": self.run_id,
            "layer": self.layer,
            "snapshot_id": self.snapshot_id,
            "status": self.status,
            "tables_loaded": self.tables_loaded,
            "tables_failed": self.tables_failed,
            "tables_rejected": self.tables_rejected,
            "total_rows": self.total_rows,
            "failed_checks": len(self.failed_checks),
            "message": self.message,
        }
