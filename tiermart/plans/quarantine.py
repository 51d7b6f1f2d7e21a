"""Publish a delivery's valid rows and quarantine the rest with a rejection reason.

The silver build fails an entire table on a single invalid row. Use this job when the valid rows are
needed before the source can be fixed. A table's published and quarantined rows are written and
committed atomically, so they always reconcile with the delivery, even after a rerun.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from tiermart.model import LAYER_TABLES, SCREENED
from tiermart.operators.frames import union_tables, aggregate_by
from tiermart.operators.validity import PUBLISHED, rows_with_disposition
from tiermart.plans.alerts import AlertHandler
from tiermart.plans.outcomes import NoInputError, RunSummary, TableLoad
from tiermart.plans.run import Run
from tiermart.plans.silver import BronzeSource
from tiermart.quality.checks import WARNING, no_rows_where
from tiermart.storage.warehouse import Warehouse

_QUARANTINE_CONDITION = f"disposition != '{PUBLISHED}'"


def screen_snapshot(
    warehouse: Warehouse,
    snapshot_id: str | None = None,
    bronze: BronzeSource | None = None,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Publish or quarantine each bronze row as of a snapshot, defaulting to the latest."""
    bronze = bronze or warehouse
    snapshot_id = bronze.newest_snapshot() if snapshot_id is None else snapshot_id
    inputs = {} if snapshot_id is None else bronze.bronze_as_of(snapshot_id)
    if not inputs:
        raise NoInputError("bronze holds nothing to screen")
    tables = LAYER_TABLES[SCREENED]
    run = Run.start(warehouse, SCREENED, snapshot_id)

    def prepare_table(name: str) -> TableLoad:
        rows = rows_with_disposition(inputs[name].rows, tables[name])
        check = no_rows_where("nothing_quarantined", WARNING, _QUARANTINE_CONDITION)
        load = run.write_and_audit(name, run.stamped(rows), [check])
        return replace(load, sources={name: inputs[name].snapshot_id})

    run.load_tables([name for name in tables if name in inputs], prepare_table)
    return run.close(alert_handlers=alert_handlers)


def published_tables(warehouse: Warehouse, snapshot_id: str) -> dict[str, DataFrame]:
    """Return the valid typed rows of each screened table."""
    return {
        name: rows.filter(f"NOT {_QUARANTINE_CONDITION}").drop("disposition", "raw")
        for name, rows in warehouse.snapshot(SCREENED, snapshot_id).items()
    }


def quarantined_tables(warehouse: Warehouse, snapshot_id: str) -> dict[str, DataFrame]:
    """Return each table's quarantined rows with their raw source values and `disposition`."""
    return {
        name: rows.filter(_QUARANTINE_CONDITION).select(
            "raw.*", "disposition", "_snapshot_id", "_run_id"
        )
        for name, rows in warehouse.snapshot(SCREENED, snapshot_id).items()
    }


def disposition_counts(warehouse: Warehouse, snapshot_id: str) -> DataFrame:
    """Count the stored rows of each screened table by disposition."""
    dispositions = union_tables(
        warehouse.snapshot(SCREENED, snapshot_id), "disposition"
    )
    return aggregate_by(
        dispositions, ["table_name", "disposition"], row_count="count(*)"
    )
