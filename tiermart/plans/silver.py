"""Build the eight typed silver tables from bronze, publishing only those that pass validation."""

from collections.abc import Iterable
from dataclasses import replace
from typing import Protocol

from tiermart.model import BRONZE, SILVER, SILVER_TABLES, SOURCE_TABLES
from tiermart.plans.alerts import AlertHandler
from tiermart.plans.outcomes import NoInputError, RunSummary, TableLoad
from tiermart.plans.run import Run
from tiermart.quality import rules
from tiermart.sources.raw import BronzeInput
from tiermart.storage.warehouse import Warehouse
from tiermart.transforms.silver import build_silver_candidate


class BronzeSource(Protocol):
    """A source of bronze tables: a `Warehouse` or externally loaded `RawTables`."""

    def newest_snapshot(self) -> str | None: ...

    def bronze_as_of(self, snapshot_id: str) -> dict[str, BronzeInput]: ...


def build_silver(
    warehouse: Warehouse,
    snapshot_id: str | None = None,
    run_id: str | None = None,
    bronze: BronzeSource | None = None,
    min_geolocation_ratio: float = rules.MIN_GEOLOCATION_RATIO,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Build the silver layer, defaulting to the latest snapshot and the warehouse's bronze data."""
    bronze = bronze or warehouse
    snapshot_id = bronze.newest_snapshot() if snapshot_id is None else snapshot_id
    inputs = bronze_inputs(bronze, snapshot_id)
    run = Run.start(warehouse, SILVER, snapshot_id, run_id)
    load_silver_tables(run, inputs, SILVER_TABLES, min_geolocation_ratio)
    return finalize_silver(run, alert_handlers)


def resume_silver(
    warehouse: Warehouse,
    run_id: str,
    bronze: BronzeSource | None = None,
    min_geolocation_ratio: float = rules.MIN_GEOLOCATION_RATIO,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Resume an interrupted or failed run under the same ID, skipping tables it already loaded."""
    run = Run.resume(warehouse, SILVER, run_id)
    inputs = bronze_inputs(bronze or warehouse, run.snapshot_id)
    load_silver_tables(run, inputs, SILVER_TABLES, min_geolocation_ratio)
    return finalize_silver(run, alert_handlers)


def bronze_inputs(
    bronze: BronzeSource, snapshot_id: str | None
) -> dict[str, BronzeInput]:
    """Return all nine bronze tables as of a snapshot, or raise `NoInputError` if any is missing."""
    if snapshot_id is None:
        raise NoInputError("bronze holds no snapshot")
    inputs = bronze.bronze_as_of(snapshot_id)
    if not inputs:
        raise NoInputError(f"snapshot {snapshot_id} was never loaded, or has expired")
    if missing := [name for name in SOURCE_TABLES if name not in inputs]:
        raise NoInputError(
            f"as of snapshot {snapshot_id}, bronze lacks {', '.join(missing)}"
        )
    return inputs


def load_silver_tables(
    run: Run,
    inputs: dict[str, BronzeInput],
    table_names: Iterable[str],
    min_geolocation_ratio: float = rules.MIN_GEOLOCATION_RATIO,
) -> None:
    """Load the given tables in an active run. Rows are never dropped to pass validation.

    If the previously built snapshot used the same source versions for a table, its data and check
    results are reused without a scan. Rebuilding the same snapshot recomputes everything.
    """
    bronze = {name: source.rows for name, source in inputs.items()}
    prior_loads = run.earlier_outcomes()

    def build_table(name: str) -> TableLoad:
        checks = [
            *rules.load_constraints(SILVER_TABLES[name]),
            *rules.silver_table_checks(
                name, inputs[name].row_count, min_geolocation_ratio
            ),
        ]
        df = run.stamped(build_silver_candidate(name, bronze), f"{BRONZE}.{name}")
        return run.write_and_audit(name, df, checks)

    def reuse_or_build_table(name: str) -> TableLoad:
        sources = {source: inputs[source] for source in SILVER_TABLES[name].sources}
        content_keys = [source.content_key for source in sources.values()]
        cache_key = (
            repr([name, *content_keys, min_geolocation_ratio])
            if all(content_keys)
            else None
        )
        lineage = {table: source.snapshot_id for table, source in sources.items()}
        return replace(
            prior_loads.get(cache_key) or build_table(name),
            sources=lineage,
            basis=cache_key,
        )

    run.load_tables(table_names, reuse_or_build_table)


def finalize_silver(run: Run, alert_handlers: Iterable[AlertHandler]) -> RunSummary:
    """Close a run, evaluating the cross-table checks if it loaded any table."""
    if not any(map(run.is_loaded, SILVER_TABLES)):
        return run.close(alert_handlers=alert_handlers)
    return run.close(rules.silver_cross_results(run.published_tables()), alert_handlers)
