"""Correct a historical bronze version and rebuild only its downstream tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiermart.model import BRONZE, GOLD, LAYER_TABLES, SILVER
from tiermart.plans.alerts import AlertHandler
from tiermart.plans.bronze import replace_tables
from tiermart.plans.gold import complete_gold
from tiermart.plans.outcomes import NoInputError, RunSummary
from tiermart.plans.run import Run
from tiermart.plans.silver import bronze_inputs, finalize_silver, load_silver_tables
from tiermart.quality.rules import MIN_GEOLOCATION_RATIO
from tiermart.storage.catalog import LOADED
from tiermart.storage.warehouse import Warehouse


def correct_bronze(
    warehouse: Warehouse,
    name: str,
    snapshot_id: str,
    rows: DataFrame,
    min_geolocation_ratio: float = MIN_GEOLOCATION_RATIO,
    alert_handlers: Sequence[AlertHandler] = (),
) -> list[RunSummary]:
    """Replace one bronze table version with `rows`, and return that run and its downstream runs.

    Each snapshot that references the version gets a silver run, plus a gold run if gold was built
    for it, covering only the downstream tables. The usual checks apply, and a table that fails
    keeps its previous rows. Snapshot order and gold's fallback snapshot are unchanged.
    """
    bronze, silver, gold = map(warehouse.ledger.catalog, (BRONZE, SILVER, GOLD))
    if name not in bronze.published.get(snapshot_id, {}):
        raise NoInputError(f"bronze has no version {snapshot_id} of {name}")
    runs = [replace_tables(warehouse, snapshot_id, {name: rows}, alert_handlers)]
    folder = runs[0].loads[name].folder
    affected_snapshot_ids = [
        candidate_id
        for candidate_id, loads in bronze.reads.items()
        if name in loads and loads[name].folder == folder
    ]
    for affected_id in affected_snapshot_ids:
        if affected_id not in silver.attempted or affected_id in (
            *bronze.expired,
            *silver.expired,
        ):
            continue
        inputs = bronze_inputs(warehouse, affected_id)
        run = Run.start(warehouse, SILVER, affected_id, is_correction=True)
        load_silver_tables(
            run, inputs, _dependent_tables(SILVER, [name]), min_geolocation_ratio
        )
        runs.append(finalize_silver(run, alert_handlers))
        stale_tables = _dependent_tables(GOLD, runs[-1].tables(LOADED))
        if (
            stale_tables
            and affected_id in gold.attempted
            and affected_id not in gold.expired
        ):
            run = Run.start(warehouse, GOLD, affected_id, is_correction=True)
            runs.append(complete_gold(run, stale_tables, alert_handlers))
    return runs


def _dependent_tables(layer: str, sources: Sequence[str]) -> list[str]:
    tables = LAYER_TABLES[layer].values()
    return [table.name for table in tables if set(table.sources) & set(sources)]
