"""Build the gold star schema from a silver snapshot."""

from collections.abc import Collection, Iterable
from dataclasses import replace

from tiermart.functions.ids import pack_ids, unpack_ids
from tiermart.model import GOLD, GOLD_TABLES, PACKED_IDS, SILVER, Tables
from tiermart.plans.alerts import AlertHandler
from tiermart.plans.outcomes import NoInputError, RunSummary, TableLoad
from tiermart.plans.run import Run
from tiermart.quality import rules
from tiermart.storage.catalog import LOADED
from tiermart.storage.warehouse import Warehouse
from tiermart.transforms.gold import STAR_SCHEMA


def latest_good_snapshot(warehouse: Warehouse, layer: str) -> str:
    """Return the snapshot of the layer's last-started run that finished with no failed tables."""
    good_snapshots = warehouse.ledger.catalog(layer).good_snapshots
    if not good_snapshots:
        raise NoInputError(f"no {layer} run has succeeded yet")
    return good_snapshots[-1]


def build_gold(
    warehouse: Warehouse,
    snapshot_id: str | None = None,
    run_id: str | None = None,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Build gold for a snapshot, defaulting to that of the latest successful silver run."""
    if snapshot_id is None:
        snapshot_id = latest_good_snapshot(warehouse, SILVER)
    if snapshot_id in warehouse.ledger.catalog(SILVER).expired:
        raise NoInputError(f"the silver tables of snapshot {snapshot_id} have expired")
    run = Run.start(warehouse, GOLD, snapshot_id, run_id)
    return complete_gold(run, GOLD_TABLES, alert_handlers)


def resume_gold(
    warehouse: Warehouse, run_id: str, alert_handlers: Iterable[AlertHandler] = ()
) -> RunSummary:
    """Resume an interrupted or failed run under the same ID, skipping tables it already loaded."""
    return complete_gold(
        Run.resume(warehouse, GOLD, run_id), GOLD_TABLES, alert_handlers
    )


def prepare_gold_table(run: Run, silver: Tables, name: str) -> TableLoad:
    """Write and audit one table. For the shared date dimension, only insert missing dates."""
    table = GOLD_TABLES[name]
    id_columns = PACKED_IDS.get(name, ())
    packed_sources = {
        source: pack_ids(silver[source], id_columns) for source in table.sources
    }
    rows = unpack_ids(STAR_SCHEMA[name](packed_sources), id_columns)
    if name == "dim_dates":
        return TableLoad(
            name, LOADED, run.warehouse.calendar.insert_if_absent(rows).count()
        )
    checks = [*rules.load_constraints(table), *rules.key_checks(table)]
    return run.write_and_audit(name, run.stamped(rows), checks)


def complete_gold(
    run: Run, table_names: Collection[str], alert_handlers: Iterable[AlertHandler]
) -> RunSummary:
    """Load the given tables, run cross-table checks if the fact table loaded, and close the run.

    If the previously built snapshot read the same silver files for a table, its rows and check
    results are reused. Rebuilding the same snapshot recomputes everything.
    """
    silver = run.warehouse.snapshot(SILVER, run.snapshot_id)
    published = run.warehouse.published(SILVER, run.snapshot_id)
    folders = {name: load.folder for name, load in published.items()}
    is_rebuild = not run.is_correction and run.warehouse.published(
        GOLD, run.snapshot_id
    )
    previous_loads = {} if is_rebuild else run.earlier_outcomes()

    def prepare_table(name: str) -> TableLoad:
        sources = GOLD_TABLES[name].sources
        cache_key = (
            None if name == "dim_dates" else repr([name, *map(folders.get, sources)])
        )
        load = previous_loads.get(cache_key) or prepare_gold_table(run, silver, name)
        return replace(
            load, sources=dict.fromkeys(sources, run.snapshot_id), basis=cache_key
        )

    # Load dimensions first so readers never see a fact row before the rows it references.
    run.load_tables(
        [name for name in table_names if name != rules.FACT_TABLE_NAME], prepare_table
    )
    run.load_tables(
        [name for name in table_names if name == rules.FACT_TABLE_NAME], prepare_table
    )
    if not run.is_loaded(rules.FACT_TABLE_NAME):
        return run.close(alert_handlers=alert_handlers)
    gold = run.published_tables()
    ratio_results = rules.gold_ratio_results(
        rules.gold_and_source_row_counts(gold, silver)
    )
    return run.close(
        rules.gold_cross_results(gold, silver).unionByName(ratio_results),
        alert_handlers,
    )
