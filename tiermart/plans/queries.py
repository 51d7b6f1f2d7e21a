"""Backfills that build a scratch warehouse from a folder of raw tables and report the results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import BRONZE, GOLD, LAYER_TABLES, SCREENED, SILVER
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.plans.bronze import import_history
from tiermart.plans.gold import build_gold
from tiermart.plans.outcomes import NoInputError, RunSummary
from tiermart.plans.quarantine import disposition_counts, screen_snapshot
from tiermart.plans.reports import stored_table_stats
from tiermart.plans.retention import expire_snapshots
from tiermart.plans.run import Run
from tiermart.plans.silver import build_silver, load_silver_tables
from tiermart.sources.raw import RawTables
from tiermart.storage.catalog import FAILED
from tiermart.storage.scratch import materialize, scratch_folder
from tiermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse scoped to the Spark session."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def backfill_silver(
    warehouse: Warehouse, raw: RawTables | None = None
) -> list[RunSummary]:
    """Build silver for every snapshot, oldest first, skipping any with a missing input table.

    If `raw` is omitted, read from the warehouse's bronze layer.
    """
    summaries = []
    for snapshot_id in (
        raw.snapshots if raw else list(warehouse.ledger.catalog(BRONZE).reads)
    ):
        try:
            summaries.append(build_silver(warehouse, snapshot_id, bronze=raw))
        except NoInputError as error:
            logger.warning("snapshot refused: %s", error)
    return summaries


def backfill_gold(
    warehouse: Warehouse, silver_runs: list[RunSummary]
) -> list[RunSummary]:
    """Build gold for the snapshot of each silver run that did not fail."""
    return [
        build_gold(warehouse, run.snapshot_id)
        for run in silver_runs
        if run.status != FAILED
    ]


def build_warehouse_from_raw(raw: RawTables) -> Warehouse:
    """Create a scratch warehouse, import all versions into bronze, and backfill silver and gold."""
    warehouse = create_scratch_warehouse(raw.spark)
    import_history(warehouse, raw)
    backfill_gold(warehouse, backfill_silver(warehouse))
    return warehouse


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for every snapshot and return the table loads recorded in the ledger."""
    warehouse = create_scratch_warehouse(spark)
    backfill_silver(warehouse, RawTables(spark, data_dir))
    return warehouse.ledger.table_loads(SILVER).selectExpr(
        "snapshot_id",
        "table_name",
        "sources[table_name] AS source_snapshot_id",
        "status",
        "rows_inserted",
        "run_status",
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold for every snapshot whose silver run does not fail, and return the table loads."""
    warehouse = create_scratch_warehouse(spark)
    backfill_gold(warehouse, backfill_silver(warehouse, RawTables(spark, data_dir)))
    loads = warehouse.ledger.table_loads(GOLD)
    return loads.select(
        "snapshot_id", "table_name", "status", "rows_inserted", "run_status"
    )


def silver_quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current valid rows, quarantine the others, and count both by disposition."""
    raw = RawTables(spark, data_dir, LAYER_TABLES[SCREENED])
    if not raw.snapshots:
        return create_local_df(
            spark, [], "table_name string, disposition string, row_count bigint"
        )
    warehouse = create_scratch_warehouse(spark)
    run = screen_snapshot(warehouse, bronze=raw)
    if run.status == FAILED:
        raise RuntimeError(
            f"screening did not finish, so counts would be partial: {run.message}"
        )
    return disposition_counts(warehouse, run.snapshot_id)


def atomic_table_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit silver orders for every snapshot and report what each commit exposes to readers.

    A successful load publishes its rows, lineage and check results atomically. A failed load
    publishes none of them, even though its rows were written before the audit.
    """
    raw = RawTables(spark, data_dir, ["orders"])
    warehouse = create_scratch_warehouse(spark)
    for snapshot_id in raw.snapshots:
        run = Run.start(warehouse, SILVER, snapshot_id)
        load_silver_tables(run, raw.bronze_as_of(snapshot_id), ["orders"])
        run.close()

    ledger = warehouse.ledger
    visible_outputs = {
        "rows_visible": warehouse.table(SILVER, "orders").selectExpr(
            "_run_id AS run_id"
        ),
        "lineage_edges": ledger.lineage(),
        "check_results": ledger.check_events(),
    }
    commits = ledger.table_loads(SILVER)
    for name, rows in visible_outputs.items():
        commits = commits.join(
            aggregate_by(rows, ["run_id"], **{name: "count(*)"}), "run_id", "left"
        )
    return commits.selectExpr(
        "snapshot_id",
        "table_name",
        "status",
        "rows_inserted",
        *(f"coalesce({name}, 0) AS {name}" for name in visible_outputs),
    )


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, expire old snapshots, and report row counts before and after."""
    warehouse = build_warehouse_from_raw(RawTables(spark, data_dir))
    join_keys = ["layer", "table_name", "snapshot_id"]
    counts_before = stored_table_stats(warehouse).selectExpr(
        *join_keys, "row_count AS rows_before"
    )
    counts_before = materialize(counts_before, "stored-rows")
    schema = "layer string, table_name string, snapshot_id string, action string"
    decisions = create_local_df(spark, expire_snapshots(warehouse).decisions, schema)
    joined = decisions.join(counts_before, join_keys).join(
        stored_table_stats(warehouse), join_keys, "left"
    )
    return joined.selectExpr(
        *join_keys, "action", "rows_before", "coalesce(row_count, 0) AS rows_after"
    )
