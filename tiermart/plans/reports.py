"""DataFrame reports on completed runs, log events and stored tables."""

from collections.abc import Iterable
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.measures import sum_money
from tiermart.model import BRONZE, GOLD, LAYER_TABLES, SILVER
from tiermart.operators.frames import (
    create_local_df,
    aggregate_by,
    count_table_rows,
    union_all,
)
from tiermart.plans.outcomes import RunSummary
from tiermart.quality.checks import ERROR
from tiermart.storage.logs import CHECK_FAILED, TABLE_LOAD
from tiermart.storage.warehouse import Warehouse

_REVENUE_TABLES = {(SILVER, "order_items"), (GOLD, "fact_order_items")}


def run_report(spark: SparkSession, runs: Iterable[RunSummary]) -> DataFrame:
    """Return one row of summary metrics per run."""
    return create_local_df(
        spark,
        [list(run.figures().values()) for run in runs],
        "run_id string, layer string, snapshot_id string, status string, tables_loaded int, "
        "tables_failed int, tables_rejected int, total_rows bigint, failed_checks int, "
        "message string",
    )


def table_report(spark: SparkSession, runs: Iterable[RunSummary]) -> DataFrame:
    """Return one row per run and layer table, marking tables with no load as skipped or missing."""
    rows = []
    for run in runs:
        for name in LAYER_TABLES[run.layer]:
            if load := run.loads.get(name):
                outcome = load.status, load.rows_inserted, len(load.failed_checks)
            else:
                outcome = "skipped" if name in run.skipped else "missing", 0, 0
            rows.append((run.snapshot_id, name, run.action(name), *outcome, run.status))
    return create_local_df(
        spark,
        rows,
        "snapshot_id string, table_name string, action string, status string, "
        "rows_inserted bigint, failed_checks int, run_status string",
    )


def verified_table_report(warehouse: Warehouse, run: RunSummary) -> DataFrame:
    """Return a run's `table_report` with the current published row counts as `rows_stored`."""
    counts_df = count_table_rows(warehouse.snapshot(run.layer, run.snapshot_id))
    report_df = table_report(warehouse.spark, [run]).join(
        counts_df, "table_name", "left"
    )
    return report_df.selectExpr("*", "coalesce(row_count, 0) AS rows_stored").drop(
        "row_count"
    )


def load_report(log_df: DataFrame) -> DataFrame:
    """Report each table load's outcome, duration and failed checks using only the log.

    `failed_checks` lists failed error-level and cast checks, including cross-table checks.
    """
    is_error_or_cast = f"severity = '{ERROR}' OR startswith(check_name, 'cast_nulls_')"
    include = f"event = '{CHECK_FAILED}' AND ({is_error_or_cast})"
    outcome_sql = (
        "struct(delivery, status, rows_inserted, duration_seconds, cause AS message)"
    )
    loads_df = aggregate_by(
        log_df.filter("table_name IS NOT NULL"),
        ["run_id", "layer", "snapshot_id", "table_name"],
        outcome=f"max_by({outcome_sql}, timestamp) FILTER (WHERE event = '{TABLE_LOAD}')",
        failed_checks=f"array_join(sort_array(collect_set(if({include}, check_name, NULL))), ',')",
    )
    return loads_df.filter("outcome IS NOT NULL").selectExpr(
        "* EXCEPT (outcome)", "outcome.*"
    )


def content_report(warehouse: Warehouse, run: RunSummary) -> DataFrame:
    """Report each load of a bronze run with control totals to reconcile against the source."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        columns = LAYER_TABLES[BRONZE][name].source_columns
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows_stored",
            " + ".join(f"count_if({column} IS NULL)" for column in columns)
            + " AS null_values",
            f"coalesce(sum(length(concat_ws('', {', '.join(columns)}))), 0) AS total_chars",
        )

    totals_df = union_all(
        starmap(compute_totals, warehouse.snapshot(BRONZE, run.snapshot_id).items())
    )
    outcomes = [(name, load.status, load.message) for name, load in run.loads.items()]
    loads_df = create_local_df(
        warehouse.spark, outcomes, "table_name string, status string, message string"
    )
    return loads_df.join(totals_df, "table_name").selectExpr(
        "* EXCEPT (message)", "message"
    )


def stored_table_stats(
    warehouse: Warehouse, layers: Iterable[str] = (BRONZE, SILVER, GOLD)
) -> DataFrame:
    """Return the stored `row_count` and, if applicable, `revenue` per layer, table and snapshot."""
    table_dfs = (
        warehouse.table(layer, name).selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "_snapshot_id AS snapshot_id",
            f"{'price + freight_value' if (layer, name) in _REVENUE_TABLES else 'NULL'} AS amount",
        )
        for layer in layers
        for name in LAYER_TABLES[layer]
        if name != "dim_dates"
    )
    return aggregate_by(
        union_all(table_dfs),
        ["layer", "table_name", "snapshot_id"],
        row_count="count(*)",
        revenue=sum_money("amount"),
    )


def correction_report(warehouse: Warehouse, runs: Iterable[RunSummary]) -> DataFrame:
    """Report stats for each attempted silver and gold table, and whether `runs` rebuilt it."""
    loads_df = warehouse.ledger.table_loads().filter(F.col("layer").isin(SILVER, GOLD))
    loads_df = loads_df.withColumn(
        "rebuilt", F.col("run_id").isin([run.run_id for run in runs])
    )
    join_keys = ["layer", "table_name", "snapshot_id"]
    lineage_rows = [
        (SILVER, name, snapshot_id, load.snapshot_id)
        for snapshot_id, inputs in warehouse.ledger.catalog(BRONZE).reads.items()
        for name, load in inputs.items()
    ]
    schema = (
        "layer string, table_name string, snapshot_id string, source_snapshot_id string"
    )
    return (
        aggregate_by(
            loads_df.filter("table_name != 'dim_dates'"),
            join_keys,
            rebuilt="some(rebuilt)",
        )
        .join(create_local_df(warehouse.spark, lineage_rows, schema), join_keys, "left")
        .join(stored_table_stats(warehouse, [SILVER, GOLD]), join_keys, "left")
        .select(
            "snapshot_id",
            "table_name",
            "rebuilt",
            "source_snapshot_id",
            F.coalesce("row_count", F.lit(0)).alias("rows_stored"),
            "revenue",
            F.col("snapshot_id")
            .eqNullSafe(warehouse.newest_snapshot())
            .alias("is_newest"),
        )
    )
