"""Run and table load states, derived from a log with duplicate and late-arriving events."""

from pyspark.sql import DataFrame

from tiermart.model import GOLD, LAYER_TABLES, SILVER
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.operators.picks import first_per_key, last_per_key
from tiermart.quality.checks import ERROR
from tiermart.quality.results import latest_results
from tiermart.storage.catalog import (
    ENDED,
    FAILED,
    LOADED,
    PENDING,
    REJECTED,
    STARTED,
    SUCCESS,
    SUCCESS_WITH_WARNINGS,
)

_LOAD_KEY = ["run_id", "table_name"]
_EVENT_ORDER = ["event_time", "event_id"]


def get_latest_events(load_events: DataFrame, **aggregates: str) -> DataFrame:
    """Return the latest event per run and table. Run-level events have a null `table_name`."""
    return last_per_key(load_events, _LOAD_KEY, _EVENT_ORDER, **aggregates)


def get_table_states(load_events: DataFrame) -> DataFrame:
    """Return the latest event for each table load, without the `message` column."""
    return get_latest_events(
        load_events.filter("table_name IS NOT NULL").drop("message")
    )


def get_run_states(events: DataFrame, **aggregates: str) -> DataFrame:
    """Return the layer, snapshot and status of each run's latest event, plus `aggregates`.

    Both run-level and table-level events are considered.
    """
    latest_expr = f"max(struct({', '.join(_EVENT_ORDER)}, layer, snapshot_id, status))"
    runs = aggregate_by(events, ["run_id"], latest=latest_expr, **aggregates)
    return runs.select(
        "run_id", "latest.layer", "latest.snapshot_id", "latest.status", *aggregates
    )


def _table_has_status(status: str) -> str:
    return f"table_name IS NOT NULL AND status = '{status}'"


def build_load_ledger(load_events: DataFrame) -> DataFrame:
    """Return the current state and completed attempt count of every run and table load."""
    terminal_event_id = f"if(status IN ('{STARTED}', '{PENDING}'), NULL, event_id)"
    states = get_latest_events(
        load_events,
        opened_at="min(event_time)",
        attempts=f"count(DISTINCT {terminal_event_id})",
    )
    return states.selectExpr(
        *_LOAD_KEY,
        "snapshot_id",
        "layer",
        "status",
        "rows_inserted",
        "message",
        "opened_at",
        "event_time AS updated_at",
        "attempts",
    )


def find_pending_tables(load_events: DataFrame) -> DataFrame:
    """Find the tables that each silver or gold run would need to load if resumed."""
    # The table list is small and fixed by the data model, so it is safe to broadcast.
    expected = create_local_df(
        load_events.sparkSession,
        [(layer, name) for layer in (SILVER, GOLD) for name in LAYER_TABLES[layer]],
        "layer string, table_name string",
    )
    attempted = get_table_states(load_events).selectExpr(
        *_LOAD_KEY, "status AS last_status"
    )
    return (
        get_run_states(load_events)
        .join(expected.hint("broadcast"), "layer")
        .join(attempted, _LOAD_KEY, "left")
        .filter(f"NOT last_status <=> '{LOADED}'")
        .select(*_LOAD_KEY, "layer", "snapshot_id", "last_status")
    )


def compute_run_outcomes(load_events: DataFrame, check_events: DataFrame) -> DataFrame:
    """Compute each run's table counts, overall status and alert flag.

    Failed error-severity checks and cast failures affect the status; other warnings are only stored.
    """
    runs = get_run_states(
        get_latest_events(load_events.drop("message")),
        tables_loaded=f"int(count_if({_table_has_status(LOADED)}))",
        total_rows=f"coalesce(sum(rows_inserted) FILTER (WHERE {_table_has_status(LOADED)}), 0)",
        failed=f"sort_array(collect_list(table_name) FILTER (WHERE {_table_has_status(FAILED)}))",
        rejected=f"sort_array(collect_list(table_name) FILTER (WHERE {_table_has_status(REJECTED)}))",
    )
    failed_checks = latest_results(check_events.drop("details")).filter(
        f"NOT passed AND (severity = '{ERROR}' OR startswith(check_name, 'cast_nulls_'))"
    )
    status_expr = (
        f"CASE WHEN status != '{ENDED}' THEN '{STARTED}' WHEN size(failed) > 0 THEN '{FAILED}' "
        f"WHEN size(rejected) > 0 OR failures > 0 THEN '{SUCCESS_WITH_WARNINGS}' "
        f"ELSE '{SUCCESS}' END"
    )
    return (
        runs.join(
            aggregate_by(failed_checks, ["run_id"], failures="count(*)"),
            "run_id",
            "left",
        )
        .selectExpr(
            "run_id",
            "layer",
            "tables_loaded",
            "size(failed) AS tables_failed",
            "size(rejected) AS tables_rejected",
            "total_rows",
            "int(coalesce(failures, 0)) AS failed_checks",
            f"{status_expr} AS status",
            "CASE WHEN size(failed) > 0 THEN array_join(failed, ',') "
            "WHEN size(rejected) > 0 THEN array_join(rejected, ',') END AS problem_tables",
        )
        .selectExpr("*", f"status IN ('{FAILED}', '{SUCCESS_WITH_WARNINGS}') AS alert")
    )


def get_latest_successful_runs(load_events: DataFrame) -> DataFrame:
    """Return each layer's most recently started run that ended without a failed table."""
    runs = get_run_states(
        get_latest_events(load_events.drop("message"), opened_at="min(event_time)"),
        start_time="min(opened_at)",
        has_failure=f"some({_table_has_status(FAILED)})",
    )
    successful_runs = runs.filter(f"status = '{ENDED}' AND NOT has_failure")
    return first_per_key(
        successful_runs.select("layer", "run_id", "snapshot_id", "start_time"),
        ["layer"],
        ["-unix_micros(start_time)", "run_id"],
    )
