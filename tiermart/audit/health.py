"""Warehouse health reports: freshness, load durations and downstream impact of failed checks."""

from pyspark.sql import DataFrame

from tiermart.audit.deliveries import lineage_edges
from tiermart.audit.runs import get_latest_events, get_table_states
from tiermart.functions.measures import year_month
from tiermart.model import BRONZE, GOLD, SILVER
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import last_per_key
from tiermart.quality.checks import ERROR
from tiermart.quality.results import latest_results
from tiermart.storage.catalog import FAILED, LOADED, PENDING, REJECTED
from tiermart.storage.scratch import materialize

_TABLE_KEY = ["layer", "table_name"]


def compute_table_freshness(load_events: DataFrame) -> DataFrame:
    """Return each table's last successful load, its age and later failed or rejected load count.

    Age is measured relative to the latest event in the log.
    """
    states = get_table_states(load_events)
    loaded_event_expr = (
        f"if(status = '{LOADED}', struct(event_time, event_id, snapshot_id), NULL)"
    )
    last_loads = aggregate_by(states, _TABLE_KEY, last=f"max({loaded_event_expr})")
    is_after_last_load = (
        "last IS NULL OR (event_time, event_id) > (last.event_time, last.event_id)"
    )
    table_stats = aggregate_by(
        lookup_join(states, last_loads, _TABLE_KEY),
        [
            *_TABLE_KEY,
            "last.snapshot_id AS snapshot_id",
            "last.event_time AS loaded_at",
        ],
        refusals_since=f"count_if(status IN ('{FAILED}', '{REJECTED}') AND ({is_after_last_load}))",
    )
    max_event_time = load_events.selectExpr("max(event_time)").scalar()
    return table_stats.withColumn("log_end", max_event_time).selectExpr(
        *table_stats.columns,
        "(unix_micros(log_end) - unix_micros(loaded_at)) / 3.6e9 AS age_hours",
    )


def compute_load_durations(load_events: DataFrame) -> DataFrame:
    """Aggregate the duration and throughput of successful loads by month and table.

    Duration is measured from the start of each load's latest attempt.
    """
    start_time_expr = f"max(if(status = '{PENDING}', event_time, NULL))"
    loads = get_latest_events(
        load_events.drop("message"), began_at=start_time_expr
    ).filter(f"table_name IS NOT NULL AND status = '{LOADED}' AND began_at IS NOT NULL")
    return aggregate_by(
        loads.selectExpr(
            "*", "(unix_micros(event_time) - unix_micros(began_at)) / 1e6 AS seconds"
        ),
        [f"{year_month('event_time')} AS year_month", *_TABLE_KEY],
        loads="count(*)",
        avg_seconds="avg(seconds)",
        max_seconds="max(seconds)",
        rows_per_second="try_divide("
        "sum(rows_inserted), sum(seconds) FILTER (WHERE rows_inserted IS NOT NULL))",
    )


def find_tainted_loads(
    load_events: DataFrame, check_events: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return published silver and gold tables downstream of a file that failed a bronze check.

    Bronze checks are non-blocking and later snapshots reuse unchanged files, so one truncated
    export can affect many loads. Only error-severity failures from a file's latest load count.
    """
    bronze_key = ["bronze_table", "bronze_snapshot_id"]
    bronze_loads = get_table_states(load_events).filter(
        f"layer = '{BRONZE}' AND status = '{LOADED}'"
    )
    failures = latest_results(check_events.drop("details")).filter(
        f"NOT passed AND severity = '{ERROR}'"
    )
    tainted_bronze = (
        last_per_key(
            bronze_loads, ["table_name", "snapshot_id"], ["event_time", "event_id"]
        )
        .join(
            failures.select("run_id", "table_name").distinct(), ["run_id", "table_name"]
        )
        .select("table_name", "snapshot_id")
        .toDF(*bronze_key)
    )
    edges = materialize(lineage_edges(load_events, manifest), "lineage")
    silver_edges = edges.filter(f"layer = '{SILVER}'").withColumnsRenamed(
        dict(zip(["source_table", "effective_snapshot_id"], bronze_key))
    )
    tainted_silver = lookup_join(silver_edges, tainted_bronze, bronze_key)
    tainted_sources = tainted_silver.selectExpr(
        "table_name AS source_table", "snapshot_id", *bronze_key
    ).distinct()
    tainted_gold = lookup_join(
        edges.filter(f"layer = '{GOLD}'"),
        tainted_sources,
        ["source_table", "snapshot_id"],
    )
    columns = ["run_id", *_TABLE_KEY, "snapshot_id", *bronze_key]
    return tainted_silver.select(*columns).unionByName(tainted_gold.select(*columns))
