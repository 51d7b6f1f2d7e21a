"""File delivery reports: change detection, header drift, count anomalies and snapshot resolution.

Filenames have low cardinality, so each file's history is range-partitioned for parallelism.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.audit.runs import get_table_states
from tiermart.model import BRONZE, GOLD, LAYER_TABLES, SILVER
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.sequences import (
    fill_forward,
    with_previous_rows,
    with_range_blocks,
)
from tiermart.quality.checks import ERROR, WARNING
from tiermart.storage.catalog import LOADED

# Number of previous deliveries used to compute a file's baseline row count.
BASELINE_DELIVERIES = 7

_FILE_KEY = ["snapshot_id", "filename"]


def _with_previous_deliveries(
    manifest: DataFrame, columns: list[str], lookback: int = 1
) -> DataFrame:
    order_by = ["created_at", "snapshot_id"]
    partitioned_df = with_range_blocks(manifest, *map(F.asc, ["filename", *order_by]))
    return with_previous_rows(
        partitioned_df, ["filename"], order_by, "range_block", columns, lookback
    )


def with_changed_flag(manifest: DataFrame) -> DataFrame:
    """Add a `changed` flag by comparing each file's hash with only its previous delivery."""
    previous_expr = "get(previous, 0)"
    return _with_previous_deliveries(manifest, ["snapshot_id", "file_hash"]).selectExpr(
        *manifest.columns,
        f"{previous_expr}.snapshot_id AS previous_snapshot_id",
        f"{previous_expr} IS NULL OR NOT file_hash <=> {previous_expr}.file_hash AS changed",
    )


def resolve_snapshots(manifest: DataFrame, requested_files: DataFrame) -> DataFrame:
    """Resolve distinct (`snapshot_id`, `filename`) pairs to the snapshot that stores their rows.

    Unchanged files are not reloaded, so the effective snapshot is the file's latest change as of
    the requested snapshot's maximum `created_at`, or null if there is none. Pairs with an unknown
    snapshot are dropped. Lookups and changes are unioned and forward-filled to avoid a range join.
    """
    cutoffs = aggregate_by(manifest, ["snapshot_id"], created_at="max(created_at)")
    lookups = requested_files.join(cutoffs, "snapshot_id").selectExpr(
        *_FILE_KEY,
        "created_at",
        "true AS is_question",
        "string(NULL) AS effective_snapshot_id",
    )
    changes = with_changed_flag(manifest).filter("changed")
    file_versions = changes.selectExpr(
        *_FILE_KEY,
        "created_at",
        "false AS is_question",
        "snapshot_id AS effective_snapshot_id",
    )
    order_by = ["created_at", "is_question", "snapshot_id"]
    partitioned_df = with_range_blocks(
        lookups.unionByName(file_versions), *map(F.asc, ["filename", *order_by])
    )
    timeline = fill_forward(
        partitioned_df, ["filename"], order_by, "range_block", "effective_snapshot_id"
    )
    return timeline.filter("is_question").select(*_FILE_KEY, "effective_snapshot_id")


def resolve_effective_snapshots(manifest: DataFrame) -> DataFrame:
    """Resolve every source file at every snapshot, and flag snapshots where all files resolve."""
    filenames = manifest.selectExpr("collect_set(filename)").scalar()
    requested_files = (
        manifest.select("snapshot_id")
        .distinct()
        .withColumn("filename", F.explode(filenames))
    )
    return resolve_snapshots(manifest, requested_files).selectExpr(
        "*",
        "every(effective_snapshot_id IS NOT NULL) OVER (PARTITION BY snapshot_id) AS resolvable",
    )


def detect_header_drift(manifest: DataFrame) -> DataFrame:
    """Report columns added, dropped or reordered since each file's last known header.

    Columns are loaded by position, so the load itself does not detect this schema drift.
    """
    headers = (
        _with_previous_deliveries(
            manifest.filter("header_def IS NOT NULL"), ["header_def"]
        )
        .selectExpr(
            *_FILE_KEY, "header_def AS header", "get(previous, 0).header_def AS before"
        )
        .filter("before IS NOT NULL")
    )
    differences = headers.selectExpr(
        "*",
        "sort_array(array_except(split(header, ','), split(before, ','))) AS gained",
        "sort_array(array_except(split(before, ','), split(header, ','))) AS lost",
    )
    return differences.selectExpr(
        *_FILE_KEY,
        "CASE WHEN header = before THEN 'none' WHEN size(gained) + size(lost) = 0 "
        "THEN 'reordered' ELSE 'changed' END AS drift",
        "array_join(gained, ',') AS added",
        "array_join(lost, ',') AS dropped",
    )


def detect_row_count_anomalies(manifest: DataFrame) -> DataFrame:
    """Flag files with under half or over twice the median row count of their recent deliveries."""
    files_with_counts = manifest.filter("row_count IS NOT NULL")
    recent_counts = _with_previous_deliveries(
        files_with_counts, ["row_count"], BASELINE_DELIVERIES
    ).selectExpr(*_FILE_KEY, "row_count", "sort_array(previous.row_count) AS counts")
    median_low, median_high = (
        f"double(get(counts, int((size(counts) - {k}) DIV 2)))" for k in (1, 0)
    )
    baselines = recent_counts.selectExpr(
        *_FILE_KEY, "row_count", f"({median_low} + {median_high}) / 2 AS baseline"
    )
    return baselines.selectExpr(
        "*",
        "CASE WHEN baseline IS NULL THEN 'first' WHEN row_count < baseline / 2 THEN 'low' "
        "WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict",
    )


def reconcile_row_counts(load_events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each bronze load's row count with the manifest. Loads with no expected count pass.

    A snapshot can be redelivered, so the join key includes `run_id` when the manifest has it.
    """
    loads = (
        get_table_states(load_events)
        .filter(f"layer = '{BRONZE}' AND status = '{LOADED}'")
        .selectExpr("*", "concat(table_name, '.csv') AS filename")
    )
    join_key = [*_FILE_KEY, "run_id"] if "run_id" in manifest.columns else _FILE_KEY
    return lookup_join(loads, manifest, join_key, "left").selectExpr(
        "run_id",
        "table_name",
        "row_count AS expected",
        "rows_inserted AS actual",
        f"if(row_count IS NULL, '{WARNING}', '{ERROR}') AS severity",
        "row_count IS NULL OR row_count <=> rows_inserted AS passed",
    )


def lineage_edges(load_events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the source tables and effective snapshots of each published silver and gold table."""
    # The model defines a small, fixed set of dependencies, so they are safe to broadcast.
    dependencies = create_local_df(
        load_events.sparkSession,
        [
            (layer, table.name, source, f"{source}.csv" if layer == SILVER else None)
            for layer in (SILVER, GOLD)
            for table in LAYER_TABLES[layer].values()
            for source in table.sources
        ],
        "layer string, table_name string, source_table string, filename string",
    )
    published_loads = get_table_states(load_events).filter(f"status = '{LOADED}'")
    edges = published_loads.join(
        dependencies.hint("broadcast"), ["layer", "table_name"]
    )
    source_files = edges.filter("filename IS NOT NULL").select(*_FILE_KEY).distinct()
    return lookup_join(
        edges, resolve_snapshots(manifest, source_files), _FILE_KEY, "left"
    ).selectExpr(
        "run_id",
        "table_name",
        "source_table",
        "layer",
        "snapshot_id",
        f"if(layer = '{GOLD}', snapshot_id, effective_snapshot_id) AS effective_snapshot_id",
    )
