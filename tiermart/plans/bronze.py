"""Ingest a delivery of CSV files into bronze tables, keeping source columns as strings."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.model import BRONZE, SOURCE_TABLES, Tables
from tiermart.plans.alerts import AlertHandler
from tiermart.plans.outcomes import NoInputError, RunSummary, TableLoad
from tiermart.plans.run import Run
from tiermart.quality import checks, rules
from tiermart.sources.csv import read_csv, read_csv_lines
from tiermart.sources.manifest import Manifest, describe_tables, fingerprint
from tiermart.sources.raw import RawTables
from tiermart.storage.catalog import FAILED, RESOLVED
from tiermart.storage.files import Files
from tiermart.storage.warehouse import Warehouse
from tiermart.transforms.stamps import add_lineage_columns

logger = logging.getLogger(__name__)


def extract(
    warehouse: Warehouse,
    folder: str,
    snapshot_id: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> Manifest:
    """Build and save a delivery's manifest. The snapshot ID defaults to its fingerprint."""
    tables = describe_tables(warehouse.spark, folder, file_names)
    if not tables:
        raise NoInputError(f"{folder} holds none of the expected files")
    manifest = Manifest(
        snapshot_id=fingerprint(tables) if snapshot_id is None else snapshot_id,
        fingerprint=fingerprint(tables),
        folder=Files(warehouse.spark).absolute(folder),
        extracted_at=datetime.now(UTC).isoformat(),
        tables=tables,
    )
    warehouse.save_manifest(manifest)
    return manifest


def load_bronze(
    warehouse: Warehouse,
    snapshot_id: str | None = None,
    run_id: str | None = None,
    check_headers: bool = False,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Load an extracted delivery into bronze, defaulting to the latest one.

    A file is skipped if its hash matches the last file loaded for its table. A malformed file fails
    only its own table and publishes no rows, so a rerun loads only the repaired files. Quality
    checks are non-blocking. Columns are mapped by position; with `check_headers`, a file with an
    unexpected header fails.
    """
    manifest = warehouse.manifest(snapshot_id)
    if manifest is None:
        raise NoInputError(
            f"no manifest for {snapshot_id or 'any snapshot'}; extract first"
        )
    if missing := [name for name in SOURCE_TABLES if name not in manifest.tables]:
        logger.warning("snapshot %s lacks %s", manifest.snapshot_id, ", ".join(missing))
    latest_snapshot = warehouse.newest_snapshot()
    last_hashes = {
        name: load.file_hash
        for name, load in warehouse.bronze_loads(latest_snapshot).items()
    }
    unchanged = {
        name: file
        for name, file in manifest.tables.items()
        if file.file_hash == last_hashes.get(name)
    }

    # A retry of the same delivery does not need to record its skipped files again.
    unchanged_to_record = {} if manifest.snapshot_id == latest_snapshot else unchanged
    run = Run.start(
        warehouse, BRONZE, manifest.snapshot_id, run_id, unchanged=unchanged_to_record
    )
    run.skipped += unchanged
    changed = [name for name in manifest.tables if name not in unchanged]
    run.load_tables(changed, partial(_prepare_table, run, manifest, check_headers))
    return run.close(alert_handlers=alert_handlers)


def replace_snapshot(
    warehouse: Warehouse, name: str, snapshot_id: str, rows: DataFrame
) -> TableLoad:
    """Overwrite only the given snapshot of one bronze table, even if `rows` is empty."""
    return replace_tables(warehouse, snapshot_id, {name: rows}).loads[name]


def replace_tables(
    warehouse: Warehouse,
    snapshot_id: str,
    tables: Tables,
    alert_handlers: Iterable[AlertHandler] = (),
) -> RunSummary:
    """Write DataFrames directly as a snapshot's bronze table versions, without a delivery.

    Each must have the source columns and `_source_file`; an existing `_inserted_at` is preserved. A
    new snapshot becomes the latest. An existing one keeps its position in the history, and
    snapshots that referenced the replaced version resolve to the new one.
    """
    run = Run.start(warehouse, BRONZE, snapshot_id, is_correction=True)
    run.load_tables(
        tables, lambda name: _write_and_check(run, name, tables[name], None)
    )
    return run.close(alert_handlers=alert_handlers)


def import_history(warehouse: Warehouse, raw: RawTables) -> None:
    """Import every version of externally loaded tables, preserving chronological order."""
    for snapshot_id in raw.snapshots:
        snapshot_tables = {
            name: raw.read(name, version)
            for name, versions in raw.versions.items()
            for version in versions
            if version.snapshot_id == snapshot_id
        }
        if (
            run := replace_tables(warehouse, snapshot_id, snapshot_tables)
        ).status == FAILED:
            raise RuntimeError(
                f"snapshot {snapshot_id} could not be imported: {run.message}"
            )
    # Delivery loads may have overlapped, so record each snapshot's source versions explicitly.
    for snapshot_id in raw.snapshots:
        sources = {
            name: source.snapshot_id
            for name, source in raw.bronze_as_of(snapshot_id).items()
        }
        event = {"status": RESOLVED, "sources": sources}
        warehouse.ledger.record(BRONZE, snapshot_id, None, [event])


def _prepare_table(
    run: Run, manifest: Manifest, check_header: bool, name: str
) -> TableLoad:
    file = manifest.tables[name]
    table = SOURCE_TABLES[name]
    if file.fault:
        return TableLoad(name, FAILED, message=file.fault)
    if check_header and not file.has_expected_header:
        return TableLoad(
            name, FAILED, message=f"{file.filename} has an unexpected header"
        )
    spark = run.warehouse.spark
    path = f"{manifest.folder}/{file.filename}"
    if file.multiline:
        rows = read_csv(spark, path, table)
    else:
        rows = read_csv_lines(spark, path, table, file.line_ending)
    with_source_file = rows.withColumn("_source_file", F.lit(file.filename))
    return replace(
        _write_and_check(run, name, with_source_file, file.row_count), file=file
    )


def _write_and_check(
    run: Run, name: str, rows: DataFrame, expected_rows: int | None
) -> TableLoad:
    loaded_at = None if "_inserted_at" in rows.columns else run.loaded_at
    with_lineage = add_lineage_columns(rows, run.snapshot_id, run.run_id, loaded_at)
    table_checks = [
        *rules.bronze_checks(name, with_lineage.columns),
        checks.row_count(expected_rows),
    ]
    return run.write_and_audit(name, with_lineage, table_checks, gated=False)
