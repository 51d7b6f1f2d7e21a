"""Test ingestion of source files into bronze. The malformed records are synthetic."""

import json

import pytest

from tests.shop import write_source_csvs, make_row
from tests.support import collect_sorted_rows
from tiermart.audit.deliveries import detect_header_drift
from tiermart.model import BRONZE, SOURCE_TABLES
from tiermart.plans.bronze import extract, load_bronze, replace_snapshot
from tiermart.plans.outcomes import NoInputError


def ingest(warehouse, folder, snapshot_id=None, **tables):
    extract(warehouse, write_source_csvs(folder, **tables), snapshot_id)
    return load_bronze(warehouse)


def test_initial_load_ingests_all_tables_with_audit_columns_and_checks(
    warehouse, tmp_path
):
    run = ingest(warehouse, tmp_path / "a", "0012345678901234")
    assert (run.status, run.tables_loaded, run.total_rows) == ("success", 9, 9)
    stored_rows = collect_sorted_rows(
        warehouse.table(BRONZE, "sellers"),
        "seller_zip_code_prefix",
        "_snapshot_id",
        "_run_id",
        "_source_file",
    )
    assert stored_rows == [("01310", "0012345678901234", run.run_id, "sellers.csv")]
    assert collect_sorted_rows(
        warehouse.ledger.check_events(), "count(*)", "every(passed)"
    ) == [(37, True)]
    assert collect_sorted_rows(
        warehouse.ledger.file_manifest(), "count(*)", "sum(row_count)"
    ) == [(9, 9)]
    runs_df = warehouse.ledger.runs()
    assert collect_sorted_rows(runs_df, "status", "end_time > start_time") == [
        ("success", True)
    ]


def test_unchanged_files_are_read_from_the_snapshot_that_loaded_them(
    warehouse, tmp_path
):
    ingest(warehouse, tmp_path / "a", "ff")
    run = ingest(
        warehouse,
        tmp_path / "b",
        "00",
        orders=[make_row("orders", order_status="shipped")],
    )
    assert list(run.loads) == ["orders"] and len(run.skipped) == 8
    ingest(warehouse, tmp_path / "c", "77", orders=None)

    def resolve_snapshots(snapshot_id):
        inputs = warehouse.bronze_as_of(snapshot_id)
        return {name: source.snapshot_id for name, source in inputs.items()}

    assert resolve_snapshots("ff") == dict.fromkeys(SOURCE_TABLES, "ff")
    assert (
        resolve_snapshots("00")
        == resolve_snapshots("77")
        == dict.fromkeys(SOURCE_TABLES, "ff") | {"orders": "00"}
    )
    assert resolve_snapshots("unknown") == {}
    assert warehouse.newest_snapshot() == "77"
    drift_df = detect_header_drift(warehouse.ledger.file_manifest())
    assert (
        collect_sorted_rows(drift_df, "snapshot_id", "drift")
        == [("00", "none")] * 9 + [("77", "none")] * 8
    )


def test_change_detection_uses_only_latest_file_hash(warehouse, tmp_path):
    omitted_tables = dict.fromkeys(SOURCE_TABLES)
    runs = [
        ingest(
            warehouse,
            tmp_path / city,
            **omitted_tables | {"sellers": [["s1", "1", city, "SP"]]},
        )
        for city in "ABAA"
    ]
    assert [run.tables_loaded for run in runs] == [1, 1, 1, 0]
    assert (
        runs[2].loads["sellers"].rows_deleted,
        runs[2].loads["sellers"].net_rows,
    ) == (1, 0)
    assert collect_sorted_rows(warehouse.table(BRONZE, "sellers"), "seller_city") == [
        ("A",),
        ("B",),
    ]


def test_only_malformed_file_fails_and_is_reloaded_on_retry(warehouse, tmp_path):
    failed_run = ingest(
        warehouse,
        tmp_path / "a",
        "one",
        sellers=[make_row("sellers"), ["too", "short"]],
    )
    assert failed_run.status == "failed"
    assert (failed_run.tables("failed"), failed_run.tables_loaded) == (["sellers"], 8)
    assert "sellers.csv: record 2 does not have 4 fields" in failed_run.message
    assert warehouse.table(BRONZE, "sellers").isEmpty()
    assert warehouse.ledger.file_manifest().count() == 8

    retry_run = ingest(warehouse, tmp_path / "a", "one")
    assert (retry_run.status, list(retry_run.loads)) == ("success", ["sellers"])


def test_failed_checks_are_recorded_without_blocking_load(warehouse, tmp_path):
    orders = [make_row("orders")] * 19 + [make_row("orders", order_id=None)]
    run = ingest(warehouse, tmp_path / "a", orders=orders, sellers=[])
    assert (run.status, run.tables_loaded) == ("success_with_warnings", 9)
    failures = {
        check.check_name: json.loads(check.details) for check in run.failed_checks
    }
    assert failures == {
        "not_empty": {"row_count": 0},
        "pk_null_order_id": {
            "column": "order_id",
            "total": 20,
            "null_count": 1,
            "null_rate": 0.05,
        },
    }


def test_file_modified_after_extraction_fails_row_count_check(warehouse, tmp_path):
    extract(warehouse, write_source_csvs(tmp_path / "a"))
    write_source_csvs(tmp_path / "a", sellers=[make_row("sellers")] * 2)
    (failure,) = load_bronze(warehouse).failed_checks
    assert json.loads(failure.details) == {"expected": 1, "actual": 2}


def test_replacing_snapshot_with_empty_df_preserves_other_snapshots(
    warehouse, tmp_path
):
    ingest(warehouse, tmp_path / "a", "one")
    sellers_df = warehouse.table(BRONZE, "sellers")
    replace_snapshot(warehouse, "sellers", "two", sellers_df)
    empty_load = replace_snapshot(warehouse, "sellers", "one", sellers_df.limit(0))
    assert (empty_load.rows_inserted, empty_load.rows_deleted, empty_load.net_rows) == (
        0,
        1,
        -1,
    )
    assert collect_sorted_rows(warehouse.table(BRONZE, "sellers"), "_snapshot_id") == [
        ("two",)
    ]


def test_reordered_columns_fail_only_with_header_validation(warehouse, tmp_path):
    header = ",".join(reversed(SOURCE_TABLES["sellers"].source_columns))
    (tmp_path / "sellers.csv").write_text(f"{header}\nSP,rio,1,s1\n")
    extract(warehouse, str(tmp_path))
    assert load_bronze(warehouse, check_headers=True).tables("failed") == ["sellers"]
    assert load_bronze(warehouse, run_id="lenient").tables("loaded") == ["sellers"]
    with pytest.raises(ValueError, match="exists already"):
        load_bronze(warehouse, run_id="lenient")


def test_files_with_different_line_endings_load_unchanged(warehouse, tmp_path):
    (tmp_path / "sellers.csv").mkdir()
    (tmp_path / "sellers.csv" / "a.csv").write_bytes(b"a,b,c,d\ns1,1,rio,RJ\n")
    (tmp_path / "sellers.csv" / "b.csv").write_bytes(b"a,b,c,d\r\ns2,1,rio,RJ\r\n")
    extract(warehouse, str(tmp_path))
    assert load_bronze(warehouse).status == "success"
    assert collect_sorted_rows(warehouse.table(BRONZE, "sellers"), "seller_state") == [
        ("RJ",),
        ("RJ",),
    ]


def test_load_requires_manifest(warehouse):
    with pytest.raises(NoInputError):
        load_bronze(warehouse)
    assert warehouse.ledger.runs().isEmpty()
