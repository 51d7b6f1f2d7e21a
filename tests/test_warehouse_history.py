"""Test corrections, table reuse, snapshot expiry, logging and ledger reports across runs."""

import json
from pathlib import Path

import pytest

from tests.shop import write_source_csvs, make_row
from tests.support import collect_sorted_rows
from tiermart.audit import deliveries
from tiermart.cli import main
from tiermart.model import BRONZE, GOLD, SILVER, SOURCE_TABLES
from tiermart.operators.frames import create_local_df
from tiermart.plans.bronze import extract, load_bronze, replace_snapshot
from tiermart.plans.correction import correct_bronze
from tiermart.plans.gold import build_gold, latest_good_snapshot
from tiermart.plans.outcomes import NoInputError
from tiermart.plans.refresh import refresh
from tiermart.plans.reports import load_report
from tiermart.plans.retention import expire_snapshots
from tiermart.plans.run import Run
from tiermart.plans.silver import build_silver, load_silver_tables
from tiermart.storage.files import Files
from tiermart.storage.warehouse import Warehouse

ALL_TABLES_OMITTED = dict.fromkeys(SOURCE_TABLES)


def ingest(warehouse, folder, snapshot_id, status="delivered", city="rio"):
    """Write source CSVs for orders and sellers only, then load them into bronze."""
    tables = {
        "orders": [make_row("orders", order_status=status)],
        "sellers": [make_row("sellers", seller_city=city)],
    }
    extract(
        warehouse,
        write_source_csvs(folder / snapshot_id, **ALL_TABLES_OMITTED | tables),
        snapshot_id,
    )
    return load_bronze(warehouse)


def run_silver_load(warehouse, snapshot_id):
    run = Run.start(warehouse, SILVER, snapshot_id)
    load_silver_tables(run, warehouse.bronze_as_of(snapshot_id), ["orders", "sellers"])
    return run.close()


def make_corrections_df(spark, table, **overrides):
    df = create_local_df(
        spark, [make_row(table, **overrides)], SOURCE_TABLES[table].text_schema
    )
    return df.selectExpr("*", "'by hand' AS _source_file")


def test_correction_preserves_snapshot_order_and_propagates_to_dependent_snapshots(
    spark, warehouse, tmp_path
):
    def read_status_and_city(snapshot_id):
        inputs = Warehouse(spark, warehouse.root).bronze_as_of(snapshot_id)
        order, seller = (inputs[name].rows.first() for name in ("orders", "sellers"))
        return order.order_status, seller.seller_city

    ingest(warehouse, tmp_path, "A", "created")
    ingest(warehouse, tmp_path, "B", "shipped")
    replace_snapshot(
        warehouse,
        "sellers",
        "A",
        make_corrections_df(spark, "sellers", seller_city="recife"),
    )
    assert warehouse.newest_snapshot() == "B"
    assert (read_status_and_city("A"), read_status_and_city("B")) == (
        ("created", "recife"),
        ("shipped", "recife"),
    )

    assert list(ingest(warehouse, tmp_path, "A", "canceled").loads) == ["orders"]
    assert warehouse.newest_snapshot() == "A"
    assert (read_status_and_city("A"), read_status_and_city("B")) == (
        ("canceled", "recife"),
        ("shipped", "recife"),
    )


def test_audit_reports_match_ledger_records(warehouse, tmp_path):
    for snapshot_id, city in [
        ("A", "rio"),
        ("B", "natal"),
        ("A", "rio"),
        ("same", "rio"),
    ]:
        ingest(warehouse, tmp_path, snapshot_id, city=city)
        run_silver_load(warehouse, snapshot_id)
    (tmp_path / "shops.csv").write_text("a,b,c,d\ns1,1,belem,PA\n")
    extract(warehouse, str(tmp_path), "grown", {"sellers": "shops.csv"})
    (tmp_path / "shops.csv").write_text("a,b,c,d\ns1,1,belem,PA\ns2,1,belem,PA\n")
    load_bronze(warehouse)
    run_silver_load(warehouse, "grown")

    events = warehouse.ledger.load_events()
    manifest = warehouse.ledger.file_manifest()
    counts = collect_sorted_rows(
        deliveries.reconcile_row_counts(events, manifest),
        "expected",
        "actual",
        "passed",
    )
    assert counts == [(1, 1, True)] * 4 + [(1, 2, False)]
    loads = warehouse.ledger.table_loads(BRONZE)
    changed_files = collect_sorted_rows(
        deliveries.with_changed_flag(manifest).filter("changed"), "run_id", "filename"
    )
    assert changed_files == collect_sorted_rows(loads, "run_id", "table_name || '.csv'")
    edge_columns = "run_id", "source_table", "effective_snapshot_id"
    recorded_edges = collect_sorted_rows(warehouse.ledger.lineage(), *edge_columns)
    assert (
        collect_sorted_rows(deliveries.lineage_edges(events, manifest), *edge_columns)
        == recorded_edges
    )
    assert len(recorded_edges) == 10
    for (
        snapshot_id,
        filename,
        effective_snapshot_id,
        _,
    ) in deliveries.resolve_effective_snapshots(manifest).collect():
        assert (
            warehouse.bronze_loads(snapshot_id)[filename[:-4]].snapshot_id
            == effective_snapshot_id
        )


def test_unchanged_table_is_reused_with_new_lineage_metadata(warehouse, tmp_path):
    ingest(warehouse, tmp_path, "A")
    ingest(warehouse, tmp_path, "B", "shipped")
    run_a = run_silver_load(warehouse, "A")
    run_b = run_silver_load(warehouse, "B")
    reused_tables = {
        name
        for name in run_a.loads
        if run_a.loads[name].folder == run_b.loads[name].folder
    }
    assert (
        reused_tables == {"sellers"}
        and run_a.loads["sellers"].checks == run_b.loads["sellers"].checks
    )
    lineage_rows = collect_sorted_rows(
        warehouse.table(SILVER, "sellers"), "_snapshot_id", "_run_id"
    )
    assert lineage_rows == [("A", run_a.run_id), ("B", run_b.run_id)]
    assert (
        run_silver_load(warehouse, "B").loads["sellers"].folder
        != run_a.loads["sellers"].folder
    )


def test_ledger_reads_do_not_grow_with_run_history(
    spark, warehouse, tmp_path, monkeypatch
):
    paths_read = []
    original_read_text = Files.read_text
    monkeypatch.setattr(
        Files,
        "read_text",
        lambda *args: paths_read.append(args[1]) or original_read_text(*args),
    )
    monkeypatch.setattr("tiermart.storage.ledger.Ledger.events", None)

    def count_ledger_reads_after(num_runs):
        for index in range(num_runs):
            Run.start(
                warehouse, (BRONZE, SILVER)[index % 2], f"idle-{num_runs}-{index}"
            ).close()
        paths_read.clear()
        reopened = Warehouse(spark, warehouse.root)
        ingest(reopened, tmp_path, f"after-{num_runs}", city=str(num_runs))
        assert run_silver_load(reopened, reopened.newest_snapshot()).status == "success"
        return sum("/ledger/" in path for path in paths_read)

    assert count_ledger_reads_after(5) == count_ledger_reads_after(45) == 2


def test_truncated_catalog_is_rebuilt_from_events(spark, warehouse, tmp_path):
    ingest(warehouse, tmp_path, "A")
    Path(warehouse.root, "ledger", BRONZE, "_catalog.json").write_text('{"commits": ')
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.ledger.catalog(BRONZE) == warehouse.ledger.catalog(BRONZE)


def test_logging_correction_and_expiry_across_three_deliveries(
    spark, warehouse, tmp_path, capsys
):
    # The unparseable timestamp and the overlong state code are synthetic.
    shipped_orders = [
        make_row("orders", order_status="shipped", order_approved_at="soon")
    ]
    negative_payments = [make_row("order_payments", payment_value="-1")]
    tables_by_snapshot = {
        "A": {},
        "B": {"orders": shipped_orders, "order_payments": negative_payments},
        "C": {
            "order_items": [make_row("order_items", price="5")],
            "sellers": [["s1", "1", "x", "ABC"]],
        },
    }
    for snapshot_id, tables in tables_by_snapshot.items():
        runs = refresh(
            warehouse, write_source_csvs(tmp_path / snapshot_id, **tables), snapshot_id
        )
    assert all(load.duration_seconds > 0 for run in runs for load in run.loads.values())

    report_df = load_report(warehouse.log.read())
    failures_df = report_df.filter("failed_checks != '' OR status != 'loaded'")
    assert collect_sorted_rows(
        failures_df, "delivery", "table_name", "failed_checks", "left(message, 19)"
    ) == [
        ("B", "order_payments", "range_payment_value", None),
        ("B", "orders", "cast_nulls_order_approved_at", None),
        ("C", "order_items", "ref_integrity_order_items_seller_id_to_sellers", None),
        ("C", "sellers", "", "breaks length_selle"),
    ]
    fallback_df = report_df.filter(
        "delivery = 'C' AND layer = 'gold' AND duration_seconds > 0"
    )
    assert collect_sorted_rows(fallback_df, "snapshot_id") == [("B",)] * 5

    runs = correct_bronze(
        warehouse,
        "order_items",
        "A",
        make_corrections_df(spark, "order_items", price="1"),
    )
    assert [
        (run.layer, run.snapshot_id, *run.tables("loaded")) for run in runs[1:]
    ] == [
        (layer, snapshot_id, table)
        for snapshot_id in "AB"
        for layer, table in [(SILVER, "order_items"), (GOLD, "fact_order_items")]
    ]
    prices = collect_sorted_rows(
        warehouse.table(SILVER, "order_items"), "_snapshot_id", "int(price)"
    )
    assert prices == [("A", 1), ("B", 1), ("C", 5)]
    assert (warehouse.newest_snapshot(), latest_good_snapshot(warehouse, SILVER)) == (
        "C",
        "B",
    )

    assert main(["--warehouse", warehouse.root, "expire"]) == 0
    unused_folders = json.loads(capsys.readouterr().out)["unused_folders"]
    assert unused_folders and all(map(Files(spark).exists, unused_folders))
    expiry = expire_snapshots(warehouse)
    assert len(expiry.freed) == len(unused_folders) and not any(
        map(Files(spark).exists, unused_folders)
    )
    oldest_snapshot_actions = {
        (d.layer, d.action) for d in expiry.decisions if d.snapshot_id == "A"
    }
    assert oldest_snapshot_actions == {(BRONZE, "pinned")}
    assert collect_sorted_rows(warehouse.table(BRONZE, "orders"), "_snapshot_id") == [
        ("B",),
        ("C",),
    ]
    assert collect_sorted_rows(
        warehouse.table(SILVER, "customers"), "_snapshot_id"
    ) == [("B",), ("C",)]
    assert expire_snapshots(warehouse).freed == []
    for build_layer in (build_silver, build_gold):
        with pytest.raises(NoInputError, match="expired"):
            build_layer(warehouse, "A")
    assert build_silver(warehouse, "B").total_rows == 8


def test_snapshots_with_identical_sales_share_fact_table_even_after_correction(
    spark, warehouse, tmp_path
):
    def get_shared_tables():
        loads_a, loads_b = (
            warehouse.published(GOLD, snapshot_id) for snapshot_id in "AB"
        )
        return {
            name for name in loads_a if loads_a[name].folder == loads_b[name].folder
        }

    fact_table = "fact_order_items"
    updated_sellers = [make_row("sellers", seller_city="natal")]
    refresh(warehouse, write_source_csvs(tmp_path / "A"), "A")
    refresh(warehouse, write_source_csvs(tmp_path / "B", sellers=updated_sellers), "B")
    assert get_shared_tables() == {"dim_customers", "dim_products", fact_table}

    runs = correct_bronze(
        warehouse,
        "order_items",
        "A",
        make_corrections_df(spark, "order_items", price="1"),
    )
    run_a, run_b = (run for run in runs if run.layer == GOLD)
    assert (
        fact_table in get_shared_tables()
        and run_a.loads[fact_table].checks == run_b.loads[fact_table].checks
    )
    assert set(run_b.loads[fact_table].sources.values()) == {"B"} and run_b.cross_checks
    sales = collect_sorted_rows(
        warehouse.table(GOLD, fact_table), "_snapshot_id", "_run_id", "int(price)"
    )
    assert sales == [("A", run_a.run_id, 1), ("B", run_b.run_id, 1)]

    build_gold(warehouse, "A")
    assert get_shared_tables() == set()
