"""Test building, rejecting and resuming silver loads. Invalid values are synthetic."""

import json
from dataclasses import replace

import pytest

from tests.shop import FakeBronzeLayer, make_row
from tests.support import collect_sorted_rows
from tiermart.audit.runs import find_pending_tables
from tiermart.model import SILVER
from tiermart.plans.outcomes import NoInputError
from tiermart.plans.quarantine import (
    published_tables,
    quarantined_tables,
    screen_snapshot,
)
from tiermart.plans.queries import atomic_table_commit
from tiermart.plans.run import Run
from tiermart.plans.silver import build_silver, load_silver_tables, resume_silver


def run_table_load(warehouse, table_name, rows, snapshot_id="first", **options):
    run = Run.start(warehouse, SILVER, snapshot_id)
    load_silver_tables(
        run,
        FakeBronzeLayer(warehouse.spark, **{table_name: rows}).inputs,
        [table_name],
        **options
    )
    return run.close().loads[table_name]


def test_valid_snapshot_is_published_with_lineage_and_check_results(spark, warehouse):
    run = build_silver(warehouse, "target", bronze=FakeBronzeLayer(spark, "older"))
    assert (run.status, run.tables_loaded) == ("success", 8)
    orders = warehouse.table(SILVER, "orders")
    stored_rows = collect_sorted_rows(
        orders, "string(order_purchase_ts)", "_snapshot_id", "_source_table"
    )
    assert stored_rows == [("2023-01-01 10:00:00", "target", "bronze.orders")]
    assert collect_sorted_rows(
        warehouse.ledger.check_events(), "count(*)", "every(passed)"
    ) == [(71, True)]
    assert (
        collect_sorted_rows(warehouse.ledger.lineage(), "effective_snapshot_id")
        == [("older",)] * 9
    )


def test_rerun_replaces_only_its_own_snapshot(warehouse):
    run_table_load(
        warehouse, "sellers", [make_row("sellers", seller_city="old")], "one"
    )
    run_table_load(
        warehouse, "sellers", [make_row("sellers", seller_city="other")], "two"
    )
    run_table_load(
        warehouse, "sellers", [make_row("sellers", seller_city="new")], "one"
    )
    stored_rows = collect_sorted_rows(
        warehouse.table(SILVER, "sellers"), "_snapshot_id", "seller_city"
    )
    assert stored_rows == [("one", "new"), ("two", "other")]
    assert len(warehouse.unused_folders()) == 1


def test_cast_failure_in_nullable_column_is_counted_once_and_published_as_null(
    warehouse,
):
    items = [make_row("order_items", order_item_id=item_id) for item_id in "12"]
    items.append(
        make_row("order_items", order_item_id="3", shipping_limit_date="not_a_date")
    )
    load = run_table_load(warehouse, "order_items", items)
    (failure,) = load.failed_checks
    assert (load.status, json.loads(failure.details)["cast_failures"]) == ("loaded", 1)
    null_dates_df = warehouse.table(SILVER, "order_items").filter(
        "shipping_limit_date IS NULL"
    )
    assert collect_sorted_rows(null_dates_df, "order_item_id", "_unreadable") == [
        (3, "shipping_limit_date")
    ]


@pytest.mark.parametrize(
    ("name", "rows", "status", "reason"),
    [
        (
            "order_items",
            [make_row("order_items", price="abc")],
            "failed",
            "not_null_price",
        ),
        ("orders", [make_row("orders"), make_row("orders")], "failed", "primary_key"),
        (
            "sellers",
            [make_row("sellers", seller_state="ABC")],
            "failed",
            "length_seller_state",
        ),
        ("sellers", [], "dq_rejected", "not_empty"),
        (
            "geolocation",
            [make_row("geolocation")] * 3,
            "dq_rejected",
            "row_count_vs_bronze",
        ),
    ],
)
def test_failed_or_rejected_load_preserves_existing_rows(
    warehouse, name, rows, status, reason
):
    run_table_load(warehouse, name, [make_row(name)])
    rows_before = collect_sorted_rows(warehouse.table(SILVER, name))
    load = run_table_load(warehouse, name, rows)
    assert (load.status, load.rows_inserted) == (status, 0) and reason in load.message
    assert bool(load.checks) == (status == "dq_rejected")
    assert collect_sorted_rows(warehouse.table(SILVER, name)) == rows_before


def test_geolocation_threshold_can_be_lowered(warehouse):
    load = run_table_load(
        warehouse,
        "geolocation",
        [make_row("geolocation")] * 3,
        min_geolocation_ratio=0.3,
    )
    assert (load.status, load.rows_inserted) == ("loaded", 1)


@pytest.mark.parametrize(
    ("tables", "status"),
    [
        (
            {"order_items": [make_row("order_items", price="-1")]},
            "success_with_warnings",
        ),
        ({"order_reviews": [make_row("order_reviews", order_id="gone")]}, "success"),
    ],
)
def test_cross_table_checks_are_non_blocking_and_only_errors_affect_status(
    spark, warehouse, tables, status
):
    run = build_silver(warehouse, bronze=FakeBronzeLayer(spark, **tables))
    assert (run.status, run.tables_loaded) == (status, 8)
    assert warehouse.ledger.check_events().filter("NOT passed").count() == 1


def test_incomplete_snapshot_does_not_start_run(spark, warehouse):
    with pytest.raises(NoInputError, match="sellers"):
        build_silver(warehouse, bronze=FakeBronzeLayer(spark, sellers=None))
    assert warehouse.ledger.runs().isEmpty()


def test_resume_retries_only_failed_table_and_preserves_warnings(spark, warehouse):
    bronze = FakeBronzeLayer(
        spark, orders=[make_row("orders", order_approved_at="not_a_date")]
    )
    sellers = bronze.inputs["sellers"]
    bronze.inputs["sellers"] = replace(sellers, rows=sellers.rows.drop("seller_city"))
    failed_run = build_silver(warehouse, bronze=bronze)
    assert (failed_run.status, failed_run.tables("failed")) == ("failed", ["sellers"])
    assert collect_sorted_rows(
        find_pending_tables(warehouse.ledger.load_events()), "table_name"
    ) == [("sellers",)]

    bronze.inputs["sellers"] = sellers
    resumed_run = resume_silver(warehouse, failed_run.run_id, bronze)
    assert (resumed_run.status, resumed_run.tables_loaded) == (
        "success_with_warnings",
        8,
    )
    assert (resumed_run.retried, len(resumed_run.skipped)) == (["sellers"], 7)
    assert resumed_run.loads["orders"].folder == failed_run.loads["orders"].folder
    assert (
        collect_sorted_rows(warehouse.ledger.table_loads(), "status", "message")
        == [("loaded", None)] * 8
    )
    assert collect_sorted_rows(warehouse.ledger.runs(), "run_id", "error_message") == [
        (failed_run.run_id, None)
    ]


def test_unknown_run_cannot_be_resumed(warehouse):
    with pytest.raises(NoInputError):
        resume_silver(warehouse, "unknown")


def test_crash_before_commit_publishes_nothing(warehouse, monkeypatch):
    original_record = warehouse.ledger.record

    def crash_on_commit(layer, snapshot_id, run_id, events):
        if any(event["status"] == "loaded" for event in events):
            raise SystemExit
        original_record(layer, snapshot_id, run_id, events)

    monkeypatch.setattr(warehouse.ledger, "record", crash_on_commit)
    with pytest.raises(SystemExit):
        run_table_load(warehouse, "orders", [make_row("orders")])
    assert len(warehouse.unused_folders()) == 1
    assert warehouse.table(SILVER, "orders").isEmpty()
    assert (
        warehouse.ledger.lineage().isEmpty()
        and warehouse.ledger.check_events().isEmpty()
    )
    assert collect_sorted_rows(warehouse.ledger.table_loads(), "status") == [
        ("pending",)
    ]


def test_table_commits_are_atomic(spark, odd_dir):
    commits = atomic_table_commit(spark, odd_dir).collect()
    assert {commit.status for commit in commits} == {"loaded", "failed"}
    for commit in commits:
        visible_counts = commit.rows_visible, commit.lineage_edges, commit.check_results
        assert visible_counts == (
            (commit.rows_inserted, 1, 9) if commit.status == "loaded" else (0, 0, 0)
        )


def test_quarantine_keeps_raw_values_and_is_replaced_on_rerun(spark, warehouse):
    sellers = [
        ["twice", "1", "rio", "RJ"],
        ["twice", "1", "rio", "rj "],
        ["twice", "1", None, "RJ"],
        ["torn", "1", "rio", "RJ"],
        ["torn", "2", "rio", "RJ"],
        [None, "1", "rio", "RJ"],
        ["far", "1", "rio", "abroad"],
    ]
    bronze = FakeBronzeLayer(spark, sellers=sellers)
    bronze.inputs = {"sellers": bronze.inputs["sellers"]}
    for _ in range(2):
        assert (
            screen_snapshot(warehouse, bronze=bronze).status == "success_with_warnings"
        )
    published_df = published_tables(warehouse, "first")["sellers"]
    assert collect_sorted_rows(published_df, "seller_id", "seller_state") == [
        ("twice", "RJ")
    ]
    quarantined_df = quarantined_tables(warehouse, "first")["sellers"]
    assert collect_sorted_rows(
        quarantined_df, "seller_id", "seller_state", "disposition"
    ) == [
        (None, "RJ", "null_key"),
        ("far", "abroad", "long_state"),
        ("torn", "RJ", "key_conflict"),
        ("torn", "RJ", "key_conflict"),
        ("twice", "RJ", "null_required"),
        ("twice", "rj ", "repeat"),
    ]
