"""Test the warehouse CLI and alerting on failed runs."""

import io
import json
import logging
import urllib.request

import pytest

from tests.shop import write_source_csvs, make_row
from tests.support import collect_sorted_rows
from tiermart.audit.runs import compute_run_outcomes
from tiermart.cli import main
from tiermart.model import GOLD
from tiermart.plans.alerts import send_alert, make_webhook_handler
from tiermart.plans.outcomes import RunSummary, TableLoad
from tiermart.storage.logs import JsonFormatter


@pytest.fixture
def command(warehouse, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON lines."""

    def run_cli(*args):
        exit_code = main(["--warehouse", warehouse.root, *args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def make_run_summary(status):
    return RunSummary(
        "run", "silver", "snap", {"orders": TableLoad("orders", status)}, [], [], []
    )


def test_layers_resolve_inputs_and_gold_uses_last_valid_snapshot(
    command, warehouse, tmp_path
):
    assert command("silver") == (1, [])
    source_dir = write_source_csvs(tmp_path / "good")
    (tmp_path / "good" / "orders.csv").rename(tmp_path / "good" / "shop_orders.csv")
    assert (
        command(
            "extract", source_dir, "--snapshot-id=good", "--file=orders=shop_orders.csv"
        )[0]
        == 0
    )
    for layer, table_count in [("bronze", 9), ("silver", 8), ("gold", 5)]:
        exit_code, (run,) = command(layer)
        assert (exit_code, run["snapshot_id"], run["tables_loaded"]) == (
            0,
            "good",
            table_count,
        )

    # The price is deliberately unparseable.
    source_dir = write_source_csvs(
        tmp_path / "bad", order_items=[make_row("order_items", price="free")]
    )
    exit_code, runs = command("refresh", source_dir, "--snapshot-id=bad")
    assert exit_code == 1
    assert [(run["layer"], run["snapshot_id"], run["status"]) for run in runs] == [
        ("bronze", "bad", "success"),
        ("silver", "bad", "failed"),
        ("gold", "good", "success"),
    ]
    fact_df = warehouse.table(GOLD, "fact_order_items")
    assert collect_sorted_rows(fact_df, "_snapshot_id", "string(price)") == [
        ("good", "99.90")
    ]

    warehouse.create_views("good")
    from_clause = (
        "FROM gold_fact_order_items f JOIN ledger_runs r ON f._run_id = r.run_id"
    )
    assert collect_sorted_rows(
        warehouse.spark.sql(f"SELECT order_id, status {from_clause}")
    ) == [("o1", "success")]

    ledger = warehouse.ledger
    outcomes_df = compute_run_outcomes(ledger.load_events(), ledger.check_events())
    assert collect_sorted_rows(outcomes_df, "run_id", "status") == collect_sorted_rows(
        ledger.runs(), "run_id", "status"
    )


def test_rejects_unknown_table_name(command):
    with pytest.raises(SystemExit):
        command("extract", "anywhere", "--file=passwords=x.csv")


def test_successful_run_sends_no_alert(caplog):
    sent_alerts = []
    send_alert(make_run_summary("loaded"), [sent_alerts.append])
    assert not sent_alerts and not caplog.records


def test_alert_is_logged_with_counts_and_sent_despite_handler_error(caplog):
    sent_alerts = []
    with caplog.at_level(logging.WARNING):
        send_alert(
            make_run_summary("failed"), [lambda summary: 1 / 0, sent_alerts.append]
        )
    assert len(sent_alerts) == 1
    alert_log, error_log = (
        json.loads(JsonFormatter().format(record)) for record in caplog.records
    )
    assert (alert_log["run"]["tables_failed"], alert_log["run"]["failed_checks"]) == (
        1,
        0,
    )
    assert "ZeroDivisionError" in error_log["exception"]


def test_webhook_posts_alert_as_text(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The webhook URL is a placeholder.
    make_webhook_handler("https://chat.invalid/hook")(make_run_summary("failed"))
    assert "ended as failed" in json.loads(requests[0].data)["text"]
