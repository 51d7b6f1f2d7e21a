"""Test reports against hand-computed results on small datasets. Invalid values are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.shop import FakeBronzeLayer, make_row
from tests.support import collect_sorted_rows
from tiermart.audit import health
from tiermart.audit.trends import compute_monthly_trend
from tiermart.model import BRONZE, stored_schema
from tiermart.operators.frames import create_local_df
from tiermart.quality import plausibility, rules
from tiermart.sources import load_history
from tiermart.sources.raw import RawTables
from tiermart.transforms.gold import STAR_SCHEMA
from tiermart.transforms.queries import silver_geolocation_with_lineage


def at(minutes):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def load_events(spark, *events):
    """Build load events from (minute, layer, snapshot, table, status, row count) tuples.

    Events with the same layer and snapshot belong to the same run.
    """
    rows = [
        (
            minute,
            f"{layer}-{snapshot}",
            snapshot,
            layer,
            table,
            status,
            count,
            None,
            at(minute),
        )
        for minute, layer, snapshot, table, status, count in events
    ]
    return create_local_df(spark, rows, load_history.LOAD_EVENTS_SCHEMA)


def failed_checks(spark, *results):
    """Build failed error-severity checks on orders from (run ID, check name, details) tuples."""
    rows = [
        (index, run_id, "orders", name, False, "error", details, at(index))
        for index, (run_id, name, details) in enumerate(results)
    ]
    return create_local_df(spark, rows, load_history.CHECK_EVENTS_SCHEMA)


def test_freshness_and_durations(spark):
    events = load_events(
        spark,
        (0, "silver", "a", "orders", "pending", None),
        (1, "silver", "a", "orders", "loaded", 600),
        (27, "silver", "b", "orders", "pending", None),
        (30, "silver", "b", "orders", "loaded", 120),
        (60, "silver", "c", "orders", "failed", 0),
        (120, "silver", "d", "orders", "dq_rejected", 0),
    )
    freshness = collect_sorted_rows(
        health.compute_table_freshness(events),
        "snapshot_id",
        "refusals_since",
        "age_hours",
    )
    assert freshness == [("b", 2, 1.5)]
    assert collect_sorted_rows(health.compute_load_durations(events)) == [
        ("2024-01", "silver", "orders", 2, 120, 180, 3)
    ]


def test_failed_bronze_check_taints_downstream_loads_until_file_changes(spark):
    events = load_events(
        spark,
        (1, "bronze", "a", "orders", "loaded", 1),
        (11, "silver", "b", "orders", "loaded", 1),
        (12, "gold", "b", "dim_dates", "loaded", 1),
        (13, "gold", "b", "dim_sellers", "loaded", 1),
        (21, "bronze", "c", "orders", "loaded", 1),
        (22, "silver", "c", "orders", "loaded", 1),
    )
    deliveries = [("a", "cut", 0), ("b", "cut", 10), ("c", "whole", 20)]
    manifest_rows = [
        (snapshot_id, "orders.csv", digest, 1, 1, None, at(minute))
        for snapshot_id, digest, minute in deliveries
    ]
    manifest = create_local_df(spark, manifest_rows, load_history.FILE_MANIFEST_SCHEMA)
    tainted_loads = health.find_tainted_loads(
        events, failed_checks(spark, ("bronze-a", "rows", None)), manifest
    )
    assert collect_sorted_rows(
        tainted_loads, "run_id", "table_name", "bronze_snapshot_id"
    ) == [
        ("gold-b", "dim_dates", "a"),
        ("silver-b", "orders", "a"),
    ]


def test_bad_row_count_exceeds_64_bits_and_ignores_malformed_details(spark):
    events = load_events(
        spark,
        *(
            (minute, "gold", snapshot_id, None, "ended", 0)
            for minute, snapshot_id in enumerate("ab")
        ),
    )
    max_long_details = json.dumps({"violations": 2**63 - 1})
    malformed_details = [
        '{"null_count":5},"x":1',
        '{"null_count":5},{}',
        '{"null_count":5}]',
        '[{"null_count":5}]',
    ]
    results = [
        ("gold-a", "huge", max_long_details),
        ("gold-b", "huge", max_long_details),
        *(("gold-a", text, text) for text in malformed_details),
    ]
    bad_rows_by_check = dict(
        collect_sorted_rows(
            compute_monthly_trend(failed_checks(spark, *results), events),
            "check_name",
            "bad_rows",
        )
    )
    assert bad_rows_by_check == {"huge": 2**64 - 2} | dict.fromkeys(
        malformed_details, 0
    )


def test_detects_drift_when_half_of_values_switch_to_cents(spark, tmp_path):
    table_name = "order_payments"
    versions = {"old": ["10", "10"], "new": ["10", "1000"]}
    rows = [
        [*make_row(table_name, payment_value=value), version, "run", at(minute), "file"]
        for minute, (version, values) in enumerate(versions.items())
        for value in values
    ]
    payments = create_local_df(spark, rows, stored_schema(BRONZE, table_name))
    payments.write.parquet(f"{tmp_path}/raw_{table_name}.parquet")
    drift = plausibility.value_drift(RawTables(spark, str(tmp_path), [table_name]))
    assert collect_sorted_rows(
        drift, "column_name", "stability_index", "has_shifted"
    ) == [
        ("payment_installments", 0, False),
        (
            "payment_value",
            pytest.approx(0.5 * math.log(2) + 0.4999 * math.log(5000)),
            True,
        ),
    ]


def test_detects_coordinate_outlier_and_city_spelling_variant(spark):
    points = [["1", lat, "0", "x", "SP"] for lat in ("-10", "10.25", "10.75")]
    points.append(make_row("geolocation"))
    cities = ["sao paulo", "São  Paulo", "santos"]
    bronze = FakeBronzeLayer(
        spark, geolocation=points, sellers=[[city, "1", city, "SP"] for city in cities]
    )
    outliers = plausibility.misplaced_prefixes(bronze.inputs["geolocation"].rows)
    assert collect_sorted_rows(
        outliers, "kept_lat", "suggested_lat", "agreeing_points", "offset_km"
    ) == [(-10, 10.5, 2, pytest.approx(20.5 * 111.195, abs=0.1))]
    assert collect_sorted_rows(plausibility.city_spellings(bronze.clean())) == [
        ("SP", "São  Paulo", 1, "sao paulo", 2)
    ]


def test_detects_unexpected_nulls_when_gold_input_column_is_also_null(spark):
    silver = FakeBronzeLayer(spark).clean()
    nulled_columns = {
        rules.FACT_TABLE_NAME: ["price", "total_value"],
        "dim_products": ["product_width_cm", "product_volume_cm3"],
    }
    gold = {
        name: STAR_SCHEMA[name](silver).withColumns(dict.fromkeys(columns, F.lit(None)))
        for name, columns in nulled_columns.items()
    }
    failures = collect_sorted_rows(
        rules.transform_null_results(gold, silver).filter("NOT passed"), "details"
    )
    assert [json.loads(details) for (details,) in failures] == [
        {
            "gold_column": "product_volume_cm3",
            "silver_table": "products",
            "unexpected_nulls": 1,
        },
        {
            "gold_column": "total_value",
            "silver_table": "order_items",
            "unexpected_nulls": 1,
        },
    ]


def test_older_table_version_gets_latest_snapshot_id_and_source_lineage(
    spark, small_dir
):
    raw = RawTables(spark, small_dir)
    lineage_df = silver_geolocation_with_lineage(spark, small_dir).select(
        "_snapshot_id", "_source_table", "_run_id", "_inserted_at"
    )
    ((snapshot_id, source, run_id, loaded_at),) = lineage_df.distinct().collect()
    assert (
        snapshot_id == raw.newest_snapshot() != raw.current_snapshot_id("geolocation")
    )
    assert source == "bronze.geolocation" and run_id and loaded_at
