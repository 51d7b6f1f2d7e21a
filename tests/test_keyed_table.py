"""Tests for inserts, upserts and deletes by key."""

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.quality.results import ResultStore
from tiermart.storage import folded
from tiermart.storage.keyed import MAX_BATCHES, KeyedTable

SCHEMA = "id string, kept int, updated int"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    keyed_table.upsert(create_local_df(spark, [("a", None, 1), (None, 2, 2)], SCHEMA))
    return keyed_table


def test_insert_if_absent_preserves_existing_rows(spark, table):
    source_df = create_local_df(spark, [("a", 9, 9), (None, 9, 9), ("b", 3, 3)], SCHEMA)
    assert collect_sorted_rows(table.insert_if_absent(source_df)) == [("b", 3, 3)]
    assert table.insert_if_absent(source_df).isEmpty()
    assert collect_sorted_rows(table.read()) == [
        (None, 2, 2),
        ("a", None, 1),
        ("b", 3, 3),
    ]


def test_upsert_updates_listed_columns_and_preserves_others_even_if_null(spark, table):
    table.upsert(
        create_local_df(spark, [("a", 9, None), ("b", 3, 3)], SCHEMA),
        update=["updated"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 2, 2),
        ("a", None, None),
        ("b", 3, 3),
    ]


def test_aggregating_table_upserts_without_reading_existing_rows(spark, tmp_path):
    input_batch_counts = []

    def aggregate_min_max(df):
        input_batch_counts.append(
            len({path.rpartition("/")[0] for path in df.inputFiles()})
        )
        return aggregate_by(df, ["id"], updated="max(updated)", kept="min(kept)")

    table = folded.AggregatingTable(spark, str(tmp_path), SCHEMA, aggregate_min_max)
    for i in range(20):
        table.upsert(create_local_df(spark, [([None, "a"][i % 2], i, i)] * 2, SCHEMA))
    assert (
        input_batch_counts == [0] * 20 and len(list(tmp_path.glob("*/_SUCCESS"))) == 20
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 0, 18),
        ("a", 1, 19),
    ] and input_batch_counts[20:] == [20]


def test_late_or_duplicate_result_does_not_overwrite_newer_result(spark, tmp_path):
    def make_results_df(*rows):
        events_df = create_local_df(
            spark, rows, "check_name string, check_id long, details string"
        )
        return events_df.selectExpr(
            "*",
            "'run' AS run_id",
            "'t' AS table_name",
            "timestamp_seconds(check_id) AS checked_at",
        )

    store = ResultStore(spark, str(tmp_path))
    late_df = make_results_df(("a", 1, "{}"), ("b", 2, "{}"))
    store.merge(make_results_df(("a", 3, "{}"), ("a", 4, None)))
    assert collect_sorted_rows(store.read(), "check_name", "details") == [("a", None)]
    for _ in range(2):
        store.merge(late_df)
    assert collect_sorted_rows(store.read(), "check_name", "details") == [
        ("a", None),
        ("b", "{}"),
    ]


def test_synchronize_reports_changes_once_and_allows_reinserting_deleted_keys(
    spark, table
):
    source_df = create_local_df(spark, [("a", 0, 1), ("b", None, None)], SCHEMA)
    assert collect_sorted_rows(
        table.synchronize(source_df), "id", "action", "changed_columns"
    ) == [
        (None, "delete", None),
        ("a", "update", "kept"),
        ("b", "insert", None),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
    assert table.synchronize(source_df).isEmpty()
    table.insert_if_absent(create_local_df(spark, [(None, 4, 4)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 4, 4),
        *collect_sorted_rows(source_df),
    ]


def test_failed_write_leaves_table_unchanged_and_writable(spark, table):
    original_rows = collect_sorted_rows(table.read())
    failing_df = spark.range(4).selectExpr(
        "string(id)", "1 AS kept", "int(1 DIV (id - 3)) AS updated"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == original_rows
    table.upsert(create_local_df(spark, [("b", 3, 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [*original_rows, ("b", 3, 3)]


def test_compacts_batches_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()
    for i in range(MAX_BATCHES):
        table.upsert(create_local_df(spark, [("a", i, i)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 2, 2),
        ("a", MAX_BATCHES - 1, MAX_BATCHES - 1),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(snapshot_df) == [(None, 2, 2), ("a", None, 1)]
