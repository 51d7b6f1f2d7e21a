"""Tests for physical plan properties that matter on a cluster but are not visible in results."""

import re
from pathlib import Path

import pytest

from tests.support import get_executed_plan
from tiermart.audit import queries as audit
from tiermart.marts import queries as marts
from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.sources.raw import RawTables
from tiermart.storage.files import Files
from tiermart.storage.scratch import brief_tables, materialize
from tiermart.transforms import queries as transforms

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_join_splits_skewed_partitions_unlike_plain_join(spark, settings):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "string(greatest(id, 85000)) AS key", "id"
    )
    df = materialize(skewed_df, "skewed")
    lookup_df = aggregate_by(df, ["key"], size="count(*)")

    def uses_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            aggregate_by(joined_df, ["key"], total="sum(id * size)")
        )

    assert uses_skew_join(lookup_join(df, lookup_df, ["key"]))
    assert not uses_skew_join(df.join(lookup_df, "key"))


def test_scan_uses_snapshot_filter_pushdown_and_column_pruning(
    spark, settings, small_dir
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        transforms.silver_order_items(spark, small_dir).select("price")
    )
    assert "EqualTo(_snapshot_id," in plan
    assert "ReadSchema: struct<price:string,_snapshot_id:string>" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(marts.audit_sample(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        transforms.fact_order_items,
        marts.daily_sales_series,
        marts.sellers_within_reach,
        audit.effective_snapshot,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, settings, small_dir, query
):
    settings(NO_BROADCAST_CONF)
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast", get_executed_plan(query(spark, small_dir))
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).coalesce(1), "one").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_valid_rows_shuffle_only_required_columns_once(spark, small_dir):
    raw_tables = RawTables(spark, small_dir, ["order_reviews"])
    valid_df = raw_tables.valid(
        "order_reviews", raw_tables.current_version("order_reviews")
    )

    def get_partial_aggregation(df) -> tuple[str, list[str]]:
        ((operator, functions),) = re.findall(
            r"(\w+)\(key.*=\[(partial_.*)", get_executed_plan(df)
        )
        return operator, sorted(re.findall(r"partial_(\w+)", functions))

    value_columns = SOURCE_TABLES["order_reviews"].value_columns
    assert get_partial_aggregation(valid_df)[1] == ["first"] * len(value_columns) + [
        "max",
        "min",
    ]
    assert get_partial_aggregation(valid_df.select("review_score")) == (
        "HashAggregate",
        ["first", "max", "min"],
    )


def test_fact_files_are_clustered_by_purchase_date(spark, settings, warehouse):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    date_expr = "date_add(DATE '2023-01-01', int(id * 37 % 730)) AS order_purchase_date"
    df = spark.range(8000).selectExpr(
        "string(id) AS order_id", "1 AS order_item_id", date_expr
    )
    staged_df = warehouse.stage("gold", "fact_order_items", "one", df).rows
    date_range_exprs = {
        "first": "min(order_purchase_date)",
        "last": "max(order_purchase_date)",
    }
    file_stats_df = aggregate_by(staged_df, ["_metadata.file_name"], **date_range_exprs)
    assert file_stats_df.count() == 8
    assert (
        file_stats_df.filter("first < '2023-07-01' AND last >= '2023-06-01'").count()
        <= 2
    )


def test_cleanup_deletes_intermediate_tables_and_rejects_other_dirs(spark, tmp_path):
    with brief_tables(spark, "passes") as materialize_temp:
        (path,) = materialize_temp(spark.range(1).coalesce(1)).inputFiles()
    assert not Files(spark).exists(path)
    with pytest.raises(KeyError):
        Files(spark).remove(str(tmp_path))


def test_staged_ids_are_compressed(spark, warehouse):
    df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS order_id")
    staged = warehouse.stage("bronze", "orders", "one", df)
    size_bytes = sum(
        file.stat().st_size
        for file in Path(warehouse.root, staged.folder).glob("part-*")
    )
    assert staged.rows.count() == 20_000
    assert size_bytes < 20_000 * 22
