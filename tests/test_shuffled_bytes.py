"""Test that loads and checks shuffle compact keys without conflating distinct values."""

from collections.abc import Callable

import pytest

from tests.shop import FakeBronzeLayer, make_row
from tests.support import collect_sorted_rows
from tiermart.functions.ids import pack_ids, unpack_ids
from tiermart.model import GOLD, GOLD_TABLES, PACKED_IDS, SILVER
from tiermart.operators.frames import create_local_df
from tiermart.plans.gold import build_gold
from tiermart.plans.run import Run
from tiermart.plans.silver import build_silver
from tiermart.quality import checks
from tiermart.transforms.gold import STAR_SCHEMA

# Synthetic IDs that would collide under a naive packing scheme.
IDS = ["ab", "AB", "0a", "a", "61", "6162", "ab\n", "00", "0", "\0", "é1", "ff" * 16]
ROW_COUNT = 40_000


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


@pytest.fixture
def orders(spark):
    return spark.range(0, ROW_COUNT, 1, 2).selectExpr("md5(string(id)) AS order_id")


def test_audit_does_not_shuffle_full_unique_keys(spark, warehouse, orders):
    run = Run.start(warehouse, SILVER, "one")
    uniqueness_checks = [checks.key_unique(["order_id"])]
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: run.write_and_audit("t", orders, uniqueness_checks)
        )
        < ROW_COUNT * 18
    )


def test_foreign_key_check_shuffles_fewer_bytes_than_string_keys(spark, orders):
    foreign_key = checks.ForeignKey(
        "child", "order_id", "parent", "order_id", checks.ERROR
    )
    orphan_keys = checks.find_orphan_keys(
        {"child": orders, "parent": orders}, [foreign_key]
    )
    assert 0 < measure_shuffle_bytes(spark, orphan_keys.collect) < 2 * ROW_COUNT * 28


@pytest.mark.parametrize("key", [["a"], ["a", "b"]])
def test_precomputed_duplicate_counts_do_not_change_results(spark, key):
    # Hashing skips nulls, so these two distinct keys have the same hash.
    colliding_keys = [("x", None), (None, "x")]
    for rows in (
        [],
        colliding_keys,
        [*colliding_keys, *[("y", "z")] * 3, *[(None, None)] * 2],
    ):
        df = create_local_df(spark, rows, "a string, b string")
        uniqueness_checks = [checks.key_unique(key)]
        precomputed_results = checks.evaluate(
            df, "t", checks.with_duplicate_counts(df, uniqueness_checks)
        )
        assert collect_sorted_rows(precomputed_results) == collect_sorted_rows(
            checks.evaluate(df, "t", uniqueness_checks)
        )


def test_packed_ids_stay_distinct_and_round_trip(spark):
    df = create_local_df(
        spark,
        [(raw_id, raw_id) for raw_id in (*IDS, "", None)],
        "id string, text string",
    )
    packed_df = pack_ids(df, ["id"])
    assert packed_df.select("id").distinct().count() == df.count()
    assert collect_sorted_rows(unpack_ids(packed_df, ["id"])) == collect_sorted_rows(df)


def test_stored_star_schema_matches_build_from_unpacked_ids(spark, warehouse):
    bronze = FakeBronzeLayer(
        spark,
        orders=[
            make_row("orders", order_id=raw_id, customer_id=raw_id) for raw_id in IDS
        ],
        customers=[
            make_row("customers", customer_id=raw_id, customer_city=repr(raw_id))
            for raw_id in IDS
        ],
        order_items=[
            make_row("order_items", order_id=raw_id, product_id=raw_id)
            for raw_id in IDS
        ],
        order_payments=[
            make_row("order_payments", order_id=raw_id) for raw_id in IDS[::2]
        ],
    )
    build_silver(warehouse, bronze=bronze)
    assert build_gold(warehouse).loads["fact_order_items"].rows_inserted == len(IDS)
    silver, gold = (warehouse.snapshot(layer, "first") for layer in (SILVER, GOLD))
    for name in PACKED_IDS:
        assert collect_sorted_rows(
            gold[name], *GOLD_TABLES[name].columns
        ) == collect_sorted_rows(STAR_SCHEMA[name](silver))
