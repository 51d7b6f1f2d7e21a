"""Tests comparing the generic operators with brute-force Python implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tiermart.operators import proximity, sequences
from tiermart.operators.components import connected_components
from tiermart.operators.frames import create_local_df
from tiermart.operators.itemsets import Baskets
from tiermart.operators.picks import mark_first


@pytest.fixture
def events(spark):
    """Return ordered events as a list and a DataFrame, with a null key, null values and empty blocks."""
    rng = random.Random(1)
    positions = sorted(rng.sample(range(400), 150))
    keys = ["a", "a", "b", None]
    rows = [(rng.choice(keys), p, rng.choice([None, None, p])) for p in positions]
    return rows, create_local_df(spark, rows, "key string, position int, value int")


def get_preceding_values(rows, key, position):
    return [value for k, p, value in rows if k == key and p < position]


def test_preceding_totals_accumulate_across_blocks(events):
    rows, df = events
    block_expr = "position DIV 7"
    result_df = sequences.with_preceding_totals(
        df, ["key"], ["position"], block_expr, sum="value"
    )
    expected = [
        (p, sum(filter(None, get_preceding_values(rows, key, p)))) for key, p, _ in rows
    ]
    assert collect_sorted_rows(result_df, "position", "sum") == expected


def test_range_blocks_give_global_order_without_partition_keys(events, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, df = events
    blocks_df = sequences.with_range_blocks(df, F.desc("position"))
    result_df = sequences.with_preceding_totals(
        blocks_df, [], ["position DESC"], "range_block", ahead="1"
    )
    assert blocks_df.select("range_block").distinct().count() > 1
    assert collect_sorted_rows(result_df, "ahead", "position") == list(
        enumerate(p for _, p, _ in reversed(rows))
    )


@pytest.mark.parametrize("count", [1, 5])
def test_previous_rows_span_multiple_blocks(events, count):
    rows, df = events
    block_expr = "position DIV 20"
    result_df = sequences.with_previous_rows(
        df, ["key"], ["position"], block_expr, ["value"], count
    )
    expected = [
        (p, get_preceding_values(rows, key, p)[::-1][:count]) for key, p, _ in rows
    ]
    assert (
        sorted(map(tuple, result_df.select("position", "previous.value").collect()))
        == expected
    )


def test_fill_forward_spans_all_null_blocks(events):
    rows, df = events
    result_df = sequences.fill_forward(
        df, ["key"], ["position"], "position DIV 7", "value"
    )
    non_null_rows = [row for row in rows if row[2] is not None]
    value_histories = [
        (p, get_preceding_values(non_null_rows, key, p + 1)) for key, p, _ in rows
    ]
    assert collect_sorted_rows(result_df, "position", "value") == [
        (p, values[-1] if values else None) for p, values in value_histories
    ]


def test_mark_first_flags_exactly_one_row_among_duplicates(spark):
    duplicates_df = spark.range(0, 1000, 1, 7).selectExpr(
        "if(id < 998, NULL, id) AS key", "1 AS value"
    )
    marked_df = mark_first(duplicates_df, ["key"], ["value"])
    assert collect_sorted_rows(marked_df.filter("is_first"), "key") == [
        (None,),
        (998,),
        (999,),
    ]
    assert marked_df.count() == 1000


@pytest.mark.parametrize(("small_basket", "min_baskets"), [(100, 3), (4, 3), (2, 2)])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, small_basket, min_baskets
):
    rng = random.Random(2)
    sizes = [1, 2, 3, 4, 4, 9, 12]
    baskets = [sorted(rng.sample(range(14), rng.choice(sizes))) for _ in range(25)]
    support_counts = Counter(
        s for items in baskets for size in (2, 3, 4) for s in combinations(items, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    df = create_local_df(spark, rows, "basket int, item int")
    result_df = Baskets(df, small_basket).frequent_sets(min_baskets, 2, 4)
    assert collect_sorted_rows(result_df) == sorted(
        (list(s), n) for s, n in support_counts.items() if n >= min_baskets
    )


def test_full_catalog_basket_is_counted_without_enumerating_pairs(spark):
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = create_local_df(
        spark, [(1, 5), (1, 6), (2, 7), (2, -1)], "basket bigint, item bigint"
    )
    assert collect_sorted_rows(
        Baskets(large_basket_df.union(small_baskets_df)).frequent_sets(2, 2, 2)
    ) == [([5, 6], 2)]


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(500, 800)),
        (1001, 1000),
        (7, 7),
    ]
    result_df = connected_components(
        create_local_df(spark, edges + edges[:5], "a int, b int"), "a", "b"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(500, 800), 900], 500)
    assert collect_sorted_rows(result_df) == sorted(
        (expected | {1000: 1000, 1001: 1000}).items()
    )


def test_distance_join_handles_dense_tiles_pole_and_antimeridian(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CENTRES_PER_TILE", 3)
    rng = random.Random(4)
    points = [(rng.uniform(-24, -23), rng.uniform(-47, -46)) for _ in range(60)]
    points += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.random(), rng.choice([-1, 1]) * rng.uniform(179.6, 180)) for _ in range(30)
    ]

    def great_circle_km(point_a, point_b):
        (lat1, lng1), (lat2, lng2) = map(math.radians, point_a), map(
            math.radians, point_b
        )
        cosine = math.sin(lat1) * math.sin(lat2)
        cosine += math.cos(lat1) * math.cos(lat2) * math.cos(lng1 - lng2)
        return 6371 * math.acos(min(cosine, 1))

    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    centres_df = create_local_df(spark, rows, "centre int, lat double, lng double")
    result_df = proximity.distance_join(
        centres_df, centres_df.withColumnRenamed("centre", "place"), 50
    )
    expected = [
        (i, j)
        for i, *point_a in rows
        for j, *point_b in rows
        if great_circle_km(point_a, point_b) <= 50
    ]
    assert collect_sorted_rows(result_df, "centre", "place") == expected
