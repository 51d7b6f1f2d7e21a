"""Approximate aggregates from mergeable sketches, and a deterministic sample for audits."""

import math

from pyspark.sql import DataFrame

from tiermart.functions.generators import inline_rows
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.picks import top_n_per_key
from tiermart.transforms.enrichment import with_product
from tiermart.transforms.orders import PURCHASE_MONTH, sold_items, with_buyer

# 2^15 registers take at most 16 KiB and give a standard error of 0.6 percent.
SKETCH_LG_K = 15

# A percentile's relative rank error within its group is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2000


def buyer_sketches(silver: Tables) -> DataFrame:
    """Count items sold and build a HyperLogLog sketch of their buyers per category and month."""
    return aggregate_by(
        with_product(sold_items(silver), silver),
        ["product_category_name AS category", PURCHASE_MONTH],
        item_count="count(*)",
        # Hash the ID first because the sketch ignores empty strings.
        buyers=f"hll_sketch_agg(xxhash64(customer_unique_id), {SKETCH_LG_K})",
    )


def buyer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category, by month and overall (period 'all')."""
    return aggregate_by(
        sketches.selectExpr("*", "explode(array(year_month, 'all')) AS period"),
        ["category", "period"],
        item_count="sum(item_count)",
        buyer_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def delivery_percentiles(silver: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times, in whole seconds, per buyer state and month."""
    delivered = with_buyer(
        silver["orders"].filter("delivered_customer_at IS NOT NULL"), silver
    )
    micros = "(unix_micros(delivered_customer_at) - unix_micros(order_purchase_ts))"
    seconds = f"({micros} - pmod({micros}, 1000000)) DIV 1000000"
    delivery_stats = aggregate_by(
        delivered,
        ["customer_state", PURCHASE_MONTH],
        order_count="count(*)",
        seconds=f"percentile_approx({seconds}, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    percentiles = (
        f"seconds[{i}] AS p{percent}_seconds" for i, percent in enumerate((50, 90, 99))
    )
    return delivery_stats.selectExpr(
        "customer_state", "year_month", "order_count", *percentiles
    )


def hot_keys(df: DataFrame, columns: list[str], min_share: float = 0.005) -> DataFrame:
    """Find the values in each of `columns` that account for at least `min_share` of a snapshot's rows.

    Builds a frequent-items sketch per snapshot and column in a single pass. The sketch overcounts by
    less than a quarter of `min_share`. Values below half of `min_share` are never reported.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    sketches = aggregate_by(
        df,
        ["_snapshot_id AS snapshot_id"],
        snapshot_rows="count(*)",
        **{
            f"top_{name}": f"approx_top_k({name}, {top_k}, {max_items_tracked})"
            for name in columns
        },
    )
    unpivot_expr = inline_rows(
        "column_name, top", (f"'{name}', top_{name}" for name in columns)
    )
    return (
        sketches.selectExpr("*", unpivot_expr)
        .selectExpr("*", "inline(top) AS (key_value, row_estimate)")
        .filter(
            f"key_value IS NOT NULL AND row_estimate >= snapshot_rows * {0.75 * min_share}D"
        )
        .select(
            "snapshot_id", "column_name", "key_value", "row_estimate", "snapshot_rows"
        )
    )


def audit_sample(silver: Tables, per_stratum: int = 20) -> DataFrame:
    """Sample orders by lowest ID hash, stratified by status and month, and add sampling weights."""
    stratum_keys = ["order_status", "year_month"]
    orders = silver["orders"].selectExpr("order_id", "order_status", PURCHASE_MONTH)
    sample = top_n_per_key(orders, stratum_keys, ["sha2(order_id, 256)"], per_stratum)
    return sample.join(
        aggregate_by(orders, stratum_keys, stratum_size="count(*)"), stratum_keys
    ).selectExpr(
        *orders.columns,
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
