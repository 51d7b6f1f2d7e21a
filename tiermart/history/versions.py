"""Comparisons between raw table versions. All versions of a table are validated in one pass."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tiermart.functions.measures import sum_money
from tiermart.model import SOURCE_TABLES
from tiermart.operators.changes import changed_rows
from tiermart.operators.frames import create_local_df, aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.sources.raw import RawTables
from tiermart.transforms.orders import PURCHASE_MONTH, REVENUE


def _assign_snapshot_ids(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Map `_snapshot_id` to `snapshot_id`, emitting a row per matching (source, target) pair."""
    mapping = create_local_df(
        df.sparkSession, pairs, "_snapshot_id string, snapshot_id string"
    )
    return lookup_join(df, mapping, ["_snapshot_id"]).drop("_snapshot_id")


def diff_versions(raw: RawTables, table_name: str) -> DataFrame:
    """Return the `changed_rows` between the valid rows of consecutive versions."""
    snapshot_pairs = list(
        pairwise(version.snapshot_id for version in raw.versions[table_name])
    )
    valid_df = raw.valid_history(table_name)
    return changed_rows(
        _assign_snapshot_ids(valid_df, snapshot_pairs),
        _assign_snapshot_ids(
            valid_df, [(next_id, next_id) for _, next_id in snapshot_pairs]
        ),
        ["snapshot_id", *SOURCE_TABLES[table_name].key],
    )


def build_scd2_history(raw: RawTables, table_name: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged values.

    A version in which the key is missing or invalid also closes a `period`. `valid_to` is the load
    time of the first version after the period, or null if it is still open. Each key has at most
    one row per version, which bounds the window partition size.
    """
    table = SOURCE_TABLES[table_name]
    versions = raw.versions[table_name]
    end_times = [version.loaded_at for version in versions[1:]] + [None]
    timeline = create_local_df(
        raw.spark,
        [
            (v.snapshot_id, i, v.loaded_at, end)
            for i, (v, end) in enumerate(zip(versions, end_times))
        ],
        "_snapshot_id string, position int, loaded_at bigint, replaced_at bigint",
    )
    window = f"OVER (PARTITION BY {', '.join(table.key)} ORDER BY position)"
    is_same_period = (
        f"lag(position) {window} <=> position - 1 AND lag(state) {window} <=> state"
    )
    numbered = (
        lookup_join(raw.valid_history(table_name), timeline, ["_snapshot_id"])
        .selectExpr("*", f"struct({', '.join(table.value_columns)}) AS state")
        .selectExpr("*", f"{is_same_period} AS continues")
        .selectExpr("*", f"int(count_if(NOT continues) {window}) AS period")
    )
    periods = aggregate_by(
        numbered,
        [*table.key, "period", "state"],
        valid_from="timestamp_micros(min(loaded_at))",
        valid_to="timestamp_micros(max_by(replaced_at, position))",
    )
    return periods.select(*table.key, "period", "valid_from", "valid_to", "state.*")


def compute_restated_revenue(raw: RawTables) -> DataFrame:
    """Compute monthly sales as of each snapshot and the revenue change from the previous one."""

    def read_as_of_each_snapshot(name: str) -> DataFrame:
        versions = (
            (raw.version_as_of(name, snapshot), snapshot) for snapshot in raw.snapshots
        )
        pairs = [
            (version.snapshot_id, snapshot) for version, snapshot in versions if version
        ]
        return _assign_snapshot_ids(raw.valid_history(name), pairs)

    order_key = ["snapshot_id", "order_id"]
    order_totals = aggregate_by(
        read_as_of_each_snapshot("order_items"),
        order_key,
        item_count="count(*)",
        revenue=REVENUE,
    )
    sales = lookup_join(
        read_as_of_each_snapshot("orders").join(order_totals, order_key),
        read_as_of_each_snapshot("customers"),
        ["snapshot_id", "customer_id"],
        "left_semi",
    )
    monthly_sales = aggregate_by(
        sales,
        ["snapshot_id AS _snapshot_id", PURCHASE_MONTH],
        item_count="sum(item_count)",
        revenue=sum_money("revenue"),
    )
    # Emit each monthly total for its own snapshot and as the baseline for the next snapshot.
    current_and_previous = _assign_snapshot_ids(
        monthly_sales.selectExpr("*", "_snapshot_id AS origin"),
        [*zip(raw.snapshots, raw.snapshots), *pairwise(raw.snapshots)],
    )
    return aggregate_by(
        current_and_previous.selectExpr("*", "origin = snapshot_id AS is_own"),
        ["snapshot_id", "year_month"],
        item_count="sum(if(is_own, item_count, 0))",
        revenue=sum_money("if(is_own, revenue, 0)"),
        revenue_change=sum_money("if(is_own, revenue, -revenue)"),
    )
