"""Diagnostic reports on the root cause of failed checks, so data can be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.casts import is_cast_failure
from tiermart.functions.generators import inline_rows
from tiermart.functions.measures import sum_money
from tiermart.model import SOURCE_TABLES, Tables
from tiermart.operators.frames import create_local_df, aggregate_by, union_all
from tiermart.operators.joins import lookup_join
from tiermart.quality.checks import ForeignKey, find_orphan_keys
from tiermart.sources.raw import RawTables
from tiermart.storage.scratch import materialize
from tiermart.transforms.orders import REVENUE
from tiermart.transforms.silver import build_clean_tables


def unreadable_values(bronze: Tables) -> DataFrame:
    """Return each populated raw value that fails to cast, with its row and snapshot counts."""

    def find_cast_failures(name: str, df: DataFrame) -> DataFrame:
        fields = SOURCE_TABLES[name].cast_fields
        invalid_value_exprs = (
            f"if({is_cast_failure(f.source, f.kind)}, {f.source}, NULL) AS {f.source}"
            for f in fields
        )
        unpivot_exprs = [f"'{f.source}', {f.source}, '{f.kind}'" for f in fields]
        return (
            df.selectExpr("_snapshot_id", *invalid_value_exprs)
            .selectExpr(
                f"'{name}' AS table_name",
                "_snapshot_id",
                inline_rows("column_name, raw_value, target_type", unpivot_exprs),
            )
            .filter("raw_value IS NOT NULL")
        )

    return aggregate_by(
        union_all(find_cast_failures(name, df) for name, df in bronze.items()),
        ["table_name", "column_name", "raw_value", "target_type"],
        occurrences="count(*)",
        snapshots="count(DISTINCT _snapshot_id)",
    )


def column_profile(bronze: Tables) -> DataFrame:
    """Profile each source column per snapshot: null, blank and exact distinct counts, and lengths.

    Every value goes through the distinct count, so it is tagged with a compact integer column ID
    instead of the table and column names.
    """
    columns = [
        (name, column)
        for name in bronze
        for column in SOURCE_TABLES[name].source_columns
    ]

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        exprs = [
            f"{i}, {column}"
            for i, (table, column) in enumerate(columns)
            if table == name
        ]
        return df.selectExpr("_snapshot_id", inline_rows("id, value", exprs))

    unpivoted_df = union_all(unpivot(name, df) for name, df in bronze.items())
    metrics = {
        "row_count": "sum(copies)",
        "null_count": "sum(if(value IS NULL, copies, 0))",
        "empty_count": "sum(if(trim(value) = '', copies, 0))",
        "distinct_count": "count(value)",
        "min_length": "min(length(value))",
        "max_length": "max(length(value))",
    }
    value_counts_df = aggregate_by(
        unpivoted_df, unpivoted_df.columns, copies="count(*)"
    )
    names_df = create_local_df(
        unpivoted_df.sparkSession,
        [(i, *column) for i, column in enumerate(columns)],
        "id int, table_name string, column_name string",
    )
    stats_df = aggregate_by(
        value_counts_df, ["_snapshot_id AS snapshot_id", "id"], **metrics
    )
    return stats_df.join(names_df, "id").select(
        "table_name", "snapshot_id", "column_name", *metrics
    )


def orphans_with_cause(raw: RawTables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the orphaned foreign key values in the current valid rows, each with its cause.

    The cause is 'invalid' if the key is in the parent's current version, 'removed' if it is only in
    an earlier version, and 'unknown' otherwise. The orphans are materialized first so that, when
    there are few, the parents' full history can be searched without a shuffle.
    """
    fk_df = create_local_df(
        raw.spark,
        [(i, fk.child, fk.column, fk.parent) for i, fk in enumerate(foreign_keys)],
        "link int, table_name string, column_name string, parent string",
    )
    unmatched_df = find_orphan_keys(
        build_clean_tables(raw.current_tables()), foreign_keys
    ).join(fk_df, "link")
    orphans_df = materialize(unmatched_df, "orphans")
    parent_keys_df = union_all(
        raw.all_rows(parent).select(
            F.lit(parent).alias("parent"),
            F.col(column).alias("missing_key"),
            (F.col("_snapshot_id") == raw.current_snapshot_id(parent)).alias(
                "is_current"
            ),
        )
        for parent, column in {
            fk.parent: fk.parent_column for fk in foreign_keys
        }.items()
    )
    join_keys = ["parent", "missing_key"]
    matches_df = aggregate_by(
        lookup_join(parent_keys_df, orphans_df, join_keys, "left_semi"),
        join_keys,
        is_current="some(is_current)",
    )
    return orphans_df.join(matches_df, join_keys, "left").selectExpr(
        "table_name",
        "column_name",
        "missing_key",
        "orphan_rows",
        "CASE WHEN is_current THEN 'invalid' WHEN NOT is_current THEN 'removed' "
        "ELSE 'unknown' END AS cause",
    )


def payment_reconciliation(silver: Tables) -> DataFrame:
    """Reconcile item totals with payments per order ID, whether or not the order exists."""
    billed_df = aggregate_by(silver["order_items"], ["order_id"], billed=REVENUE)
    paid_df = aggregate_by(
        silver["order_payments"], ["order_id"], paid=sum_money("payment_value")
    )
    return billed_df.join(paid_df, "order_id", "full").selectExpr(
        "*",
        "CAST(coalesce(paid, 0) - coalesce(billed, 0) AS decimal(22,2)) AS difference",
        "CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment' "
        "WHEN paid = billed THEN 'matched' WHEN paid > billed THEN 'overpaid' "
        "ELSE 'underpaid' END AS verdict",
    )
