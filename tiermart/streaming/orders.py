"""Streaming jobs for orders, which are resent in every delivery and can arrive months late."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiermart.model import SOURCE_TABLES, Table
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import last_per_key
from tiermart.operators.validity import filter_by_constraints, cast_rows
from tiermart.storage.batches import BatchTable
from tiermart.storage.files import Files
from tiermart.storage.folded import AggregatingTable
from tiermart.streaming.job import StreamingJob
from tiermart.streaming.totals import RunningTotals, aggregate_with_new_flag

# Maximum difference between the load times of an order and its payments.
MATCH_WINDOW = "INTERVAL 1 HOUR"

_ORDERS = SOURCE_TABLES["orders"]
_PAYMENTS = SOURCE_TABLES["order_payments"]
_AUDIT_EXPRS = ["_snapshot_id AS snapshot_id", "_inserted_at"]


class OrderState(StreamingJob):
    """Maintains the latest known state of each order, regardless of duplicates or arrival order."""

    @cached_property
    def states(self) -> AggregatingTable:
        schema = (
            "order_id string, snapshot_id string, order_status string, "
            "delivered_customer_at timestamp, first_seen_at timestamp, last_seen_at timestamp"
        )
        return AggregatingTable(
            self.spark, f"{self.folder}/states", schema, _latest_order_states
        )

    def start(self, raw_orders_df: DataFrame) -> StreamingQuery:
        """Start upserting bronze orders. The table holds all state, and replays are idempotent."""
        orders_df = cast_rows(
            raw_orders_df.filter("order_id IS NOT NULL"), _ORDERS, _AUDIT_EXPRS
        )
        states_df = orders_df.selectExpr(
            "order_id",
            "snapshot_id",
            "order_status",
            "delivered_customer_at",
            "_inserted_at AS first_seen_at",
            "_inserted_at AS last_seen_at",
        )
        writer = states_df.writeStream.foreachBatch(
            lambda df, _: self.states.upsert(df)
        )
        return self._start("states", writer)


def _latest_order_states(states: DataFrame) -> DataFrame:
    sort_cols = ["last_seen_at", "snapshot_id", "order_status", "delivered_customer_at"]
    latest_df = last_per_key(
        states, ["order_id"], sort_cols, earliest="min(first_seen_at)"
    )
    return latest_df.drop("first_seen_at").withColumnRenamed(
        "earliest", "first_seen_at"
    )


class DailyOrders(StreamingJob):
    """Maintains the exact distinct order count and the first and last purchase times per day."""

    @cached_property
    def days(self) -> RunningTotals:
        return RunningTotals(
            self.spark,
            f"{self.folder}/days",
            "purchase_date date, order_count bigint, first_purchase_ts timestamp, "
            "last_purchase_ts timestamp",
            ["purchase_date"],
            order_count="sum(order_count)",
            first_purchase_ts="min(first_purchase_ts)",
            last_purchase_ts="max(last_purchase_ts)",
        )

    def start(self, raw_orders_df: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of bronze orders by purchase date."""
        orders_df = cast_rows(raw_orders_df, _ORDERS)
        flagged_df = aggregate_with_new_flag(
            orders_df.filter("order_id IS NOT NULL AND order_purchase_ts IS NOT NULL"),
            ["to_date(order_purchase_ts) AS purchase_date", "order_id"],
            first_purchase_ts="min(order_purchase_ts)",
            last_purchase_ts="max(order_purchase_ts)",
        )

        def compute_increments(batch_df: DataFrame) -> DataFrame:
            # Count each order once per day, but let duplicates update the min and max timestamps.
            return batch_df.selectExpr("*", "bigint(is_new) AS order_count")

        return self._start("days", self.days.fed_by(flagged_df, compute_increments))


class OrderPayments(StreamingJob):
    """Joins payments to orders from the same snapshot when loaded within an hour of each other.

    A stream-stream join would shuffle all payments of an order to one state partition and buffer
    entire deliveries in the state store. Instead, rows are buffered in a table and each
    micro-batch uses a batch join, where adaptive query execution handles skew. This also allows
    either side to arrive first or arbitrarily late. The table is partitioned by load hour, and
    each micro-batch reads only the partitions that can contain matches.
    """

    _MATCH = (
        "snapshot_id string, order_id string, order_status string, order_purchase_ts timestamp, "
        "payment_sequential int, payment_type string, payment_value decimal(12,2)"
    )

    @cached_property
    def _matches(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/matches", self._MATCH)

    def start(
        self, raw_orders_df: DataFrame, raw_payments_df: DataFrame
    ) -> StreamingQuery:
        """Start joining the bronze order and payment streams."""
        orders_df, payments_df = (
            filter_by_constraints(
                cast_rows(df, table, [*_AUDIT_EXPRS, f"'{table.name}' AS feed"]), table
            )
            for df, table in ((raw_orders_df, _ORDERS), (raw_payments_df, _PAYMENTS))
        )
        combined_df = orders_df.unionByName(payments_df, allowMissingColumns=True)
        return self._start("matches", combined_df.writeStream.foreachBatch(self._match))

    def matches(self) -> DataFrame:
        """Read the matches from all committed micro-batches."""
        return self._matches.read().drop("_batch")

    def _store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Buffer a micro-batch and return all rows in the same and adjacent hour partitions.

        A replayed batch is written twice, which is safe because rows are deduplicated downstream.
        """
        buffer_dir = f"{self.folder}/arrivals"
        hour_expr = "floor(unix_seconds(_inserted_at) / 3600)"
        df = batch_df.selectExpr("*", f"{batch_id}L AS _batch")
        df.selectExpr("*", f"{hour_expr} AS hour").write.partitionBy("hour").parquet(
            buffer_dir, "append"
        )
        hours_df = df.selectExpr(
            f"explode(sequence({hour_expr} - 1, {hour_expr} + 1))"
        ).distinct()
        partition_paths = [
            f"{buffer_dir}/hour={hour}" for (hour,) in hours_df.collect()
        ]
        reader = batch_df.sparkSession.read.schema(df.schema)
        return reader.parquet(*filter(Files(self.spark).exists, partition_paths))

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer a micro-batch, then write the matches where either side first appeared in it."""
        buffered_df = self._store(batch_df, batch_id)
        join_keys = ["snapshot_id", "order_id"]
        new_df = buffered_df.filter(f"_batch = {batch_id}")
        affected_df = lookup_join(
            buffered_df, new_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

        def deduplicate(table: Table, side: str) -> DataFrame:
            dedup_keys = [
                "snapshot_id",
                *table.columns,
                f"_inserted_at AS {side}_loaded_at",
            ]
            df = affected_df.filter(f"feed = '{table.name}'")
            return aggregate_by(df, dedup_keys, **{f"{side}_batch": "min(_batch)"})

        joined_df = lookup_join(
            deduplicate(_PAYMENTS, "payment"), deduplicate(_ORDERS, "order"), join_keys
        )
        matches_df = joined_df.filter(
            f"greatest(order_batch, payment_batch) = {batch_id} "
            f"AND abs(order_loaded_at - payment_loaded_at) <= {MATCH_WINDOW}"
        )
        self._matches.append_once(
            matches_df.to(StructType.fromDDL(self._MATCH)), str(batch_id)
        )
