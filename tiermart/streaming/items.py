"""Streaming jobs for order items."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.functions.casts import is_not_blank, safe_cast
from tiermart.functions.measures import sum_money
from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import aggregate_by
from tiermart.operators.validity import filter_by_constraints, cast_rows
from tiermart.storage.keyed import KeyedTable
from tiermart.streaming.feeds import read_parquet_stream
from tiermart.streaming.job import StreamingJob
from tiermart.streaming.totals import RunningTotals, aggregate_with_new_flag
from tiermart.transforms.orders import REVENUE

_ITEMS = SOURCE_TABLES["order_items"]


class BronzeItemIngest(StreamingJob):
    """Ingests order item files into bronze exactly once and tracks data quality per snapshot.

    The quality counts come from a second query on the bronze table, so they reflect stored data.
    """

    _SCHEMA = (
        f"{_ITEMS.text_schema}, _source_file string, _run_id string, _inserted_at timestamp, "
        "_snapshot_id string"
    )

    @cached_property
    def counts(self) -> KeyedTable:
        schema = (
            "snapshot_id string, row_count bigint, null_key_rows bigint, "
            "unreadable_prices bigint, price_total decimal(22,2)"
        )
        return KeyedTable(self.spark, f"{self.folder}/counts", schema, ["snapshot_id"])

    def start_loading(self, source_df: DataFrame) -> StreamingQuery:
        """Append raw rows from `read_csv_stream`, adding the run ID and micro-batch timestamp."""
        audit_cols = {
            "_run_id": F.lit(str(uuid4())),
            "_inserted_at": F.current_timestamp(),
        }
        writer = (
            source_df.withColumns(audit_cols)
            .writeStream.format("parquet")
            .partitionBy("_snapshot_id")
        )
        return self._start("bronze", writer.option("path", f"{self.folder}/bronze"))

    def start_counting(self) -> StreamingQuery:
        """Update the quality counts for each bronze micro-batch. Call after `start_loading`."""
        bronze_df = read_parquet_stream(
            self.spark, f"{self.folder}/bronze", self._SCHEMA
        )
        counts_df = aggregate_by(
            bronze_df.selectExpr("*", f"{safe_cast('price', 'money')} AS amount"),
            ["_snapshot_id AS snapshot_id"],
            row_count="count(*)",
            null_key_rows="count_if(order_id IS NULL OR order_item_id IS NULL)",
            unreadable_prices=f"count_if({is_not_blank('price')} AND amount IS NULL)",
            price_total=sum_money("coalesce(amount, 0)"),
        )
        writer = counts_df.writeStream.outputMode("update")
        return self._start(
            "counts", writer.foreachBatch(lambda df, _: self.counts.upsert(df))
        )

    def bronze(self) -> DataFrame:
        """Read the bronze rows from all committed micro-batches."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/bronze")


class CategoryRevenue(StreamingJob):
    """Maintains item count and revenue per snapshot and English category, ignoring duplicates."""

    @cached_property
    def totals(self) -> RunningTotals:
        return RunningTotals(
            self.spark,
            f"{self.folder}/totals",
            "snapshot_id string, category_en string, item_count bigint, revenue decimal(22,2)",
            ["snapshot_id", "category_en"],
            item_count="sum(item_count)",
            revenue=sum_money("revenue"),
        )

    def start(self, raw_items_df: DataFrame, products_df: DataFrame) -> StreamingQuery:
        """Start aggregating bronze items. `products_df` is static and read in every micro-batch."""
        items_df = filter_by_constraints(
            cast_rows(raw_items_df, _ITEMS, ["_snapshot_id AS snapshot_id"]), _ITEMS
        )
        categories_df = products_df.selectExpr(
            "product_id", "product_category_name_en AS category_en"
        )

        def compute_increments(batch_df: DataFrame) -> DataFrame:
            # Pre-aggregate by product so that best sellers do not skew the join.
            new_df = batch_df.filter("is_new")
            group_keys = ["snapshot_id", "product_id"]
            sales_df = aggregate_by(
                new_df, group_keys, item_count="count(*)", revenue=REVENUE
            )
            return sales_df.join(categories_df, "product_id", "left")

        flagged_df = aggregate_with_new_flag(items_df, items_df.columns)
        return self._start("totals", self.totals.fed_by(flagged_df, compute_increments))
