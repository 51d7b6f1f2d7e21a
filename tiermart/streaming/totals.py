"""Exact running totals over streams with duplicate and arbitrarily late rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tiermart.operators.frames import aggregate_by
from tiermart.storage.keyed import KeyedTable


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Emit one row per key in each micro-batch, with its running aggregates and an `is_new` flag.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all its rows have the same batch timestamp.
    """
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    return aggregate_by(
        timestamped_df, keys, is_new="min(_batch_time) = max(_batch_time)", **aggregates
    )


class RunningTotals:
    """A persisted aggregate table that merges each micro-batch exactly once.

    `merge_exprs` maps each non-key column to the SQL aggregate that merges its values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        **merge_exprs: str,
    ):
        self._table = KeyedTable(spark, folder, f"{schema}, batch_id bigint", key)
        self._combiners = merge_exprs

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def fed_by(
        self,
        flagged_df: DataFrame,
        compute_increments: Callable[[DataFrame], DataFrame],
    ) -> DataStreamWriter:
        """Return a writer that computes each micro-batch's increments and merges them in.

        `flagged_df` is the output of `aggregate_with_new_flag`.
        """
        writer = flagged_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda df, batch_id: self._add(compute_increments(df), batch_id)
        )

    def _add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Merge increments into the totals. Each row stores its last batch ID to skip replays."""
        totals_df = aggregate_by(
            increments_df.unionByName(self._table.read(), allowMissingColumns=True),
            self._table.key,
            **self._combiners,
            is_due=f"some(batch_id IS NULL) AND coalesce(max(batch_id), -1) < {batch_id}",
        )
        self._table.upsert(
            totals_df.filter("is_due").selectExpr("*", f"{batch_id}L AS batch_id")
        )
