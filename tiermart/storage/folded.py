"""Append-only upserts that never read existing rows, for tables with an order-independent merge."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiermart.storage.batches import BatchTable


class AggregatingTable:
    """A merge-on-read table with one row per key, aggregated by `combine` from all upserted rows.

    `combine` must be commutative, associative and idempotent. An upsert then only has to append
    the incoming rows, and is safe to replay. Rows are never rewritten: a read scans all batches
    and merges them in a single aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._rows = BatchTable(spark, folder, schema)
        self._combine = combine

    def read(self) -> DataFrame:
        batches = self._rows.batches()
        df = self._rows.read(batches).drop("_batch")
        return self._combine(df).select(df.columns) if len(batches) > 1 else df

    def upsert(self, df: DataFrame) -> None:
        self._rows.append(self._combine(df), "upsert")
