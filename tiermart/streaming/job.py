"""Base class that manages a streaming job's output directory, trigger and checkpoints."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiermart.session import use_utc

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


class StreamingJob:
    """A job that stores its tables and checkpoints in `folder` and resumes from them on restart.

    With a `trigger_interval` such as '1 minute', it runs until stopped. Without one, it processes
    all available data and terminates. `state_partitions` sets the number of state store partitions
    (default: one per core). It cannot change after the first start, so size it for future state.
    Late rows are never dropped, so most state never expires. On a cluster, use the RocksDB state
    store, as `session_builder` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def _start(self, checkpoint_name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.trigger(**self._trigger)
        # A query copies the session config on start, so the setting can be restored right after.
        with _START_LOCK:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self._state_partitions)
            try:
                return writer.start(
                    checkpointLocation=f"{self.folder}/checkpoints/{checkpoint_name}"
                )
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
