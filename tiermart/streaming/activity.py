"""Pipeline run monitoring based on the stream of load events."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators.frames import aggregate_by
from tiermart.storage.catalog import ENDED, FAILED, LOADED
from tiermart.streaming.job import StreamingJob
from tiermart.streaming.totals import RunningTotals, aggregate_with_new_flag

# An inactivity gap longer than this starts a new burst.
MAX_GAP_MINUTES = 30

# Aggregates used both to roll up events into slots and to merge slots into bursts.
_BURST_MERGE_AGGREGATES = {
    "burst_start": "min(burst_start)",
    "burst_end": "max(burst_end)",
    "event_count": "sum(event_count)",
    "loaded_events": "sum(loaded_events)",
    "failed_events": "sum(failed_events)",
    "ended": "some(ended)",
}


class RunActivity(StreamingJob):
    """Sessionizes each run's events into bursts of activity to show where it stalled and resumed.

    Session windows would require a watermark, dropping late events, and would shuffle an entire
    run to one task. Instead, events are aggregated in tumbling windows (slots) no longer than the
    maximum gap, so all events in a slot belong to the same burst. Slots are merged at read time,
    so a late event can still connect two bursts.
    """

    @cached_property
    def _slots(self) -> RunningTotals:
        schema = (
            "run_id string, slot bigint, burst_start timestamp, burst_end timestamp, "
            "event_count bigint, loaded_events bigint, failed_events bigint, ended boolean"
        )
        keys = ["run_id", "slot"]
        return RunningTotals(
            self.spark, f"{self.folder}/slots", schema, keys, **_BURST_MERGE_AGGREGATES
        )

    def start(self, load_events_df: DataFrame) -> StreamingQuery:
        """Start a query that deduplicates load events and aggregates them into slots."""

        def compute_increments(batch_df: DataFrame) -> DataFrame:
            return batch_df.filter("is_new").selectExpr(
                "run_id",
                f"floor(unix_seconds(event_time) / {MAX_GAP_MINUTES * 60}) AS slot",
                "event_time AS burst_start",
                "event_time AS burst_end",
                "1L AS event_count",
                f"bigint(status = '{LOADED}') AS loaded_events",
                f"bigint(status = '{FAILED}') AS failed_events",
                f"status = '{ENDED}' AS ended",
            )

        flagged_df = aggregate_with_new_flag(
            load_events_df, ["event_id", "run_id", "status", "event_time"]
        )
        return self._start("slots", self._slots.fed_by(flagged_df, compute_increments))

    def bursts(self) -> DataFrame:
        """Return one row per run and burst, including bursts that are still in progress."""
        run_window = "OVER (PARTITION BY run_id ORDER BY slot)"
        exceeds_gap = f"burst_start > lag(burst_end) {run_window} + INTERVAL {MAX_GAP_MINUTES} MINUTES"
        sessionized_df = (
            self._slots.read()
            .selectExpr("*", f"{exceeds_gap} AS after_gap")
            .selectExpr("*", f"count_if(after_gap) {run_window} AS burst")
        )
        return aggregate_by(
            sessionized_df, ["run_id", "burst"], **_BURST_MERGE_AGGREGATES
        ).drop("burst")
