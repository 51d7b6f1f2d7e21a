"""Structured warehouse logging: one JSON record per run event, human-readable and SQL-queryable."""

import json
import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiermart.operators.frames import create_local_df
from tiermart.storage.files import Files

RUN_STARTED = "run_started"
RUN_ENDED = "run_ended"
TABLE_LOAD = "table_load"
CHECK_FAILED = "check_failed"

# `delivery` is the latest delivery at log time. Gold does not build it if its silver run failed.
LOG_SCHEMA = """
    timestamp timestamp, level string, logger string, message string, event string,
    delivery string, layer string, snapshot_id string, run_id string, table_name string,
    status string, rows_inserted bigint, duration_seconds double, cause string,
    check_name string, severity string, details string
"""


class JsonFormatter(logging.Formatter):
    """Formats each log record as a single-line JSON object, including any extra `fields`."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "timestamp": datetime.fromtimestamp(record.created, UTC).isoformat(),
            "level": record.levelname,
            "logger": record.name,
            "message": record.getMessage(),
            **getattr(record, "fields", {}),
        }
        if record.exc_info:
            entry["exception"] = self.formatException(record.exc_info)
        return json.dumps(entry)


class StoredLog(logging.Handler):
    """Persists logs to a directory. Object stores cannot append, so `flush` writes a new file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.setFormatter(JsonFormatter())
        self._spark = spark
        self._folder = folder
        self._files = Files(spark)
        self._lines: list[str] = []

    def write(
        self, logger: logging.Logger, level: int, message: str, **fields: object
    ) -> None:
        """Store a record regardless of level, and forward it to `logger` if `level` is enabled."""
        record = logger.makeRecord(logger.name, level, "", 0, message, (), None)
        record.fields = fields
        self.handle(record)
        if logger.isEnabledFor(level):
            logger.handle(record)

    def emit(self, record: logging.LogRecord) -> None:
        self._lines.append(f"{self.format(record)}\n")

    def flush(self) -> None:
        with self.lock:
            lines, self._lines = self._lines, []
        if lines:
            log_date = datetime.now(UTC).date()
            self._files.create_text(
                f"{self._folder}/{log_date}/{uuid4().hex}.json", "".join(lines)
            )

    def read(self) -> DataFrame:
        if not self._files.exists(self._folder):
            return create_local_df(self._spark, [], LOG_SCHEMA)
        return self._spark.read.json(self._folder, LOG_SCHEMA, recursiveFileLookup=True)
