"""Streaming file sources for landing directories. Each file is read exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import Table
from tiermart.sources.csv import parse_lines
from tiermart.sources.records import TEXT_OPTIONS, whole_file_session

# Approximate micro-batch size limit, so a backlog is not processed in a single batch.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read incoming Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(path)


def read_csv_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream CSV files from `_snapshot_id=<id>` subdirectories, with source columns as strings.

    Records may end with LF or CRLF. A malformed file fails the query, and nothing from its
    micro-batch is committed.
    """
    reader = whole_file_session(spark).readStream.options(**TEXT_OPTIONS)
    lines_df = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).text(path)
    return parse_lines(lines_df, table)
