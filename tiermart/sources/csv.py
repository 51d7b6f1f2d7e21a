"""Lossless reading and writing of the CSV dialect used by deliveries.

Files are UTF-8 with a header and an optional byte order mark. Each record ends with LF or CRLF,
which is optional for the last record. Null is an unquoted empty field and an empty string is two
quotes. A field with a comma, quote or line break is quoted and its quotes are doubled. A backslash
is not an escape character.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import Table
from tiermart.sources.records import (
    TEXT_OPTIONS,
    RecordScanner,
    group_by_file,
    file_lines,
    whole_file_session,
)
from tiermart.storage.scratch import scratch_folder

# Each file is hashed and validated by a single task, so large tables need many files.
MAX_RECORDS_PER_FILE = 1_000_000

_SNAPSHOT_SUBFOLDER_EXPR = "substring_index(substring_index(_metadata.file_path, '/_snapshot_id=', -1), '/', 1)"
# Spark's partition directory name for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LINE_OPTIONS = {
    "header": True,
    "mode": "FAILFAST",
    "escape": '"',
    # Left unset, this defaults to NUL, and a NUL after a quote is dropped.
    "charToEscapeQuoteEscaping": '"',
    # A non-empty sentinel distinguishes "" from null, and a random one won't collide with the data.
    "nullValue": uuid4().hex,
    # Column pruning hides wrong field counts and misparses some quoted values.
    "columnPruning": False,
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or folder as strings, mapping fields to the source columns by position.

    Malformed input, including a record with the wrong number of fields, fails the job.
    """
    lines_df = whole_file_session(spark).read.options(**TEXT_OPTIONS).text(path)
    return parse_lines(lines_df, table).select(*table.source_columns)


def read_csv_lines(
    spark: SparkSession, path: str, table: Table, line_ending: str | None = None
) -> DataFrame:
    """Like `read_csv`, for files already known to be well-formed with no multiline records.

    Spark can split these files across tasks. Without a `line_ending`, any line ending is accepted.
    """
    reader = spark.read.schema(table.text_schema).options(**_LINE_OPTIONS)
    return reader.csv(path, lineSep=line_ending)


def read_csv_snapshots(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the `_snapshot_id=<id>` partitions into a scratch table, failing fast on malformed input.

    Well-formed files with one record per line are split across tasks for validation and parsing.
    Only the remaining files are scanned sequentially.
    """
    irregular_paths = _find_irregular_files(spark, folder, table)
    is_irregular = F.col("_metadata.file_path").isin(irregular_paths)
    reader = spark.read.schema(table.text_schema).options(**_LINE_OPTIONS)
    regular_df = reader.csv(folder, recursiveFileLookup=True).filter(~is_irregular)
    # The ID is percent-encoded in the directory name and again in its URI. Neither encodes "+".
    snapshot_id_sql = f"nullif({_SNAPSHOT_SUBFOLDER_EXPR}, '{_HIVE_DEFAULT_PARTITION}')"
    for _ in range(2):
        escaped_sql = (
            f"regexp_replace({snapshot_id_sql}, '%(?![0-9A-Fa-f]{{2}})', '%25')"
        )
        snapshot_id_sql = f"url_decode(replace({escaped_sql}, '+', '%2B'))"
    regular_df = regular_df.selectExpr(
        *table.source_columns, f"nullif({snapshot_id_sql}, '') AS _snapshot_id"
    )
    path = f"{scratch_folder(spark, 'parsed')}/rows"
    regular_df.write.parquet(path)
    if irregular_paths:
        lines_df = whole_file_session(spark).read.options(**TEXT_OPTIONS).text(folder)
        irregular_df = parse_lines(lines_df.filter(is_irregular), table)
        irregular_df.drop("_source_file").write.parquet(path, "append")
    return spark.read.schema(regular_df.schema).parquet(path)


def parse_lines(text_df: DataFrame, table: Table) -> DataFrame:
    """Parse a batch or streaming scan of unsplit files, read with `TEXT_OPTIONS`, into source columns.

    Also adds `_source_file` and, as a string, the ID from any `_snapshot_id=<id>` partition.
    """
    lines_df = file_lines(text_df, f"{_SNAPSHOT_SUBFOLDER_EXPR} AS subfolder")
    schema = f"{table.text_schema}, _snapshot_id string, _source_file string"
    return lines_df.mapInArrow(
        partial(_parse_batches, list(table.source_columns)), schema
    )


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write string columns as CSV to a new folder, optionally partitioned by the given columns."""
    df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(folder)


def _find_irregular_files(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return the paths of files with a malformed record or a line break inside a value."""
    field_pattern = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
    record_pattern = rf"\A{field_pattern}(?:,{field_pattern}){{{len(table.source_columns) - 1}}}\r?\z"
    lines_df = spark.read.options(**TEXT_OPTIONS).text(folder)
    irregular_df = lines_df.filter(
        ~(F.is_valid_utf8("value") & F.col("value").rlike(record_pattern))
    )
    return [
        path
        for (path,) in irregular_df.select("_metadata.file_path").distinct().collect()
    ]


def _parse_batches(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for metadata, chunks in group_by_file(batches):
        # The ID is percent-encoded in the directory name and again in its URI.
        snapshot_id = (
            unquote(
                unquote(metadata["subfolder"].removeprefix(_HIVE_DEFAULT_PARTITION))
            )
            or None
        )
        audit_values = {
            "_snapshot_id": snapshot_id,
            "_source_file": metadata["_source_file"],
        }
        for columns in RecordScanner(metadata["_source_file"], len(names)).columns(
            chunks
        ):
            row_count = len(columns[0])
            audit_columns = [
                pa.repeat(value, row_count).cast(pa.string())
                for value in audit_values.values()
            ]
            yield pa.record_batch(columns + audit_columns, [*names, *audit_values])
