"""Add lineage metadata to rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_lineage_columns(
    df: DataFrame,
    snapshot_id: str | None,
    run_id: str,
    loaded_at: datetime | None,
    source_table: str | None = None,
) -> DataFrame:
    """Add snapshot ID and run ID columns, plus the load timestamp and source table if provided.

    If `loaded_at` is None, any existing `_inserted_at` values are preserved.
    """
    lineage_columns = {
        "_snapshot_id": F.lit(snapshot_id).cast("string"),
        "_run_id": F.lit(run_id),
    }
    optional_values = {"_inserted_at": loaded_at, "_source_table": source_table}
    lineage_columns |= {
        name: F.lit(value) for name, value in optional_values.items() if value
    }
    return df.withColumns(lineage_columns)
