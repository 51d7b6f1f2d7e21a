"""Helpers for creating, combining and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its `table_name`."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", *columns)
        for name, df in tables.items()
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the SQL expressions in `keys` and compute the named SQL aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the `row_count` per `table_name` in one job. Empty tables are omitted."""
    return aggregate_by(union_tables(tables), ["table_name"], row_count="count(*)")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows of metadata.

    Converting through Arrow yields a local relation of known size that needs no Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
