"""Helpers for running DuckDB on a directory of Parquet tables and comparing results with Spark."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiermart.crosscheck import expected_sql, build_statement
from tiermart.session import run_concurrently


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def expected_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named DuckDB reference query and return its rows."""
    return run_duckdb(build_statement(name), data_dir).to_pylist()


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, with timestamps as integers to avoid time zone and year range issues."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""

    def describe_schema(table: pa.Table) -> list[str]:
        return [
            f"{field.name} {str(field.type).partition('[')[0]}"
            for field in table.schema
        ]

    actual = actual_df.toArrow()
    assert describe_schema(actual) == describe_schema(
        expected
    ), f"found {describe_schema(actual)}"
    actual_rows = _normalize_rows(actual)
    reference_rows = _normalize_rows(expected)
    for row, reference_row in zip(actual_rows, reference_rows):
        assert all(
            map(_values_equal, row, reference_row)
        ), f"found {row}, expected {reference_row}"
    assert len(actual_rows) == len(
        reference_rows
    ), f"{len(actual_rows)} of {len(reference_rows)} rows"


def assert_matches_duckdb(
    spark: SparkSession, query: Callable, data_dirs: list[str]
) -> None:
    """Assert that the query matches its DuckDB reference, checking all directories concurrently."""

    def compare(data_dir: str) -> None:
        try:
            assert_same_table(
                query(spark, data_dir), run_duckdb(expected_sql(query), data_dir)
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, compare, data_dirs)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
