"""Data quality checks that work on any DataFrame.

A check is a set of SQL aggregates, so all checks on a table are evaluated in a single pass. Check
results are returned as a DataFrame with one row per check and the columns table_name, check_name,
severity, observed, passed, ratio and details (a JSON object).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame

from tiermart.functions.generators import inline_rows
from tiermart.functions.ids import pack_ids, unpack_ids
from tiermart.model import STATE_LENGTH, Field, Table, Tables
from tiermart.operators.frames import aggregate_by, union_all
from tiermart.operators.repeats import count_duplicate_rows

# A constraint violation fails a load, an error rejects it, and a warning is non-blocking.
CONSTRAINT = "constraint"
ERROR = "error"
WARNING = "warning"

ROW_COUNT = "count(*)"


@dataclass(frozen=True)
class Check:
    """A table-level check. It passes if `verdict` is true or, by default, if `observed` is 0.

    `observed`, `verdict`, `ratio` and the values of `details` are SQL aggregate expressions.
    Uniqueness checks list their key columns in `unique_key`.
    """

    name: str
    severity: str
    observed: str
    details: Mapping[str, str] = field(default_factory=dict)
    verdict: str | None = None
    ratio: str = "NULL"
    unique_key: tuple[str, ...] = ()

    def result_sql(self, table_name: str) -> str:
        details = ", ".join(
            f"{value} AS `{key}`" for key, value in self.details.items()
        )
        return (
            f"struct({_sql_string(table_name)} AS table_name, {_sql_string(self.name)} AS check_name, "
            f"{_sql_string(self.severity)} AS severity, bigint({self.observed}) AS observed, "
            f"{self.verdict or f'{self.observed} = 0'} AS passed, double({self.ratio}) AS ratio, "
            f"to_json(struct({details})) AS details)"
        )


def _sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _sql_string_array(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(_sql_string, values))}) AS array<string>)"


def _sql_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def evaluate(
    df: DataFrame, table_name: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the checks in a single aggregation, optionally grouped by the `by` columns.

    Without grouping, an empty table still produces a result for every check.
    """
    return evaluate_for_tables(df, [(table_name, check) for check in checks], by)


def evaluate_for_tables(
    df: DataFrame, checks: Sequence[tuple[str, Check]], by: Sequence[str] = ()
) -> DataFrame:
    """Like `evaluate`, but for data from multiple tables, given (table name, check) pairs."""
    results_sql = ", ".join(
        check.result_sql(table_name) for table_name, check in checks
    )
    return aggregate_by(df, by, results=f"array({results_sql})").selectExpr(
        *by, "inline(results)"
    )


def not_empty() -> Check:
    """Check that the table has at least one row."""
    return Check(
        "not_empty", ERROR, ROW_COUNT, {"row_count": ROW_COUNT}, f"{ROW_COUNT} > 0"
    )


def row_count(expected: int | None) -> Check:
    """Check the row count against the manifest. Passes as skipped if `expected` is None."""
    if expected is None:
        details = {"skipped": "true", "reason": _sql_string("no manifest row count")}
        return Check("row_count", WARNING, ROW_COUNT, details, "true")
    details = {"expected": str(expected), "actual": ROW_COUNT}
    return Check("row_count", ERROR, ROW_COUNT, details, f"{ROW_COUNT} = {expected}")


def has_columns(expected: Sequence[str], actual: Sequence[str]) -> Check:
    """Check that the schema has the expected columns, ignoring extra columns and data types."""
    missing = sorted(set(expected) - set(actual))
    details = {
        "missing_columns": _sql_string_array(missing),
        "actual_columns": _sql_string_array(sorted(actual)),
    }
    return Check("schema", ERROR, str(len(missing)), details)


def key_filled(column: str, with_rate: bool = False) -> Check:
    """Check that a key column has no nulls. If `with_rate`, report the null rate as the ratio."""
    null_count = f"count_if({column} IS NULL)"
    details = {
        "column": _sql_string(column),
        "total": ROW_COUNT,
        "null_count": null_count,
    }
    if not with_rate:
        return Check(f"pk_null_{column}", ERROR, null_count, details)
    null_rate = _sql_ratio(null_count, ROW_COUNT)
    details["null_rate"] = f"round({null_rate}, 4)"
    return Check(f"pk_null_{column}", ERROR, null_count, details, ratio=null_rate)


def key_unique(key: Sequence[str]) -> Check:
    """Check that the number of distinct keys equals the row count.

    A null single-column key counts as a violation. Composite keys use null-safe equality.
    """
    key_sql = key[0] if len(key) == 1 else f"struct({', '.join(key)})"
    duplicates = f"{ROW_COUNT} - count(DISTINCT {key_sql})"
    details = {"pk_cols": _sql_string_array(key), "duplicate_rows": duplicates}
    return Check(
        f"pk_unique_{'_'.join(key)}", ERROR, duplicates, details, unique_key=tuple(key)
    )


def with_duplicate_counts(stored_df: DataFrame, checks: Sequence[Check]) -> list[Check]:
    """Return the checks with `key_unique` duplicate counts precomputed over a whole stored table.

    The results are the same, but evaluating the checks no longer shuffles every key.
    """
    count_sql_by_key = {}
    for key in {check.unique_key for check in checks if check.unique_key}:
        is_null_key = f"{key[0]} IS NULL" if len(key) == 1 else "false"
        duplicate_count = count_duplicate_rows(
            stored_df.filter(f"NOT ({is_null_key})"), key
        )
        count_sql_by_key[key] = f"count_if({is_null_key}) + {duplicate_count}"

    def apply_count(check: Check) -> Check:
        count = count_sql_by_key[check.unique_key]
        return replace(
            check, observed=count, details={**check.details, "duplicate_rows": count}
        )

    return [apply_count(check) if check.unique_key else check for check in checks]


def no_cast_nulls(column: Field) -> Check:
    """Check that no populated raw value was cast to null. Requires the `_unreadable` column."""
    failure_count = (
        f"count_if(find_in_set({_sql_string(column.name)}, _unreadable) > 0)"
    )
    details = {
        "column": _sql_string(column.name),
        "bronze_column": _sql_string(column.source),
        "cast_failures": failure_count,
    }
    return Check(f"cast_nulls_{column.name}", WARNING, failure_count, details)


def min_row_ratio(name: str, severity: str, min_ratio: float, **counts: str) -> Check:
    """Check that the target-to-source row ratio is at least `min_ratio`.

    `counts` holds two named SQL row count expressions: source first, then target. An empty source
    gives a ratio of 0.
    """
    source_count, target_count = counts.values()
    ratio = _sql_ratio(target_count, source_count)
    details = {**counts, "ratio": f"round({ratio}, 4)", "min_ratio": f"{min_ratio}D"}
    return Check(
        name, severity, source_count, details, f"{ratio} >= {min_ratio}D", ratio
    )


def no_rows_where(
    name: str, severity: str, condition: str, label: str = "violations"
) -> Check:
    """Check that no row matches the SQL `condition`. The details report the count under `label`."""
    violations = f"count_if({condition})"
    return Check(name, severity, violations, {label: violations})


def in_range(column: str, bounds: str, severity: str) -> Check:
    """Check that every non-null value in the column satisfies `bounds`, such as '>= 0'."""
    condition = f"{column} {bounds}"
    violations = f"count_if(NOT ({condition}))"
    details = {"condition": _sql_string(condition), "violations": violations}
    return Check(f"range_{column}", severity, violations, details)


def in_time_order(columns: Sequence[str]) -> Check:
    """Check that the timestamp columns are in chronological order.

    Only adjacent columns are compared, and each violating row is counted once.
    """
    is_out_of_order = " OR ".join(
        f"{earlier} > {later}" for earlier, later in pairwise(columns)
    )
    return no_rows_where("timestamp_order", WARNING, is_out_of_order)


def derived_not_null(
    table_name: str, column: str, inputs: Sequence[str], silver_table: str
) -> Check:
    """Check that a derived column is non-null wherever all its silver `inputs` are non-null."""
    condition = " AND ".join(
        [f"{column} IS NULL", *(f"{name} IS NOT NULL" for name in inputs)]
    )
    details = {
        "gold_column": _sql_string(column),
        "silver_table": _sql_string(silver_table),
        "unexpected_nulls": f"count_if({condition})",
    }
    return Check(
        f"transform_null_{table_name}_{column}",
        WARNING,
        f"count_if({condition})",
        details,
    )


def column_constraints(table: Table) -> list[Check]:
    """Return not-null checks for key and required columns, and length checks for state columns."""
    not_null_checks = [
        no_rows_where(f"not_null_{name}", CONSTRAINT, f"{name} IS NULL")
        for name in (*table.key, *table.required_columns)
    ]
    length_checks = [
        no_rows_where(f"length_{name}", CONSTRAINT, f"length({name}) > {STATE_LENGTH}")
        for name in table.state_columns
    ]
    return not_null_checks + length_checks


def primary_key(table: Table) -> Check:
    """Check that the primary key is unique. Keys with nulls are handled by `column_constraints`."""
    key_sql = ", ".join(table.key)
    duplicates = f"count({key_sql}) - count(DISTINCT {key_sql})"
    return Check("primary_key", CONSTRAINT, duplicates, {"violations": duplicates})


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `column` in the child table to `parent_column` in the parent table."""

    child: str
    column: str
    parent: str
    parent_column: str
    severity: str


def find_orphan_keys(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return each foreign key value with no parent (`missing_key`) and its `orphan_rows` count.

    The `link` column is the index into `foreign_keys`. Null never matches a parent. Each table is
    scanned once to emit its parent and foreign key values. A single aggregation matches them, and
    partial aggregation reduces a hot key to one row per task.
    """
    exprs_by_table, target_ids = defaultdict(dict), {}
    for i, fk in enumerate(foreign_keys):
        target_id = target_ids.setdefault(
            (fk.parent, fk.parent_column), len(target_ids)
        )
        exprs_by_table[fk.child][i] = f"{target_id}, string({fk.column}), {i}"
        exprs_by_table[fk.parent][
            fk.parent_column
        ] = f"{target_id}, string({fk.parent_column}), -1"
    keys_df = union_all(
        tables[name].selectExpr(inline_rows("target, id, link", exprs.values()))
        for name, exprs in exprs_by_table.items()
    )
    counts_sql = ", ".join(f"count_if(link = {i})" for i in range(len(foreign_keys)))
    packed_df = pack_ids(keys_df, ["id"])
    counts_df = aggregate_by(
        packed_df,
        ["target", "id"],
        found="some(link = -1)",
        counts=f"array({counts_sql})",
    )
    return (
        unpack_ids(counts_df.filter("id IS NULL OR NOT found"), ["id"])
        .selectExpr("id AS missing_key", "posexplode(counts) AS (link, orphan_rows)")
        .filter("orphan_rows > 0")
    )


def integrity_results(
    tables: Tables, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Check referential integrity by counting orphans. `foreign_keys` is keyed by check name."""
    checks = []
    for i, (name, fk) in enumerate(foreign_keys.items()):
        orphan_count = f"coalesce(sum(if(link = {i}, orphan_rows, 0)), 0)"
        details = {
            "orphan_count": orphan_count,
            "parent_table": _sql_string(fk.parent),
            "parent_col": _sql_string(fk.parent_column),
        }
        checks.append((fk.child, Check(name, fk.severity, orphan_count, details)))
    return evaluate_for_tables(
        find_orphan_keys(tables, list(foreign_keys.values())), checks
    )
