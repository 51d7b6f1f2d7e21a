"""Type casting, validation and deduplication of raw rows.

A typed row passes the row-level constraints if its key and required columns are non-null and its
state columns are within the length limit. Passing rows that are identical are deduplicated. If
different passing rows still share a key, all of them are rejected as a key conflict. The remaining
rows are *valid*.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.casts import is_not_blank, safe_cast
from tiermart.model import STATE_LENGTH, Table
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import mark_first
from tiermart.storage.scratch import materialize

PUBLISHED = "published"


def cast_rows(raw_df: DataFrame, table: Table, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and rename every source column to match the table schema, without dropping rows.

    The SQL expressions in `carry` are evaluated on the raw row and included in the output.
    """
    casts = (
        f"{safe_cast(field.source, field.kind)} AS {field.name}"
        for field in table.fields
    )
    return raw_df.selectExpr(*casts, *carry)


def cast_rows_with_audit(
    raw_df: DataFrame, table: Table, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast rows and add `_unreadable`, a comma-separated list of columns that failed to cast."""
    not_blank_exprs = [
        f"{is_not_blank(field.source)} AS _had_{field.name}"
        for field in table.cast_fields
    ]
    failed_cast_exprs = [
        f"if(_had_{field.name} AND {field.name} IS NULL, '{field.name}', NULL)"
        for field in table.cast_fields
    ]
    return cast_rows(raw_df, table, [*carry, *not_blank_exprs]).selectExpr(
        *table.columns,
        *carry,
        f"concat_ws(',', {', '.join(failed_cast_exprs) or 'NULL'}) AS _unreadable",
    )


def _rejection_reason_sql(table: Table) -> str:
    """Return SQL that yields the first constraint a typed row violates, or null if all pass."""
    reasons = {
        "null_key": [f"{name} IS NULL" for name in table.key],
        "null_required": [f"{name} IS NULL" for name in table.required_columns],
        "long_state": [
            f"length({name}) > {STATE_LENGTH}" for name in table.state_columns
        ],
    }
    cases = (
        f"WHEN {' OR '.join(conditions)} THEN '{name}'"
        for name, conditions in reasons.items()
        if conditions
    )
    return f"CASE {' '.join(cases)} END"


def filter_by_constraints(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return the typed rows that pass all row-level constraints, keeping duplicate keys."""
    return typed_df.filter(f"{_rejection_reason_sql(table)} IS NULL")


def _aggregate_by_key(
    typed_df: DataFrame, table: Table, within: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, whose values are only meaningful when `_agree` is true.

    `_agree` indicates whether all of the key's rows that pass the constraints are identical.

    The single shuffle moves one row and two hashes per key and task, regardless of the number of
    duplicates. Columns are aggregated separately so that unused ones can be pruned. Hashes are
    only compared within a key, so the chance of missing a conflict is 1 in 2**64. Only the leading
    key column, a string, is filtered on. Other failing rows have their values set to null, since
    predicate pushdown would make a filter evaluate the casts a second time.
    """
    keys = [*within, *table.key]
    values_expr = f"if({_rejection_reason_sql(table)} IS NULL, struct({', '.join(table.value_columns)}), NULL)"
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = ", ".join(f"_values.{name} IS NULL" for name in table.value_columns)
    keyed_df = typed_df.filter(f"{table.key[0]} IS NOT NULL").selectExpr(
        *keys, f"{values_expr} AS _values"
    )
    return aggregate_by(
        keyed_df.selectExpr(
            "*", f"if(_values IS NULL, NULL, xxhash64(_values, {null_flags})) AS _hash"
        ),
        keys,
        **{name: f"any_value(_values.{name}, true)" for name in table.value_columns},
        _agree="min(_hash) = max(_hash)",
    )


def get_valid_rows(
    raw_df: DataFrame, table: Table, within: Sequence[str] = ()
) -> DataFrame:
    """Return the valid typed rows, one per key, validating each `within` group independently."""
    by_key = _aggregate_by_key(cast_rows(raw_df, table, within), table, within)
    return by_key.filter("_agree").drop("_agree")


def rows_with_disposition(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast every row and record its validation outcome in `disposition`.

    Valid rows are marked published. Other rows get the first matching reason among null_key,
    null_required, long_state, repeat (all but one of a set of exact duplicates) and key_conflict,
    and keep their source text in the `raw` struct.

    Duplicate keys are found first, using only the key columns. If there are few of them, only
    their rows and the rows that violate a constraint are shuffled.
    """
    typed_df = cast_rows(
        raw_df, table, [f"struct({', '.join(table.source_columns)}) AS raw"]
    )
    key_counts = aggregate_by(typed_df, table.key, _copies="count(*)")
    duplicate_keys = materialize(key_counts.filter("_copies > 1"), "repeated-keys")
    flagged_df = lookup_join(typed_df, duplicate_keys, table.key, "left").withColumn(
        "_fault", F.expr(_rejection_reason_sql(table))
    )
    is_clean = "_copies IS NULL AND _fault IS NULL"
    suspect_df = materialize(flagged_df.filter(f"NOT ({is_clean})"), "suspects")
    conflicts = _aggregate_by_key(suspect_df, table, ()).selectExpr(
        *table.key, "NOT _agree AS _conflict"
    )
    marked_df = mark_first(
        lookup_join(suspect_df, conflicts, table.key, "left"), table.columns, ["raw"]
    )
    classified_df = marked_df.selectExpr(
        *table.columns,
        "raw",
        "CASE WHEN _fault IS NOT NULL THEN _fault WHEN NOT is_first THEN 'repeat' "
        f"WHEN _conflict THEN 'key_conflict' ELSE '{PUBLISHED}' END AS disposition",
    ).withColumn("raw", F.expr(f"if(disposition = '{PUBLISHED}', NULL, raw)"))
    clean_df = flagged_df.filter(is_clean).selectExpr(
        *table.columns, f"'{PUBLISHED}' AS disposition"
    )
    return classified_df.unionByName(clean_df, allowMissingColumns=True)
