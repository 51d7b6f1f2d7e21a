"""Row-level change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that differs between `old_df` and `new_df`, using null-safe equality.

    `action` is insert, update or delete. The structs `old` and `new` hold the non-key columns of
    each side, and are null if the key is missing from that side. For updates, `changed_columns`
    is a sorted, comma-separated list of the columns that differ.
    """
    value_columns = [name for name in new_df.columns if name not in keys]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        aliased_keys = (f"{name} AS _{side}_{name}" for name in keys)
        return df.selectExpr(
            *aliased_keys, f"struct({', '.join(value_columns)}) AS {side}"
        )

    join_condition = F.expr(
        " AND ".join(f"_old_{name} <=> _new_{name}" for name in keys)
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(value_columns)
    )
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), join_condition, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *(f"coalesce(_new_{name}, _old_{name}) AS {name}" for name in keys),
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
            "ELSE 'update' END AS action",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
            "old",
            "new",
        )
    )
