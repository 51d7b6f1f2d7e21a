"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows.

    This triggers a count, and is meant for materialized tables with a bounded row size. A larger
    table is returned unchanged, so joins with it shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions of `df` across tasks. Splitting only applies if the join has its own shuffle
    on both sides and no downstream step relies on its partitioning. Aggregating by the join key
    just before or after the join would silently disable it. Joining on an expression of the key,
    rather than on the bare column, prevents both cases.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"coalesce({key}, {key}) {equality_op} coalesce({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_tiles_expr: str,
    spread_by: str,
) -> DataFrame:
    """Perform a salted many-to-many inner join, splitting each key into tiles of bounded work.

    A key with many rows on both sides can be small in bytes and still dominate the output, which
    AQE does not detect. `num_tiles_expr` is a SQL expression, valid on both sides, for the number
    of tiles (salt buckets) per key. Each left row is assigned to one tile by hashing `spread_by`,
    and each right row is replicated to all tiles.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_tile"]
    salted_left = left.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_tiles_expr}) AS _tile"
    )
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0L, {num_tiles_expr} - 1)) AS _tile"
    )
    shared_columns = [
        name for name in right.columns if name in left.columns and name not in keys
    ]
    return (
        salted_left.repartition(num_partitions, *salted_keys)
        .join(replicated_right.drop(*shared_columns), salted_keys)
        .drop("_tile")
    )
