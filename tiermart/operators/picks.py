"""First, last and top-N row selection per key without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiermart.operators.frames import aggregate_by


def _select_row_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    fields = [
        expr if expr in value_columns else f"{expr} AS _order{i}"
        for i, expr in enumerate(order)
    ]
    fields += [name for name in value_columns if name not in order]
    aggregated = aggregate_by(
        rows, keys, _row=f"{agg_func}(struct({', '.join(fields)}))", **aggregates
    )
    return aggregated.selectExpr(
        *keys, *(f"_row.{name}" for name in value_columns), *aggregates
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in `order` with nulls first.

    Partial aggregation means each task emits one row per key however many it reads. Ties are
    broken by the remaining columns. Additional `aggregates` are computed in the same pass.
    """
    return _select_row_per_key("min", rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key, using the same ordering as `first_per_key`."""
    return _select_row_per_key("max", rows, keys, order, aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so large groups are reduced map-side.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {n}"
    )


def mark_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep all rows and set `is_first` on exactly one per key, even among exact duplicates.

    Each input partition yields one candidate per key, and only those are ranked in a single task.
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join(order)

    def is_first_expr(shard: str) -> str:
        return f"row_number() OVER (PARTITION BY {partition_by}, {shard} ORDER BY {order_by}) = 1"

    return (
        rows.selectExpr("*", "spark_partition_id() AS _shard")
        .selectExpr("*", f"{is_first_expr('_shard')} AS _nominee")
        .selectExpr(
            "*", f"_nominee AND {is_first_expr('if(_nominee, -1, _shard)')} AS is_first"
        )
        .drop("_shard", "_nominee")
    )
