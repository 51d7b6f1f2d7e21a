"""Window operations over groups that are too large for one task.

A standard window sorts each group in a single task. These operators split a group into ordered
blocks, such as days, process each block independently, and carry a small aggregate forward between
blocks. `block` is a SQL expression that must be non-null and non-decreasing along `order`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import top_n_per_key
from tiermart.storage.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition}ORDER BY {', '.join(order)} {frame})"


def magnitude_block(value_expr: str) -> str:
    """Return a log-scale block expression for ordering distinct values: 256 per factor of e."""
    return f"floor(sign({value_expr}) * ln(1 + abs(double({value_expr}))) * 256)"


def with_range_blocks(rows: DataFrame, *order: Column) -> DataFrame:
    """Add `range_block` by range-partitioning any total order into blocks of similar size.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*order).selectExpr(
        "*", "spark_partition_id() AS range_block"
    )
    return materialize(partitioned, "ranges")


def with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    **measures: str,
) -> DataFrame:
    """Add a running total per key for each named measure, excluding the current row."""
    with_blocks = rows.selectExpr("*", f"{block} AS _block")
    block_keys = [*keys, "_block"]
    block_totals = aggregate_by(
        with_blocks,
        block_keys,
        **{name: f"sum({expr})" for name, expr in measures.items()},
    )
    block_window = _over_clause(keys, ["_block"], _PRECEDING_ROWS_FRAME)
    carryover = block_totals.selectExpr(
        *block_keys,
        *(f"sum({name}) {block_window} AS _carried_{name}" for name in measures),
    )
    row_window = _over_clause(block_keys, order, _PRECEDING_ROWS_FRAME)
    return lookup_join(with_blocks, carryover, block_keys, nulls_match=True).selectExpr(
        *rows.columns,
        *(
            f"coalesce(_carried_{name}, 0) + coalesce(sum({expr}) {row_window}, 0) AS {name}"
            for name, expr in measures.items()
        ),
    )


def with_previous_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    columns: Sequence[str],
    count: int = 1,
) -> DataFrame:
    """Add `previous`, an array of the `columns` of up to `count` preceding rows, nearest first."""
    with_blocks = rows.selectExpr(
        "*", f"{block} AS _block", f"struct({', '.join(columns)}) AS _row"
    )
    block_keys = [*keys, "_block"]
    lookback_frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
    block_tails = aggregate_by(
        top_n_per_key(
            with_blocks, block_keys, [f"{expr} DESC" for expr in order], count
        ),
        block_keys,
        _tail="sort_array(collect_list(struct(place, _row)))._row",
    )
    preceding_tails = (
        f"collect_list(_tail) {_over_clause(keys, ['_block'], lookback_frame)}"
    )
    carryover = block_tails.selectExpr(
        *block_keys,
        f"slice(flatten(reverse({preceding_tails})), 1, {count}) AS _carried",
    )
    preceding_rows = (
        f"collect_list(_row) {_over_clause(block_keys, order, lookback_frame)}"
    )
    return lookup_join(with_blocks, carryover, block_keys, nulls_match=True).selectExpr(
        *rows.columns,
        f"slice(concat(reverse({preceding_rows}), _carried), 1, {count}) AS previous",
    )


def fill_forward(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: str, column: str
) -> DataFrame:
    """Forward-fill nulls in `column` with the last non-null value for the same key."""
    with_blocks = rows.selectExpr("*", f"{block} AS _block")
    block_keys = [*keys, "_block"]
    block_last_values = aggregate_by(
        with_blocks,
        block_keys,
        _last=f"max_by({column}, struct({', '.join(order)})) FILTER (WHERE {column} IS NOT NULL)",
    )
    carryover = block_last_values.selectExpr(
        *block_keys,
        f"last(_last, true) {_over_clause(keys, ['_block'], _PRECEDING_ROWS_FRAME)} AS _carried",
    )
    row_window = _over_clause(block_keys, order, "ROWS UNBOUNDED PRECEDING")
    fill_expr = f"coalesce(last({column}, true) {row_window}, _carried) AS {column}"
    return lookup_join(with_blocks, carryover, block_keys, nulls_match=True).selectExpr(
        *(fill_expr if name == column else name for name in rows.columns)
    )


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return `rows_equal` and `rows_below` counts for each key and distinct value of `column`.

    Ties are aggregated before sorting, so a heavily skewed value adds only one row to the sort.
    """
    counts = aggregate_by(rows, [*keys, column], rows_equal="count(*)")
    return with_preceding_totals(
        counts, keys, [column], magnitude_block(column), rows_below="rows_equal"
    )


def fill_gaps(
    totals: DataFrame, keys: Sequence[str], period: str, start: Column, end: Column
) -> DataFrame:
    """Return a row per key for every date or number from `start` to `end`, filling gaps with 0.

    `totals` must have at most one row per key and period, and none outside the range. The number
    of periods therefore bounds the rows per key, so a standard window is sufficient.
    """
    measures = [name for name in totals.columns if name not in (*keys, period)]
    window = _over_clause(keys, [period], "")
    spans = totals.withColumns({"_first": start, "_last": end}).selectExpr(
        *keys,
        *measures,
        f"{period} AS _own",
        f"if(lag({period}) {window} IS NULL, _first, {period}) AS _from",
        f"coalesce(lead({period}) {window} - 1, _last) AS _to",
    )
    return spans.selectExpr(
        "*", f"explode(sequence(_from, _to)) AS {period}"
    ).selectExpr(
        *keys,
        period,
        *(f"if({period} = _own, {name}, 0) AS {name}" for name in measures),
    )
