"""Trends in data quality check results across runs."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.audit.runs import get_run_states
from tiermart.functions.measures import year_month
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.sequences import with_range_blocks, with_preceding_totals
from tiermart.quality.results import latest_results

# JSON keys in `details` under which checks report their bad row counts.
BAD_ROW_KEYS = (
    "null_count",
    "duplicate_rows",
    "cast_failures",
    "orphan_count",
    "violations",
    "unexpected_nulls",
)

_CHECK_KEY = ["layer", "table_name", "check_name"]


def _results_with_layer(check_events: DataFrame, load_events: DataFrame) -> DataFrame:
    layers = get_run_states(load_events).select("run_id", "layer")
    return lookup_join(latest_results(check_events), layers, ["run_id"])


def _with_running_totals(
    df: DataFrame, order_by: list[str], **sum_exprs: str
) -> DataFrame:
    blocks = with_range_blocks(df, *map(F.asc, [*_CHECK_KEY, *order_by]))
    return with_preceding_totals(
        blocks, _CHECK_KEY, order_by, "range_block", **sum_exprs
    )


def find_failure_streaks(check_events: DataFrame, load_events: DataFrame) -> DataFrame:
    """Return each check's failure streaks, numbered chronologically, with their recovery times.

    This is a gaps-and-islands query. A streak's failures and the pass that ends it have the same
    number of preceding passes, so that count is the grouping key.
    """
    results = _results_with_layer(check_events.drop("details", "severity"), load_events)
    results = _with_running_totals(
        results, ["checked_at", "check_id"], passes_before="int(passed)"
    )
    streaks = aggregate_by(
        results,
        [*_CHECK_KEY, "passes_before"],
        failed_runs="count_if(NOT passed)",
        first_failed_at="min(if(passed, NULL, checked_at))",
        last_failed_at="max(if(passed, NULL, checked_at))",
        recovered_at="max(if(passed, checked_at, NULL))",
    )
    numbered = _with_running_totals(
        streaks.filter("failed_runs > 0"), ["passes_before"], streaks_before="1"
    )
    return numbered.selectExpr(
        *_CHECK_KEY,
        "int(streaks_before + 1) AS streak",
        "failed_runs",
        "first_failed_at",
        "last_failed_at",
        "recovered_at",
    )


def _with_bad_row_count(check_events: DataFrame) -> DataFrame:
    """Replace `details` with `bad_rows`, the sum of its integer values under `BAD_ROW_KEYS`."""
    # The JSON parser stops after the first value and returns partial results on error. To verify
    # that `details` is one well-formed value, wrap it in an array followed by a random sentinel.
    sentinel = f"end_{uuid4().hex}"
    fields = ", ".join(f"{key} string" for key in (*BAD_ROW_KEYS, sentinel))
    parsed = F.from_json(
        F.concat(F.lit("["), "details", F.lit(f',{{"{sentinel}":1}}]')),
        f"array<struct<{fields}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    total_expr = " + ".join(
        rf"CAST(coalesce(if({value} RLIKE r'^-?\d+\z', try_cast({value} AS bigint), 0), 0) "
        "AS decimal(20,0))"
        for value in (f"get(parsed, 0).{key}" for key in BAD_ROW_KEYS)
    )
    return (
        check_events.withColumn("parsed", parsed)
        .selectExpr(
            "*", f"if(get(parsed, 1).{sentinel} IS NULL, 0, {total_expr}) AS bad_rows"
        )
        .drop("parsed", "details")
    )


def compute_monthly_trend(check_events: DataFrame, load_events: DataFrame) -> DataFrame:
    """Compute the result count, pass rate and bad row count per month and check."""
    return aggregate_by(
        _results_with_layer(
            _with_bad_row_count(check_events.drop("severity")), load_events
        ),
        [f"{year_month('checked_at')} AS year_month", *_CHECK_KEY],
        results="count(*)",
        pass_rate="avg(int(passed))",
        bad_rows="CAST(sum(bad_rows) AS decimal(38,0))",
    )
