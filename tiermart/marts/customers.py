"""Customer marts: RFM (recency, frequency, monetary) scores, cohort retention and repeat purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.generators import inline_rows
from tiermart.functions.measures import sum_money, year_month
from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.operators.sequences import (
    fill_gaps,
    cumulative_value_counts,
    with_range_blocks,
)
from tiermart.storage.scratch import materialize
from tiermart.transforms.orders import sold_orders, with_buyer

SCORE_LEVELS = 5
RECENT_DAYS = 90

# Maps each score to its metric expression, signed so that higher is better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}

_BLOCK_DAY_KEYS = ["person", "range_block", "day"]
_BEFORE_RECENT_WINDOW = (
    f"ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {RECENT_DAYS + 1} PRECEDING"
)


def buyer_activity(silver: Tables) -> DataFrame:
    """Compute recency in days, order count and total spend for each buyer.

    Recency is relative to the latest purchase by any buyer. The per-buyer aggregate is materialized
    because every consumer scans it more than once.
    """
    buyers = materialize(
        aggregate_by(
            sold_orders(silver),
            ["customer_unique_id"],
            last_purchase="max(order_purchase_date)",
            frequency="count(*)",
            monetary=sum_money("revenue"),
        ),
        "buyers",
    )
    as_of_date = buyers.selectExpr("max(last_purchase)").scalar()
    recency = F.datediff(as_of_date, "last_purchase").alias("recency_days")
    return buyers.select("customer_unique_id", recency, "frequency", "monetary")


def rfm_scores(silver: Tables) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM metric by the fraction of buyers ranked strictly lower.

    A score depends only on four quintile thresholds. These are derived from the counts of distinct
    values, which avoids a global sort of the buyers.
    """
    buyers = buyer_activity(silver)
    metric_rows = (
        f"'{score}', CAST({metric} AS decimal(22,2))"
        for score, metric in _RFM_SCORE_EXPRS.items()
    )
    cumulative_counts = cumulative_value_counts(
        buyers.selectExpr(inline_rows("score, merit", metric_rows)), ["score"], "merit"
    ).withColumn("people", buyers.selectExpr("count(*)").scalar())
    quintiles = range(1, SCORE_LEVELS)
    threshold_exprs = ", ".join(
        f"min(if(score = '{score}' AND rows_below * {SCORE_LEVELS} >= people * {quintile}, "
        f"merit, NULL)) AS {score}_{quintile}"
        for score in _RFM_SCORE_EXPRS
        for quintile in quintiles
    )
    thresholds = cumulative_counts.selectExpr(f"struct({threshold_exprs})").scalar()

    def build_score_expr(score: str) -> str:
        indicators = (
            f"if({_RFM_SCORE_EXPRS[score]} >= thresholds.{score}_{quintile}, 1, 0)"
            for quintile in quintiles
        )
        return f"1 + {' + '.join(indicators)} AS {score}"

    with_thresholds = buyers.withColumn("thresholds", thresholds)
    return with_thresholds.selectExpr(
        *buyers.columns, *map(build_score_expr, _RFM_SCORE_EXPRS)
    )


def cohort_retention(silver: Tables) -> DataFrame:
    """Compute the fraction of each monthly cohort that ordered in its first and each later month."""
    month_number = "year(order_purchase_date) * 12 + month(order_purchase_date) - 1"
    buyer_months = aggregate_by(
        with_buyer(silver["orders"], silver),
        ["customer_unique_id"],
        months=f"collect_set({month_number})",
    )
    cohort_activity = aggregate_by(
        buyer_months.selectExpr(
            "array_min(months) AS first_month", "explode(months) AS month"
        ),
        ["first_month", "month"],
        active_buyers="count(*)",
    )
    last_month = cohort_activity.selectExpr("max(month)").scalar()
    cohort_size = "first(active_buyers) OVER (PARTITION BY first_month ORDER BY month)"
    cohort_start = "make_date(int(first_month DIV 12), pmod(first_month, 12) + 1, 1)"
    return fill_gaps(
        cohort_activity, ["first_month"], "month", F.col("first_month"), last_month
    ).selectExpr(
        f"{year_month(cohort_start)} AS cohort",
        "month - first_month AS months_since",
        f"{cohort_size} AS cohort_size",
        "active_buyers",
        f"active_buyers / {cohort_size} AS retention",
    )


def _cross_block_totals(orders: DataFrame) -> DataFrame:
    """Compute carry-over values per block and day for the few buyers whose orders may span blocks."""
    boundary_buyers = aggregate_by(
        orders, ["range_block"], person="min(person)"
    ).select("person")
    daily_totals = aggregate_by(
        # Safe to broadcast: one row per block, and there are no more blocks than shuffle partitions.
        orders.join(boundary_buyers.hint("broadcast"), "person", "left_semi"),
        _BLOCK_DAY_KEYS,
        orders="count(*)",
        last_state="max(struct(order_purchase_ts, order_id, state)).state",
    )
    preceding_blocks = (
        "ORDER BY range_block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    buyer_window = "OVER (PARTITION BY person ORDER BY range_block, day)"
    return daily_totals.selectExpr(
        *_BLOCK_DAY_KEYS,
        f"sum(orders) OVER (PARTITION BY person {preceding_blocks}) AS earlier_orders",
        f"lag(day) {buyer_window} AS earlier_day",
        f"lag(last_state) {buyer_window} AS earlier_state",
        f"coalesce(sum(orders) OVER (PARTITION BY person {_BEFORE_RECENT_WINDOW}), 0) AS old_orders",
    )


def repeat_purchase_gaps(silver: Tables) -> DataFrame:
    """Number each buyer's orders, compare each to the previous one, and count those in the prior 90 days.

    A reseller may have too many orders for one task. To handle this skew, orders are
    range-partitioned into even blocks by buyer and time. Each block is processed independently,
    and only daily aggregates are carried across block boundaries.
    """
    purchases = with_buyer(silver["orders"], silver).selectExpr(
        "order_id",
        "order_purchase_ts",
        "customer_unique_id AS person",
        "customer_state AS state",
        "unix_date(order_purchase_date) AS day",
    )
    orders = with_range_blocks(
        purchases, *map(F.asc, ["person", "order_purchase_ts", "order_id"])
    )
    carryover = materialize(_cross_block_totals(orders), "carried")
    block_partition = "PARTITION BY range_block, person"
    block_window = f"OVER ({block_partition} ORDER BY day, order_purchase_ts, order_id)"
    order_number = f"coalesce(earlier_orders, 0) + row_number() {block_window}"
    old_order_count = f"coalesce(old_orders, count(*) OVER ({block_partition} {_BEFORE_RECENT_WINDOW}))"
    return lookup_join(orders, carryover, _BLOCK_DAY_KEYS, "left").selectExpr(
        "order_id",
        "person AS customer_unique_id",
        f"int({order_number}) AS order_number",
        f"day - coalesce(lag(day) {block_window}, earlier_day) AS days_since_previous",
        f"state != coalesce(lag(state) {block_window}, earlier_state) AS changed_state",
        f"{order_number} - 1 - {old_order_count} AS orders_prior_90d",
    )
