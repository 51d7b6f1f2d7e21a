"""Weekly demand forecasting per product category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.model import Tables
from tiermart.operators.frames import aggregate_by
from tiermart.storage.scratch import materialize
from tiermart.transforms.enrichment import with_product
from tiermart.transforms.orders import sold_items

# Half-life of the exponential decay applied to past weeks when computing category sales shares.
SHARE_HALF_LIFE_WEEKS = 13


def _forecast_total_demand(
    history: DataFrame, first_week: date, weeks: int
) -> list[float]:
    """Forecast total weekly units across categories with a least-squares fit on all past weeks.

    The model has a shared slope and one intercept per calendar month, so seasonal peaks are not
    mistaken for growth. Months with no history use the mean intercept.
    """
    calendar = history.selectExpr("explode(sequence(min(week), -1)) AS week")
    gap_filled = history.unionByName(calendar, allowMissingColumns=True)
    weekly_totals = aggregate_by(gap_filled, ["week"], units="coalesce(sum(units), 0)")
    month_stats = aggregate_by(
        weekly_totals,
        [f"month(date_add(DATE '{first_week}', 7 * week)) AS month"],
        middle="avg(week)",
        mean="avg(units)",
        together="regr_sxy(units, week)",
        spread="regr_sxx(units, week)",
    ).collect()
    slope = sum(row.together for row in month_stats) / (
        sum(row.spread for row in month_stats) or 1
    )
    intercepts = {row.month: row.mean - slope * row.middle for row in month_stats}
    mean_intercept = sum(intercepts.values()) / (len(intercepts) or 1)
    forecast_months = (
        (first_week + timedelta(weeks=week)).month for week in range(weeks)
    )
    return [
        max(intercepts.get(month, mean_intercept) + slope * week, 0.0)
        for week, month in enumerate(forecast_months)
    ]


def forecast_category_demand(
    silver: Tables, first_week: date, weeks: int = 8
) -> DataFrame:
    """Return forecast and actual weekly units from `first_week` onward, trained on earlier sales.

    Individual categories are too noisy to fit separate trends, so the forecast is top-down: total
    demand is extrapolated and allocated to categories by their recent sales shares.
    """
    items = with_product(sold_items(silver), silver).filter(
        "product_category_name IS NOT NULL"
    )
    week = f"int(floor(datediff(order_purchase_date, DATE '{first_week}') / 7)) AS week"
    weekly_sales = materialize(
        aggregate_by(
            items, ["product_category_name AS category", week], units="count(*)"
        ),
        "weekly",
    )
    history = weekly_sales.filter("week < 0")
    weighted_units = f"sum(units * pow(2, week / {SHARE_HALF_LIFE_WEEKS}))"
    shares = aggregate_by(history, ["category"], recent=weighted_units).select(
        "category",
        F.try_divide("recent", history.selectExpr(weighted_units).scalar()).alias(
            "share"
        ),
        F.expr(f"explode(sequence(0, {weeks - 1})) AS week"),
    )
    totals = ", ".join(
        f"{units}D" for units in _forecast_total_demand(history, first_week, weeks)
    )
    return shares.join(weekly_sales, ["category", "week"], "left").selectExpr(
        "category",
        f"date_add(DATE '{first_week}', 7 * week) AS week_start",
        f"coalesce(share, 0) * array({totals})[week] AS forecast_units",
        "coalesce(units, 0) AS actual_units",
    )
