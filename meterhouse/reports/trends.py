"""Rolling trends and anomaly detection. Windows use calendar days, so gaps do not extend them."""

from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.functions.arithmetic import growth_rate, cast_money
from meterhouse.operators.totals import roll_up
from meterhouse.scratch import materialize


def _group_lagged_days(daily_totals: DataFrame, lags_expr: str) -> GroupedData:
    """Shift each row forward by every lag (``ago``) in ``lags_expr`` and group by shifted date."""
    lagged = daily_totals.selectExpr(
        "dt AS day", "trips", "revenue_total", f"explode({lags_expr}) AS ago"
    )
    return lagged.selectExpr("*", "date_add(day, ago) AS dt").groupBy("dt")


def rolling_revenue(by_date: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 28-day totals, month-to-date revenue and week-over-week growth."""

    def sum_revenue(condition: str) -> str:
        return cast_money(f"sum(revenue_total) FILTER (WHERE {condition})")

    rolling_totals = _group_lagged_days(
        roll_up(by_date, ["dt"]), "sequence(0, 30)"
    ).agg(
        expr("min(ago) = 0 AS has_trips"),
        expr(f"{sum_revenue('ago = 0')} AS revenue_total"),
        expr("sum(trips) FILTER (WHERE ago < 7) AS trips_7d"),
        expr(f"{sum_revenue('ago < 7')} AS revenue_7d"),
        expr(f"{sum_revenue('ago < 28')} AS revenue_28d"),
        expr(f"{sum_revenue('ago < dayofmonth(dt)')} AS revenue_mtd"),
        expr(
            f"{growth_rate(sum_revenue('ago < 7'), sum_revenue('ago BETWEEN 7 AND 13'))} AS week_growth"
        ),
    )
    return rolling_totals.filter("has_trips").drop("has_trips")


def revenue_anomalies(
    by_date: DataFrame, tolerance: Decimal = Decimal("0.4")
) -> DataFrame:
    """Compare each date's revenue with the same weekday in the previous four weeks.

    At least three of those dates must have trips; their lower median is the expected revenue.
    Dates without trips are reported as 'no_data', since a missing load is the most likely anomaly.
    """
    daily_totals = materialize(roll_up(by_date, ["dt"]))
    revenue = "coalesce(revenue_total, 0)"
    with_history = _group_lagged_days(daily_totals, "sequence(0, 28, 7)").agg(
        expr("coalesce(max(trips) FILTER (WHERE ago = 0), 0) AS trips"),
        expr(f"{cast_money(f'sum(if(ago = 0, {revenue}, 0))')} AS revenue_total"),
        expr(f"sort_array(collect_list({revenue}) FILTER (WHERE ago > 0)) AS peers"),
    )
    last_date = daily_totals.agg(F.max("dt")).scalar()
    eligible_dates = with_history.filter("size(peers) >= 3").filter(
        col("dt") <= last_date
    )
    return eligible_dates.selectExpr(
        "dt",
        "trips",
        "revenue_total",
        f"{cast_money('peers[1]')} AS expected_revenue",
        f"""CASE
            WHEN trips = 0 THEN 'no_data'
            WHEN revenue_total > peers[1] * {1 + tolerance} THEN 'high'
            WHEN revenue_total < peers[1] * {1 - tolerance} THEN 'low'
            ELSE 'normal'
        END AS verdict""",
    )
