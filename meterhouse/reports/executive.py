"""Revenue over time, payment types and premium trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from meterhouse.functions.arithmetic import growth_rate, cast_money, safe_divide
from meterhouse.functions.metrics import metrics
from meterhouse.functions.times import truncate_to_month
from meterhouse.operators.kpis import BUCKETS
from meterhouse.operators.quantiles import (
    P99,
    compute_ntile_buckets,
    quantile,
    rank_values,
    value_counts,
)
from meterhouse.operators.totals import (
    roll_up,
    sum_measures,
    aggregate_totals,
    add_overall_totals,
)
from meterhouse.scratch import broadcast_if_small, materialize

COMPONENTS = ("fare_total", "tips_total", "tolls_total", "extras_total")


def totals_with_p99(trips: DataFrame, key: str, *extra_measures: str) -> DataFrame:
    """Compute :func:`aggregate_totals` and the exact ``p99_total`` per date or month, and overall.

    The grand total row has a null ``key``. Both levels are computed together, so the trips are
    scanned once and their totals ranked once.
    """
    by_total = aggregate_totals(trips, [key, "trip_total"], *extra_measures)
    exploded = by_total.withColumn(key, explode(array(key, lit(None))))
    zero_count_row = trips.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS trips"
    )
    levels = exploded.unionByName(zero_count_row, allowMissingColumns=True)
    counts = materialize(roll_up(levels, [key, "trip_total"]))
    ranked = rank_values(
        counts.selectExpr("*", "trips AS frequency"), [key], "trip_total"
    )
    p99 = quantile("trip_total", P99).alias("p99_total")
    return ranked.groupBy(key).agg(*sum_measures(counts), p99)


def headline_metrics(trips: DataFrame) -> DataFrame:
    """Compute the business metrics per month and overall (null ``month_start``)."""
    required_measures = (
        "tips_total",
        "miles_total",
        "seconds_total",
        "trips_with_seconds",
    )
    return totals_with_p99(trips, "month_start", *required_measures).select(
        "month_start",
        "trips",
        "revenue_total",
        "tips_total",
        *metrics("avg_ticket", "tip_rate"),
        "p99_total",
        *metrics("avg_minutes", "speed_mph", "revenue_per_mile"),
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, average ticket and the exact P99 trip total per date."""
    counts = value_counts(
        trips.withColumnRenamed("trip_date", "dt"), ["dt"], "trip_total"
    )
    date_groups = rank_values(counts, ["dt"], "trip_total").groupBy("dt")
    revenue = expr(f"{cast_money('sum(trip_total * frequency)')} AS revenue_total")
    p99 = quantile("trip_total", P99).alias("p99_total")
    return trend_of_days(date_groups.agg(expr("sum(frequency) AS trips"), revenue, p99))


def trend_of_days(days: DataFrame) -> DataFrame:
    """Build the :func:`daily_trend` report from the output of :func:`totals_with_p99` by ``dt``."""
    daily_totals = days.filter("dt IS NOT NULL")
    return daily_totals.select(
        "dt", "trips", "revenue_total", *metrics("avg_ticket"), "p99_total"
    )


def monthly_comparison(by_date: DataFrame) -> DataFrame:
    """Compute month-over-month growth, which is null if the previous calendar month is missing."""
    active_days = "CAST(count(*) AS INT) AS active_days"
    monthly_totals = roll_up(
        roll_up(by_date, ["dt"]),
        [f"{truncate_to_month('dt')} AS month_start"],
        active_days,
    )
    # Emit each row for its own month and the next, so one groupBy pairs consecutive months.
    lagged = monthly_totals.selectExpr("*", "explode(array(0, 1)) AS ago")
    with_previous = lagged.groupBy(
        expr("add_months(month_start, ago) AS month_start")
    ).agg(
        expr("max(active_days) FILTER (WHERE ago = 0) AS active_days"),
        expr("max(trips) FILTER (WHERE ago = 0) AS trips"),
        expr("max(revenue_total) FILTER (WHERE ago = 0) AS revenue_total"),
        expr("max(trips) FILTER (WHERE ago = 1) AS prev_trips"),
        expr("max(revenue_total) FILTER (WHERE ago = 1) AS prev_revenue"),
    )
    return with_previous.filter("trips IS NOT NULL").selectExpr(
        "*",
        f"{growth_rate('trips', 'prev_trips')} AS trips_growth",
        f"{growth_rate('revenue_total', 'prev_revenue')} AS revenue_growth",
    )


def payment_mix(by_payment: DataFrame) -> DataFrame:
    """Compute each payment type's share of total trips and revenue."""
    return add_overall_totals(roll_up(by_payment, ["payment_type"])).selectExpr(
        "payment_type",
        "trips",
        "revenue_total",
        f"{safe_divide('trips', 'overall.trips')} AS trip_share",
        f"{safe_divide('revenue_total', 'overall.revenue_total')} AS revenue_share",
    )


def payment_components(trips: DataFrame) -> DataFrame:
    """Compute the revenue breakdown and share of tipped trips per month and payment type."""
    keys = ["month_start", "payment_type"]
    component_sum = " + ".join(f"coalesce({name}, 0)" for name in COMPONENTS)
    return aggregate_totals(
        trips, keys, *COMPONENTS, "tipped_trips", "trips_with_tips"
    ).select(
        *keys,
        "trips",
        *COMPONENTS,
        "revenue_total",
        expr(
            f"{cast_money(f'coalesce(revenue_total, 0) - ({component_sum})')} AS unexplained_total"
        ),
        *metrics("tipped_share"),
    )


def premium_trips(trips: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return the trips whose total exceeds the exact daily or overall 99th percentile.

    Pass stored :func:`totals_with_p99` results by ``dt`` as ``days`` to avoid recomputing them.
    """
    priced_trips = trips.filter("trip_total IS NOT NULL")
    if days is None:
        days = materialize(totals_with_p99(priced_trips, "dt"))
    thresholds = days.selectExpr("dt AS trip_date", "p99_total AS day_p99").withColumn(
        "overall_p99", days.filter("dt IS NULL").select("p99_total").scalar()
    )
    flagged = priced_trips.join(broadcast_if_small(thresholds), "trip_date").selectExpr(
        "trip_id",
        "trip_date",
        "company",
        "trip_total",
        "day_p99",
        "overall_p99",
        "trip_total > day_p99 AS above_day",
        "trip_total > overall_p99 AS above_overall",
    )
    return flagged.filter("above_day OR above_overall")


def total_buckets(trips: DataFrame) -> DataFrame:
    """Split each date's trip totals into 100 equal-frequency buckets.

    ``top_bucket_max`` is the value stored as ``p99_trip_total`` in the daily KPI table.
    """
    with_dt = trips.withColumnRenamed("trip_date", "dt")
    buckets = compute_ntile_buckets(with_dt, ["dt"], "trip_total", BUCKETS).groupBy(
        "dt", "bucket"
    )
    top_bucket_max = (
        f"max(if(bucket = {BUCKETS}, max_total, NULL)) OVER (PARTITION BY dt)"
    )
    return buckets.agg(
        expr("sum(frequency) AS trips"),
        expr("min(trip_total) AS min_total"),
        expr("max(trip_total) AS max_total"),
        expr(f"{cast_money('sum(trip_total * frequency)')} AS revenue_total"),
    ).selectExpr("*", f"{top_bucket_max} AS top_bucket_max")


def metrics_cube(trips: DataFrame) -> DataFrame:
    """Compute the metrics for every grouping set of month, company and payment type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for company and 1 for
    payment type. Trips are pre-aggregated so the cube does not expand the fact rows eightfold.
    """
    keys = ["month_start", "company", "payment_type"]
    base_totals = aggregate_totals(
        trips, keys, "tips_total", "miles_total", "seconds_total"
    )
    rollup_level = expr("CAST(grouping_id() AS INT) AS rollup_level")
    return (
        base_totals.cube(*keys)
        .agg(rollup_level, *sum_measures(base_totals))
        .select(
            "rollup_level",
            *keys,
            "trips",
            "revenue_total",
            "tips_total",
            *metrics("avg_ticket", "tip_rate", "speed_mph", "revenue_per_mile"),
        )
    )
