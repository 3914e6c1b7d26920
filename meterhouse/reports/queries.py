"""Entry points that compute each report directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.fact import explode_trip_zones
from meterhouse.operators.totals import aggregate_totals
from meterhouse.reports import (
    companies,
    demand,
    estimates,
    executive,
    geography,
    trends,
)
from meterhouse.sources.inputs import read_for_parsing, read_trips
from meterhouse.sources.trial import create_sandbox_warehouse


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business metrics per month and overall."""
    return executive.headline_metrics(read_trips(spark, data_dir))


def executive_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, trip count, average ticket and the exact P99 per date."""
    return executive.daily_trend(read_trips(spark, data_dir))


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip count and revenue with month-over-month growth."""
    return executive.monthly_comparison(
        aggregate_totals(read_trips(spark, data_dir), ["dt"])
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of trips and revenue."""
    return executive.payment_mix(
        aggregate_totals(read_trips(spark, data_dir), ["payment_type"])
    )


def payment_revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares, tips, tolls, extras and the unexplained residual per month and payment type."""
    return executive.payment_components(read_trips(spark, data_dir))


def premium_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose total exceeds the daily or overall P99."""
    return executive.premium_trips(read_trips(spark, data_dir))


def daily_total_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each date's trip totals into 100 equal-frequency buckets."""
    return executive.total_buckets(read_trips(spark, data_dir))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for every dashboard filter on month, company and payment type."""
    return executive.metrics_cube(read_trips(spark, data_dir))


def rolling_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing and month-to-date revenue, and week-over-week growth."""
    return trends.rolling_revenue(aggregate_totals(read_trips(spark, data_dir), ["dt"]))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies by comparing each date's revenue with the same weekday in recent weeks."""
    return trends.revenue_anomalies(
        aggregate_totals(read_trips(spark, data_dir), ["dt"])
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market share and cumulative share of companies ranked by revenue."""
    return companies.revenue_concentration(
        aggregate_totals(read_trips(spark, data_dir), ["company"])
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by revenue in each month."""
    return companies.top_companies(
        aggregate_totals(read_trips(spark, data_dir), ["month_start", "company"])
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average ticket, tip rate, speed and revenue per mile for each company."""
    trips = read_trips(spark, data_dir)
    return companies.scorecard(
        aggregate_totals(trips, ["company"], *companies.SCORECARD_MEASURES)
    )


def company_spelling_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per company with its spelling variants merged."""
    return companies.totals_by_normalised_name(
        aggregate_totals(read_trips(spark, data_dir), ["company"])
    )


def zone_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration per month and pickup area."""
    return companies.zone_concentration(read_trips(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue for each hour of the day."""
    return demand.demand_by_hour(
        aggregate_totals(read_trips(spark, data_dir), ["hour"])
    )


def speed_and_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed and duration for each hour of the day."""
    trips = read_trips(spark, data_dir)
    return demand.speed_and_duration_by_hour(
        aggregate_totals(trips, ["hour"], *demand.PACE_MEASURES)
    )


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and trip count for each day of the week."""
    return demand.revenue_by_weekday(
        aggregate_totals(read_trips(spark, data_dir), ["dt"])
    )


def weekly_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of each weekday by demand."""
    return demand.weekly_peak_hours(
        aggregate_totals(read_trips(spark, data_dir), ["dt", "hour"])
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per company and date."""
    return demand.peak_concurrency(read_trips(spark, data_dir))


def traffic_delay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of actual to expected trip duration per pickup area and hour."""
    return demand.delay_index(read_trips(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup areas and top ten dropoff areas by trip count."""
    return geography.top_zones(
        aggregate_totals(
            explode_trip_zones(read_trips(spark, data_dir)), geography.ZONE_KEYS
        )
    )


def zone_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per trip for each pickup and dropoff area."""
    by_zone = aggregate_totals(
        explode_trip_zones(read_trips(spark, data_dir)), geography.ZONE_KEYS
    )
    return geography.zone_average_ticket(by_zone)


def centroid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue for each pickup and dropoff centroid."""
    return geography.centroid_demand(read_trips(spark, data_dir))


def premium_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup and dropoff area's share of trips above the overall P99."""
    return geography.premium_zones(read_trips(spark, data_dir))


def route_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose total exceeds three times their route's median."""
    return geography.route_overcharges(read_trips(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per origin-destination pair, compared with the reverse direction."""
    return geography.origin_destination_matrix(read_trips(spark, data_dir))


def approx_daily_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date's median, P90 and P99 trip total."""
    return estimates.daily_percentiles(read_trips(spark, data_dir))


def approx_company_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's median and P99 from stored daily histograms."""
    table = create_sandbox_warehouse(spark, data_dir).table(estimates.COMPANY_SUMMARIES)
    published = table.with_rows(
        estimates.build_total_histograms(read_trips(spark, data_dir))
    ).publish()
    return estimates.company_percentiles(published.read())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source feed's approximate distinct trip count and delivered record count."""
    return estimates.estimate_distinct_trips(
        read_for_parsing(spark, data_dir, "trip_feed")
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-to-point routes with at least 0.1% of the geolocated trips."""
    return estimates.busiest_routes(read_trips(spark, data_dir))


def dashboard_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of each date's trips."""
    display_columns = ("company", "payment_type", "pickup_community_area", "trip_total")
    sample = estimates.daily_sample(read_trips(spark, data_dir))
    return sample.select("trip_id", "trip_date", *display_columns, "weight")
