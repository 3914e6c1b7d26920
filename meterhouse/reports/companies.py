"""Taxi company market share and performance. Company names are matched exactly unless noted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from meterhouse.functions.arithmetic import cast_money, safe_divide
from meterhouse.functions.labels import normalize_name
from meterhouse.functions.metrics import metrics
from meterhouse.operators.ordering import (
    assign_range_blocks,
    add_running_sums,
    top_n_per_group,
)
from meterhouse.operators.totals import roll_up, aggregate_totals
from meterhouse.scratch import materialize

SCORECARD_MEASURES = ("tips_total", "miles_total", "seconds_total")


def revenue_concentration(by_company: DataFrame) -> DataFrame:
    """Compute each company's revenue rank, market share and cumulative market share."""
    order = [desc_nulls_last("revenue_total"), asc_nulls_last("company")]
    blocks = assign_range_blocks(roll_up(by_company, ["company"]), order)
    ranked = add_running_sums(
        blocks, [], order, {"place": "1", "earned": "coalesce(revenue_total, 0)"}
    )
    return ranked.selectExpr(
        "company",
        "CAST(place AS INT) AS revenue_rank",
        "trips",
        "revenue_total",
        f"{safe_divide('revenue_total', 'earned_overall')} AS market_share",
        f"{safe_divide('earned', 'earned_overall')} AS cumulative_share",
    )


def top_companies(by_month_and_company: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top non-null companies by revenue, with their share of its total."""
    companies = materialize(roll_up(by_month_and_company, ["month_start", "company"]))
    monthly_revenue = companies.groupBy("month_start").agg(
        expr("sum(revenue_total) AS market")
    )
    eligible = companies.filter("company IS NOT NULL AND revenue_total IS NOT NULL")
    order = [desc("revenue_total"), "company"]
    leaders = top_n_per_group(eligible, ["month_start"], order, count, "revenue_rank")
    return leaders.join(monthly_revenue, "month_start").selectExpr(
        "month_start",
        "revenue_rank",
        "company",
        "trips",
        "revenue_total",
        f"{safe_divide('revenue_total', 'market')} AS market_share",
    )


def scorecard(by_company: DataFrame) -> DataFrame:
    """Compute average ticket, tip rate, speed and revenue per mile from ``SCORECARD_MEASURES``."""
    return roll_up(by_company, ["company"]).select(
        "company",
        "trips",
        "revenue_total",
        *metrics("avg_ticket", "tip_rate", "speed_mph", "revenue_per_mile"),
    )


def totals_by_normalised_name(by_company: DataFrame) -> DataFrame:
    """Aggregate totals by normalized company name and report the most common spelling.

    Normalization ignores case, accents and extra whitespace. It is applied after aggregation, so
    it runs once per spelling rather than once per trip.
    """
    by_spelling = roll_up(by_company, ["company"])
    normalized = by_spelling.selectExpr(
        "*", f"{normalize_name('company')} AS company_key"
    )
    most_common_spelling = (
        "min_by(company, struct(-trips, company)) FILTER (WHERE company IS NOT NULL)"
    )
    return roll_up(
        normalized,
        ["company_key"],
        f"{most_common_spelling} AS usual_spelling",
        "count(company) AS spellings",
    ).select("company_key", "usual_spelling", "spellings", "trips", "revenue_total")


def zone_concentration(trips: DataFrame) -> DataFrame:
    """Compute the market leader, top-three share and Herfindahl index per month and pickup area.

    Only non-null companies with positive revenue in that month and area are included.
    """
    market_keys = ["month_start", "community_area"]
    eligible_trips = trips.withColumnRenamed(
        "pickup_community_area", "community_area"
    ).filter("community_area IS NOT NULL AND company IS NOT NULL")
    company_totals = aggregate_totals(eligible_trips, [*market_keys, "company"]).filter(
        "revenue_total > 0"
    )
    market_totals = company_totals.groupBy(*market_keys).agg(
        expr("count(*) AS companies"),
        expr(f"{cast_money('sum(revenue_total)')} AS revenue_total"),
        expr("sum(pow(revenue_total, 2)) AS squares"),
    )
    top_three = top_n_per_group(
        company_totals, market_keys, [desc("revenue_total"), "company"], 3, "place"
    )
    leaders = top_three.groupBy(*market_keys).agg(
        expr("min_by(company, place) AS leader"),
        expr("max(revenue_total) AS leader_revenue"),
        expr("sum(revenue_total) AS top3_revenue"),
    )
    return market_totals.join(leaders, market_keys).selectExpr(
        *market_keys,
        "companies",
        "revenue_total",
        "leader",
        f"{safe_divide('leader_revenue', 'revenue_total')} AS leader_share",
        f"{safe_divide('top3_revenue', 'revenue_total')} AS top3_share",
        "squares / pow(revenue_total, 2) AS hhi",
    )
