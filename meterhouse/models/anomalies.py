"""Trip anomaly scoring that distinguishes errors from legitimate premium rides.

A high total alone is weak evidence, since valid trips such as airport rides can be expensive. Each
trip is therefore compared with others on its route, using signals that are stable for valid trips.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import quantile_rank
from meterhouse.operators.quantiles import MEDIAN, P99, value_counts
from meterhouse.quality.trips import CHECKS, UNEXPLAINED_CENTS
from meterhouse.schemas import ROUTE_KEYS, START_COLUMN
from meterhouse.scratch import broadcast_if_small, materialize

_MILES, _FARE, _TOTAL = (
    f"CAST({name} AS DOUBLE)" for name in ("trip_miles", "fare", "trip_total")
)

# Signals are log-scaled, with offsets so that very short or cheap rides are not outliers.
SIGNALS = {
    "fare_rate": f"ln(1 + {_FARE}) - ln(2 + {_MILES} + trip_seconds / 480)",
    "markup": f"ln(10 + {_TOTAL}) - ln(10 + {_FARE})",
    "pace": f"ln(120D + trip_seconds) - ln(0.5 + {_MILES})",
    "distance": f"ln(1 + {_MILES})",
    "total": f"ln(1 + {_TOTAL})",
}

# Inclusive outlier threshold, in robust standard deviations.
THRESHOLD = 5

# Routes with fewer trips fall back to citywide statistics.
MIN_ROUTE_TRIPS = 20

# Signals are binned in steps of 2%, which limits a histogram to about 2,000 bins.
_BIN_WIDTH = 0.02

# Spread is the IQR divided by that of a standard normal distribution, floored at _MIN_SPREAD.
_MIN_SPREAD = 0.15
_NORMAL_IQR = 1.349

# Totals may include a small fee that is not itemized, such as a card surcharge.
_UNLISTED_FEE_CENTS = 50

# (reason, verdict, SQL condition) for each error, in priority order.
_ERROR_RULES = (
    ("negative_amount", "billing_error", CHECKS["negative_amount"]),
    (
        "total_mismatch",
        "billing_error",
        f"abs({UNEXPLAINED_CENTS}) > {_UNLISTED_FEE_CENTS}",
    ),
    ("markup", "billing_error", f"markup >= {THRESHOLD}"),
    ("no_duration", "meter_fault", CHECKS["no_duration"]),
    ("too_fast", "meter_fault", CHECKS["too_fast"]),
    ("ends_before_start", "meter_fault", CHECKS["ends_before_start"]),
    ("pace", "meter_fault", f"pace >= {THRESHOLD}"),
    ("fare_rate", "billing_error", f"fare_rate >= {THRESHOLD}"),
)


def score_trips(trips: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, ``verdict`` and, for errors, ``main_reason``.

    The score is the largest absolute robust z-score of any signal, plus ``THRESHOLD`` for errors.
    The verdict is one of:

    - 'billing_error': amounts are inconsistent with each other or with the ride.
    - 'meter_fault': the time or pace is impossible.
    - 'premium_ride': consistent, and in the top 1% by total.
    - 'unusual_ride': consistent, but an outlier for its route.
    - 'unscored': too few values to compute any signal; the score is null.
    - 'normal': none of the above.

    No signal requires a start time, so staged rows are valid input.
    """
    with_signals = trips.selectExpr(
        "*", f"array({', '.join(SIGNALS.values())}) AS signals"
    )
    signal_stats = materialize(_compute_signal_stats(with_signals))
    route_stats = broadcast_if_small(
        signal_stats.filter("NOT citywide").select(*ROUTE_KEYS, "norms")
    )
    city_stats = signal_stats.filter("citywide").select("norms").scalar()
    with_stats = with_signals.join(route_stats, list(ROUTE_KEYS), "left").withColumn(
        "city", city_stats
    )
    z_score_exprs = (
        f"abs(signals[{i}] - coalesce(norms[{i}], city[{i}]).middle)"
        f" / coalesce(norms[{i}], city[{i}]).spread AS {name}"
        for i, name in enumerate(SIGNALS)
    )
    total_index = list(SIGNALS).index("total")
    error_cases = " ".join(
        f"WHEN {condition} THEN array('{verdict}', '{reason}')"
        for reason, verdict, condition in _ERROR_RULES
    )
    scored = with_stats.selectExpr(
        "*",
        *z_score_exprs,
        f"signals[{total_index}] > city[{total_index}].top AS dear",
    ).selectExpr(
        "*",
        f"greatest({', '.join(SIGNALS)}) AS deviation",
        f"CASE {error_cases} END AS fault",
    )
    non_error_verdict = f"""CASE
        WHEN deviation IS NULL THEN 'unscored'
        WHEN dear THEN 'premium_ride'
        WHEN deviation >= {THRESHOLD} THEN 'unusual_ride'
        ELSE 'normal'
    END"""
    return scored.selectExpr(
        "trip_id",
        f"CAST({START_COLUMN} AS DATE) AS trip_date",
        "company",
        "trip_total",
        f"if(fault IS NULL, deviation, coalesce(deviation, 0) + {THRESHOLD}) AS anomaly_score",
        f"coalesce(fault[0], {non_error_verdict}) AS verdict",
        "fault[1] AS main_reason",
    )


def _compute_signal_stats(with_signals: DataFrame) -> DataFrame:
    """Map each signal to its median, spread and 99th percentile, per route and ``citywide``."""
    values = with_signals.selectExpr(
        *ROUTE_KEYS, "posexplode(signals) AS (signal, value)"
    )
    binned = values.filter("value IS NOT NULL").selectExpr(
        "*", f"rint(value / {_BIN_WIDTH}) AS bin"
    )
    route_grouping = [*ROUTE_KEYS, "signal", "bin"]
    city_grouping = ["signal", "bin"]
    counts = (
        value_counts(binned, [*ROUTE_KEYS, "signal"], "bin")
        .groupingSets([route_grouping, city_grouping], *route_grouping)
        .agg(expr("grouping_id() > 0 AS citywide"), expr("sum(frequency) AS frequency"))
    )
    group_keys = ["citywide", *ROUTE_KEYS]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}, signal"
    ranked = counts.selectExpr(
        "*",
        f"sum(frequency) OVER ({partition_clause} ORDER BY bin) AS place",
        f"sum(frequency) OVER ({partition_clause}) AS trips",
    ).filter(f"citywide OR trips >= {MIN_ROUTE_TRIPS}")

    def quantile_expr(fraction: Fraction) -> str:
        return f"min(bin) FILTER (WHERE place >= {quantile_rank(fraction, 'trips')}) * {_BIN_WIDTH}"

    spread_expr = f"({quantile_expr(Fraction(3, 4))} - {quantile_expr(Fraction(1, 4))}) / {_NORMAL_IQR}"
    stats_expr = f"""named_struct('middle', {quantile_expr(MEDIAN)}, 'spread', greatest({spread_expr}, {_MIN_SPREAD}),
        'top', {quantile_expr(P99)} + {_BIN_WIDTH / 2}) AS norm"""
    grouped_stats = (
        ranked.groupBy(*group_keys, "signal").agg(expr(stats_expr)).groupBy(*group_keys)
    )
    return grouped_stats.agg(
        expr("map_from_entries(collect_list(struct(signal, norm))) AS norms")
    )
