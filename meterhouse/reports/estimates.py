"""Sketches and samples for metrics that are too expensive to compute exactly."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import quantile_rank
from meterhouse.operators.ordering import compute_block_offsets
from meterhouse.operators.quantiles import MEDIAN, P99
from meterhouse.operators.records import parse_json_bodies
from meterhouse.schemas import TableSpec
from meterhouse.scratch import materialize_lookup

COMPANY_SUMMARIES = TableSpec(
    "company_total_summaries",
    {"company": "string", "dt": "date", "totals": "bigint", "bins": "map<int,bigint>"},
    key=("company", "dt"),
    dated_by="dt",
)

COORDINATE_COLUMNS = (
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
)

# Bin widths grow geometrically from one cent, so a bin's midpoint is within 0.5% of its values.
# Fewer than 5,000 bins cover the full range of amounts.
_BIN_GROWTH = math.log(1.01)

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_REGISTER_BITS = 14

_ROUTE_SLOTS = 2**15
_SAMPLE_BLOCKS = 2**16


def daily_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the daily median, P90 and P99 trip total, with rank error up to ``1 / accuracy``."""
    priced_trips = trips.filter("trip_total IS NOT NULL")
    by_date = priced_trips.groupBy(expr("trip_date AS dt")).agg(
        expr("count(*) AS totals"),
        expr(
            f"approx_percentile(trip_total, array(0.5, 0.9, 0.99), {accuracy}) AS found"
        ),
    )
    return by_date.selectExpr(
        "dt",
        "totals",
        "found[0] AS p50_total",
        "found[1] AS p90_total",
        "found[2] AS p99_total",
    )


def build_total_histograms(trips: DataFrame) -> DataFrame:
    """Build ``COMPANY_SUMMARIES`` rows: a log-scale histogram of trip totals per company and date.

    Unlike percentiles, histograms can be merged over any period without additional error.
    """
    magnitude = f"1 + rint(ln(abs(CAST(trip_total AS DOUBLE)) * 100) / {_BIN_GROWTH}D)"
    binned = trips.filter("trip_total IS NOT NULL").selectExpr(
        "company",
        "trip_date AS dt",
        f"CAST(if(trip_total = 0, 0, signum(trip_total) * ({magnitude})) AS INT) AS bin",
    )
    counts = binned.groupBy("company", "dt", "bin").agg(expr("count(*) AS frequency"))
    return counts.groupBy("company", "dt").agg(
        expr("sum(frequency) AS totals"),
        expr(
            "map_from_entries(sort_array(collect_list(struct(bin, frequency)))) AS bins"
        ),
    )


def summary_percentiles(
    summaries: DataFrame, group_keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Merge the stored histograms per group and estimate the named quantiles."""
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    bins = summaries.selectExpr(*group_keys, "explode(bins) AS (bin, frequency)")
    merged = bins.groupBy(*group_keys, "bin").agg(expr("sum(frequency) AS frequency"))
    ranked = merged.selectExpr(
        *group_keys,
        f"signum(bin) * exp((abs(bin) - 1) * {_BIN_GROWTH}D) / 100 AS amount",
        f"sum(frequency) OVER ({partition_clause} ORDER BY bin) AS place",
        f"sum(frequency) OVER ({partition_clause}) AS totals",
    )
    return ranked.groupBy(*group_keys, "totals").agg(
        *(
            expr(
                f"min(amount) FILTER (WHERE place >= {quantile_rank(fraction, 'totals')}) AS {name}"
            )
            for name, fraction in quantiles.items()
        )
    )


def company_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate each company's median and P99 per month and overall (null ``month_start``)."""
    periods = summaries.selectExpr(
        "*", "explode(array(trunc(dt, 'month'), NULL)) AS month_start"
    )
    quantiles = {"p50_total": MEDIAN, "p99_total": P99}
    return summary_percentiles(periods, ["company", "month_start"], quantiles)


def estimate_distinct_trips(feed: DataFrame) -> DataFrame:
    """Count delivered records and estimate distinct trips per day, per dataset and overall.

    Rollup rows merge the daily HyperLogLog sketches, so the feed is scanned once and no IDs are
    shuffled.
    """
    records = parse_json_bodies(feed, ["trip_id"]).filter("trip_id IS NOT NULL")
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
    daily_sketches = records.groupBy(
        "dataset", expr("CAST(published_at AS DATE) AS published_date")
    ).agg(
        expr("count(*) AS deliveries"),
        expr(f"hll_sketch_agg(xxhash64(trip_id), {_REGISTER_BITS}) AS ids"),
    )
    return daily_sketches.rollup("dataset", "published_date").agg(
        expr("sum(deliveries) AS deliveries"),
        expr(
            "least(hll_sketch_estimate(hll_union_agg(ids)), sum(deliveries)) AS distinct_trips"
        ),
    )


def busiest_routes(
    trips: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the point-to-point routes with at least ``min_share`` of the geolocated trips.

    Route cardinality grows with the data, so a first pass counts trips in a fixed number of hash
    buckets. A route can only reach the threshold if its bucket does, so only those buckets are
    then aggregated by route.
    """
    geolocated_trips = trips.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in COORDINATE_COLUMNS)
    )
    bucket_expr = (
        f"pmod(xxhash64({', '.join(COORDINATE_COLUMNS)}), {_ROUTE_SLOTS}) AS slot"
    )
    routes = geolocated_trips.selectExpr(*COORDINATE_COLUMNS, bucket_expr)
    bucket_counts = routes.groupBy("slot").agg(expr("count(*) AS trips"))
    min_trips = bucket_counts.selectExpr(
        quantile_rank(min_share, "sum(trips)")
    ).scalar()
    frequent_buckets = materialize_lookup(
        bucket_counts.withColumn("needed", min_trips)
        .filter("trips >= needed")
        .drop("trips")
    )
    candidates = routes.join(frequent_buckets, "slot").groupBy(
        *COORDINATE_COLUMNS, "needed"
    )
    return (
        candidates.agg(expr("count(*) AS trips"))
        .filter("trips >= needed")
        .drop("needed")
    )


def daily_sample(trips: DataFrame, fraction: Fraction = Fraction(1, 100)) -> DataFrame:
    """Return a stratified sample of exactly ``fraction`` of each date's trips, rounded up.

    Each date's weights sum to its trip count. The trips with the smallest ID hashes are selected,
    so the sample is deterministic. A first pass counts hashes per block to find each date's
    cutoff; only blocks up to the cutoff are shuffled and ranked. Blocks well beyond the sampling
    fraction are wider, since only dates with very few trips need them.
    """
    num_fine_blocks = math.ceil(_SAMPLE_BLOCKS * fraction * 5 / 4)
    fine_block_expr = (
        f"shiftrightunsigned(xxhash64(trip_id), 1) DIV {2**63 // _SAMPLE_BLOCKS}"
    )
    with_blocks = trips.selectExpr("*", f"{fine_block_expr} AS lot").selectExpr(
        "*", f"if(lot < {num_fine_blocks}, lot, lot - lot % {num_fine_blocks}) AS block"
    )
    offsets = compute_block_offsets(with_blocks, ["trip_date"], {"trips": "1"})
    sample_sizes = offsets.selectExpr(
        "*", f"{quantile_rank(fraction, 'trips_overall')} AS quota"
    )
    candidates = with_blocks.join(
        materialize_lookup(sample_sizes.filter("trips_before < quota")),
        ["trip_date", "block"],
    )
    block_window = (
        "PARTITION BY trip_date, block ORDER BY lot, xxhash64(trip_id), trip_id"
    )
    ranked = candidates.selectExpr(
        "*", f"trips_before + row_number() OVER ({block_window}) AS place"
    )
    return ranked.filter("place <= quota").selectExpr(
        *trips.columns, "trips_overall / quota AS weight"
    )
