"""Data quality checks for typed trips: profiling, plausibility, duplicates and restatements."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from meterhouse.functions.arithmetic import cast_money, to_minor_units
from meterhouse.functions.times import truncate_to_month
from meterhouse.operators.changes import IS_CHANGED, REVENUE_DELTA, join_versions
from meterhouse.operators.quantiles import value_counts
from meterhouse.schemas import START_COLUMN, TRIP_DETAIL_COLUMNS, TRIP_FIELDS
from meterhouse.scratch import materialize_lookup, materialize

MAX_SPEED_MPH = 100

# Trip total minus the sum of its components, in cents. Null tips, tolls and extras count as zero.
UNEXPLAINED_CENTS = " - ".join(
    [to_minor_units("trip_total", 2), to_minor_units("fare", 2)]
    + [
        f"coalesce({to_minor_units(name, 2)}, 0)"
        for name in ("tips", "tolls", "extras")
    ]
)

# SQL predicates that flag a well-typed trip as implausible. A null result counts as passing.
CHECKS = {
    "total_mismatch": f"{UNEXPLAINED_CENTS} <> 0",
    "negative_amount": "least(fare, tips, tolls, extras, trip_total) < 0",
    "ends_before_start": f"trip_end_timestamp < {START_COLUMN}",
    "no_duration": "trip_seconds <= 0",
    "too_fast": (
        f"trip_seconds > 0 AND {to_minor_units('trip_miles', 3)} * 3600"
        f" > {MAX_SPEED_MPH * 1000}L * trip_seconds"
    ),
}


def check_plausibility(trips: DataFrame) -> DataFrame:
    """Count the trips per company that fail each of ``CHECKS``, and those that fail any."""
    check_results = trips.selectExpr(
        "company", *(f"{predicate} AS {name}" for name, predicate in CHECKS.items())
    )
    return check_results.groupBy("company").agg(
        expr("count(*) AS trips"),
        *(expr(f"count_if({name}) AS {name}") for name in CHECKS),
        expr(f"count_if({' OR '.join(CHECKS)}) AS flagged_trips"),
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and numeric min/max per month and trip column.

    Columns of the same type are unpivoted and counted by value in one scan of just those columns.
    The primary key is profiled too, so null or duplicate keys are visible.
    """
    with_month = staged.selectExpr(
        "*", f"{truncate_to_month(f'CAST({START_COLUMN} AS DATE)')} AS month_start"
    )

    def profile_columns_of_type(data_type: str) -> DataFrame:
        columns = [
            name for name, field_type in TRIP_FIELDS.items() if field_type == data_type
        ]
        numeric_expr = "value" if data_type.startswith(("int", "decimal")) else "NULL"
        unpivoted = with_month.selectExpr(
            "*", f"posexplode(array({', '.join(columns)})) AS (field, value)"
        )
        counts = value_counts(unpivoted, ["month_start", "field"], "value")
        return counts.groupBy(
            "month_start", get(lit(columns), "field").alias("column_name")
        ).agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(if(value IS NULL, frequency, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(f"min(CAST({numeric_expr} AS DECIMAL(18,7))) AS min_value"),
            expr(f"max(CAST({numeric_expr} AS DECIMAL(18,7))) AS max_value"),
        )

    return reduce(
        DataFrame.union,
        map(profile_columns_of_type, dict.fromkeys(TRIP_FIELDS.values())),
    )


def _find_duplicate_candidates(trips: DataFrame) -> DataFrame:
    """Return trips whose detail hash is not unique. For other trips, only the hash is shuffled."""
    hashed = trips.selectExpr(
        "*", f"xxhash64({', '.join(TRIP_DETAIL_COLUMNS)}) AS digest"
    )
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return hashed.join(materialize_lookup(duplicate_hashes), "digest", "left_semi")


def find_duplicate_groups(trips: DataFrame) -> DataFrame:
    """Return one row per trip staged under multiple IDs, with the overcounted revenue.

    ``trip_ids`` collects a group's IDs into an array. If groups may be very large, drop that column
    so Spark prunes the aggregation; :func:`find_duplicate_trips` returns the same IDs as rows.
    """
    groups = _find_duplicate_candidates(trips).groupBy(
        "trip_date", *TRIP_DETAIL_COLUMNS
    )
    group_stats = groups.agg(
        expr("min(trip_id) AS first_trip_id"),
        expr("sort_array(collect_list(trip_id)) AS trip_ids"),
        expr("count(*) AS copies"),
    )
    return group_stats.filter("copies > 1").selectExpr(
        "first_trip_id",
        "trip_ids",
        "copies",
        "trip_date",
        "company",
        f"{cast_money('trip_total * (copies - 1)')} AS excess_revenue",
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per duplicate trip, with the ``first_trip_id`` that it duplicates.

    Anti-join on ``trip_id`` to deduplicate the input. Groups are never collected into a single row.
    """
    details_expr = f"struct({', '.join(TRIP_DETAIL_COLUMNS)}) AS ride"
    candidates = materialize(
        _find_duplicate_candidates(trips).selectExpr(
            "trip_id", "trip_date", details_expr
        )
    )
    first_trip_ids = candidates.groupBy("ride").agg(
        expr("min(trip_id) AS first_trip_id")
    )
    return (
        candidates.join(materialize_lookup(first_trip_ids), "ride")
        .filter("trip_id <> first_trip_id")
        .select(
            "trip_id", "first_trip_id", "trip_date", "ride.company", "ride.trip_total"
        )
    )


def find_restatements(published: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the trips that a rebuild would add, remove or change in a published period.

    The period ends on the latest start date in ``published``; trips added after it are excluded.
    """
    old, new = (df.filter(f"{START_COLUMN} IS NOT NULL") for df in (published, staged))
    last_date = old.selectExpr(f"CAST(max({START_COLUMN}) AS DATE)").scalar()
    changed_trips = join_versions(new.select(*TRIP_FIELDS), old, "full").filter(
        IS_CHANGED
    )
    changes = changed_trips.selectExpr(
        "trip_id",
        "if(new IS NULL, 'removed', if(old IS NULL, 'added', 'changed')) AS change_type",
        f"CAST(old.{START_COLUMN} AS DATE) AS old_date",
        f"CAST(new.{START_COLUMN} AS DATE) AS new_date",
        "old.trip_total AS old_total",
        "new.trip_total AS new_total",
        f"{REVENUE_DELTA} AS revenue_delta",
    )
    return changes.filter(expr("old_date IS NOT NULL") | (col("new_date") <= last_date))
