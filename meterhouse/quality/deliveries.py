"""Data quality checks for a batch of flat string records before it is upserted into staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.changes import (
    CHANGED_COLUMNS,
    IS_CHANGED,
    REVENUE_DELTA,
    join_versions,
)
from meterhouse.operators.fact import TRIP_SPEED
from meterhouse.operators.matching import filter_possible_matches
from meterhouse.operators.records import (
    conform_to_trip_schema,
    get_latest_deliveries,
    cast_trip_fields,
)
from meterhouse.schemas import TEXT_LIMITS, TRIP_FIELDS


def find_violations(batch: DataFrame) -> DataFrame:
    """Return one row per record, column and violated ``rule``, with the offending raw value.

    Violations never fail a load. The report shows what became null, was superseded or would not
    fit a relational copy of the table.
    """
    records = conform_to_trip_schema(batch, ["arrival_no"])
    return (
        _find_value_violations(records)
        .union(_find_superseded_records(records))
        .distinct()
    )


def _find_value_violations(records: DataFrame) -> DataFrame:
    speed_overflows = (
        f"trip_seconds > 0 AND trip_miles IS NOT NULL AND {TRIP_SPEED} IS NULL"
    )
    checks = [
        ("trip_id", "null_key", "trip_id IS NULL", "NULL"),
        ("speed_mph", "speed_overflow", speed_overflows, "NULL"),
    ]
    for name, data_type in TRIP_FIELDS.items():
        if data_type == "string":
            checks.append(
                (name, "too_long", f"length({name}) > {TEXT_LIMITS[name]}", name)
            )
        else:
            cast_failed = f"{name} IS NULL AND raw.{name} IS NOT NULL"
            checks.append((name, "bad_value", cast_failed, f"raw.{name}"))
    checks_sql = ", ".join(
        f"if({condition}, array('{name}', '{rule}', {raw_value}), NULL)"
        for name, rule, condition, raw_value in checks
    )
    typed_df = cast_trip_fields(records.selectExpr("*", "struct(*) AS raw"))
    checked_df = typed_df.selectExpr("arrival_no", f"array({checks_sql}) AS findings")
    violations_df = checked_df.selectExpr(
        "arrival_no", "explode(array_compact(findings)) AS finding"
    )
    return violations_df.selectExpr(
        "arrival_no",
        "finding[0] AS column_name",
        "finding[1] AS rule",
        "finding[2] AS raw_value",
    )


def _find_superseded_records(records: DataFrame) -> DataFrame:
    """Find superseded duplicates, joining on the unique ``arrival_no`` to avoid trip ID skew."""
    keys_df = records.filter("trip_id IS NOT NULL").select("arrival_no", "trip_id")
    latest_df = keys_df.groupBy("trip_id").agg(expr("max(arrival_no) AS arrival_no"))
    superseded_df = keys_df.distinct().join(latest_df, "arrival_no", "left_anti")
    return superseded_df.selectExpr(
        "arrival_no",
        "'trip_id' AS column_name",
        "'repeated_key' AS rule",
        "trip_id AS raw_value",
    )


def preview_upsert(batch: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return the change type and revenue delta that upserting the batch would produce per trip."""
    version_counts = batch.groupBy("trip_id").agg(
        expr("count(DISTINCT arrival_no) AS versions")
    )
    latest_df = get_latest_deliveries(batch).join(version_counts, "trip_id")
    joined_df = join_versions(latest_df, filter_possible_matches(staging_df, batch))
    return joined_df.selectExpr(
        "trip_id",
        "arrival_no",
        "versions",
        f"if(old IS NULL, 'insert', if({IS_CHANGED}, 'update', 'unchanged')) AS change_type",
        f"if(old IS NOT NULL AND {IS_CHANGED}, {CHANGED_COLUMNS}, NULL) AS changed_columns",
        f"{REVENUE_DELTA} AS revenue_delta",
    )
