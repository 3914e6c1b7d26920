"""Source data quality checks: schema drift, extraction audits and trips missed by the cursor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import safe_divide
from meterhouse.operators.changes import IS_CHANGED, REVENUE_DELTA, join_versions
from meterhouse.operators.json_text import infer_field_types
from meterhouse.operators.matching import filter_possible_matches
from meterhouse.operators.ordering import assign_range_blocks
from meterhouse.operators.records import (
    get_latest_versions,
    parse_pages,
    parse_json_bodies,
    typed_bodies,
)
from meterhouse.schemas import START_COLUMN, TRIP_FIELDS
from meterhouse.scratch import materialize_lookup, materialize


def detect_schema_drift(feed_df: DataFrame) -> DataFrame:
    """Report how often and when each top-level field and JSON type appears in each dataset.

    ``expected`` is false for fields that ingestion drops. Records are first grouped by schema
    (field names and types), so only the few distinct schemas need to be exploded.
    """
    records = infer_field_types(feed_df.dropDuplicates(["record_no"]), "body")
    schemas_df = materialize(
        records.groupBy("dataset", "names", "types").agg(
            expr("count(*) AS records"),
            expr("min(published_at) AS first_seen"),
            expr("max(published_at) AS last_seen"),
        )
    )
    last_type_sql = (
        "element_at(types, -CAST(array_position(reverse(names), field_name) AS INT))"
    )
    field_stats = (
        schemas_df.selectExpr("*", "explode(array_distinct(names)) AS field_name")
        .groupBy("dataset", "field_name", expr(f"{last_type_sql} AS json_type"))
        .agg(
            expr("sum(records) AS records"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )
    dataset_counts = schemas_df.groupBy("dataset").agg(
        expr("sum(records) AS valid_records")
    )
    return field_stats.join(dataset_counts, "dataset").selectExpr(
        "dataset",
        "field_name",
        "json_type",
        "records",
        f"{safe_divide('records', 'valid_records')} AS record_share",
        "first_seen",
        "last_seen",
        f"field_name IN {tuple(TRIP_FIELDS)} AS expected",
    )


def find_trips_missed_by_cursor(
    feed_df: DataFrame, staging_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Find trips that are missing or stale in staging and whose latest version the cursor skips.

    A load fetches only trips that start after the cursor, so it misses late-arriving trips and
    corrections. An overlap or a backfill recovers those that have a start time.
    """
    published_df = typed_bodies(feed_df).select("record_no", "dataset", *TRIP_FIELDS)
    latest_df = get_latest_versions(published_df, ["record_no"])
    cursors_df = state_df.filter("last_watermark_ts IS NOT NULL").select(
        "dataset", "last_watermark_ts"
    )
    with_cursor_df = latest_df.join(materialize_lookup(cursors_df), "dataset")
    skipped_df = materialize(
        with_cursor_df.filter(f"({START_COLUMN} > last_watermark_ts) IS NOT TRUE")
    )
    reason_sql = f"""CASE
        WHEN new.{START_COLUMN} IS NULL THEN 'no_start'
        WHEN new.{START_COLUMN} = last_watermark_ts THEN 'at_cursor'
        ELSE 'before_cursor'
    END"""
    missed_df = join_versions(
        skipped_df, filter_possible_matches(staging_df, skipped_df)
    ).filter(IS_CHANGED)
    return missed_df.selectExpr(
        "trip_id",
        "dataset",
        "record_no",
        f"new.{START_COLUMN}",
        f"{reason_sql} AS reason",
        "if(old IS NULL, 'missing', 'stale') AS problem",
        f"{REVENUE_DELTA} AS revenue_delta",
    )


def audit_runs(pages: DataFrame) -> DataFrame:
    """Report each extraction run's failed requests, pagination gaps, duplicates and outcome."""
    parsed_df = parse_pages(pages).selectExpr(
        "run_id",
        "page_id",
        "page_offset",
        "page_limit",
        "array_size(page_records) AS records",
        "page_records",
    )
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(page_records) AS (position, body)"
    )
    records = materialize(
        parse_json_bodies(exploded_df, ["trip_id"]).drop(
            "page_records", "body", "readable"
        )
    )
    duplicate_counts = records.groupBy("run_id").agg(
        expr("count(trip_id) - count(DISTINCT trip_id) AS repeated_records")
    )
    page_ranges = records.filter("coalesce(position, 0) = 0").selectExpr(
        "run_id",
        "page_offset",
        "page_id",
        "1 AS pages",
        "if(records IS NULL, 1, 0) AS bad_pages",
        "coalesce(records, 0) AS records",
        "0 AS gaps",
        "page_offset + page_limit AS next_offset",
        "records AS last_records",
    )
    # Merge within blocks, then across them, to avoid sorting a long run in a single partition.
    blocks = _merge_page_ranges(
        assign_range_blocks(page_ranges, ["run_id", "page_offset", "page_id"]),
        ["run_id", "block"],
    )
    runs = _merge_page_ranges(blocks, ["run_id"]).withColumn(
        "gaps", expr("gaps + if(page_offset > 0, 1, 0)")
    )
    outcome_sql = """CASE
        WHEN bad_pages > 0 THEN 'failed'
        WHEN gaps > 0 THEN 'gap'
        WHEN last_records > 0 THEN 'unfinished'
        ELSE 'complete'
    END AS outcome"""
    return runs.join(duplicate_counts, "run_id").selectExpr(
        "run_id",
        "pages",
        "bad_pages",
        "records",
        "repeated_records",
        "gaps",
        outcome_sql,
    )


def _merge_page_ranges(page_ranges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge each group's page ranges into one, counting the gaps between them.

    A range starts at ``page_offset`` with ``page_id``. The next should start at ``next_offset``.
    """
    order_by = "page_offset, page_id"
    expected_offset = f"lag(next_offset) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by})"
    flagged_df = page_ranges.selectExpr(
        "*", f"page_offset > {expected_offset} AS after_gap"
    )
    return flagged_df.groupBy(*group_keys).agg(
        expr("min(page_offset) AS page_offset"),
        expr(f"min_by(page_id, struct({order_by})) AS page_id"),
        *(expr(f"sum({name}) AS {name}") for name in ("pages", "bad_pages", "records")),
        expr("sum(gaps) + count_if(after_gap) AS gaps"),
        expr(f"max_by(next_offset, struct({order_by})) AS next_offset"),
        expr(f"max_by(last_records, struct({order_by})) AS last_records"),
    )
