"""Streaming monitors for unusually high trip totals and late-arriving records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from meterhouse.operators.matching import filter_possible_matches
from meterhouse.operators.quantiles import P99, quantile_with_overall
from meterhouse.operators.records import cast_trip_fields, typed_bodies
from meterhouse.schemas import START_COLUMN, TableSpec, build_cast_exprs
from meterhouse.scratch import broadcast_if_small, materialized
from meterhouse.sources.table import Days, Table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.running import add_batch_idempotently, start_with_batch_days

# Minimum number of historical trip totals required for an area-specific threshold.
MIN_AREA_HISTORY = 100

_DAY_SECONDS = 24 * 60 * 60

PREMIUM_ALERTS = TableSpec(
    "premium_alerts",
    {
        "arrival_no": "bigint",
        "trip_id": "string",
        "pickup_community_area": "int",
        "trip_total": "decimal(10,2)",
        "threshold": "decimal(10,2)",
        "basis": "string",
        "received_at": "timestamp_ntz",
    },
    key=("arrival_no",),
    dated_by="received_at",
)

RECORD_LAGS = TableSpec(
    "record_lags",
    {
        "record_no": "bigint",
        "dataset": "string",
        "published_date": "date",
        "lag": "bigint",
    },
    key=("record_no",),
    dated_by="published_date",
)

FEED_LATENESS = TableSpec(
    "feed_lateness",
    {
        "dataset": "string",
        "published_date": "date",
        "records": "bigint",
        "undated_records": "bigint",
        "late_1d": "bigint",
        "late_3d": "bigint",
        "max_lag_seconds": "bigint",
    },
    key=("dataset", "published_date"),
    dated_by="published_date",
)


def start_premium_alerts(
    deliveries: DataFrame,
    history_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on each raw trip record whose total exceeds its pickup area's historical P99.

    Areas with too little history, and records without an area, fall back to the overall P99.
    """
    area_column = "pickup_community_area"
    quantiles_df = quantile_with_overall(history_df, area_column, "trip_total", P99)
    overall_threshold = quantiles_df.selectExpr("max(overall_quantile)").first()[0]
    area_thresholds_df = quantiles_df.filter(
        f"observations >= {MIN_AREA_HISTORY}"
    ).select(area_column, "quantile")
    valid_df = deliveries.filter("trip_id IS NOT NULL")
    typed_df = cast_trip_fields(
        valid_df.select(
            "arrival_no", "trip_id", area_column, "trip_total", "received_at"
        )
    )
    enriched_df = typed_df.join(
        broadcast_if_small(area_thresholds_df), area_column, "left"
    ).withColumns(
        {
            "threshold": coalesce("quantile", lit(overall_threshold)),
            "basis": expr("if(quantile IS NULL, 'overall', 'area')"),
        }
    )
    alerts_df = enriched_df.filter("trip_total > threshold").selectExpr(
        *build_cast_exprs(PREMIUM_ALERTS.columns)
    )

    def write_batch(batch_df: DataFrame, days: Days) -> None:
        table = warehouse.table(PREMIUM_ALERTS)
        table.with_days(
            (), _deduplicate_new_rows(table, batch_df, days), adding_to=days
        ).publish()

    return start_with_batch_days(
        alerts_df, warehouse, PREMIUM_ALERTS, write_batch, interval
    )


def start_feed_lateness(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count records published long after their trip started, per dataset and publication date.

    This shows how long a lookback window the batch load needs. Duplicates are counted once.
    """
    lag_expr = f"timestampdiff(SECOND, {START_COLUMN}, CAST(left(published_at, 19) AS TIMESTAMP_NTZ))"
    lags = typed_bodies(feed, [START_COLUMN]).selectExpr(
        "record_no",
        "dataset",
        "CAST(published_at AS DATE) AS published_date",
        f"{lag_expr} AS lag",
    )

    def write_batch(batch_df: DataFrame, days: Days) -> None:
        ledger = warehouse.table(RECORD_LAGS)
        with materialized(_deduplicate_new_rows(ledger, batch_df, days)) as new_df:
            add_batch_idempotently(
                warehouse.table(FEED_LATENESS),
                ledger,
                days,
                partial(_merge_lag_metrics, new_df),
            )
            ledger.with_days((), new_df, adding_to=days).publish()

    return start_with_batch_days(lags, warehouse, FEED_LATENESS, write_batch, interval)


def _merge_lag_metrics(lags: DataFrame, lateness: DataFrame) -> DataFrame:
    count_conditions = {
        "records": "true",
        "undated_records": "lag IS NULL",
        "late_1d": f"lag > {_DAY_SECONDS}",
        "late_3d": f"lag > {3 * _DAY_SECONDS}",
    }
    indicator_exprs = (
        f"if({condition}, 1L, 0L) AS {name}"
        for name, condition in count_conditions.items()
    )
    increments_df = lags.selectExpr(
        *FEED_LATENESS.key, *indicator_exprs, "lag AS max_lag_seconds"
    )
    groups = lateness.unionByName(increments_df).groupBy(*FEED_LATENESS.key)
    sum_exprs = (F.sum(name).alias(name) for name in count_conditions)
    return groups.agg(*sum_exprs, expr("max(max_lag_seconds) AS max_lag_seconds"))


def _deduplicate_new_rows(table: Table, df: DataFrame, days: Days) -> DataFrame:
    """Return distinct rows not yet in ``table``. Duplicates are exact, so only ``days`` are read."""
    join_keys = list(table.spec.key)
    return df.distinct().join(
        filter_possible_matches(table.read(days), df, join_keys), join_keys, "left_anti"
    )
