"""KPI tables that are updated incrementally as trips arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date, window
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.metrics import get_measures
from meterhouse.operators.fact import derive_fact
from meterhouse.operators.kpis import hourly_kpis
from meterhouse.operators.records import get_latest_versions, cast_trip_fields
from meterhouse.operators.totals import roll_up, aggregate_totals
from meterhouse.plans.upsert import apply_changes, find_changes
from meterhouse.schemas import HOURLY_KPIS, PAYMENT_KPIS, START_COLUMN, TableSpec
from meterhouse.scratch import workspace
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.running import (
    add_batch_idempotently,
    start_totals_upsert,
    start,
)

ZONE_DEMAND = TableSpec(
    "zone_demand",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "pickup_community_area": "int",
        "trips": "bigint",
        "revenue_total": "decimal(18,2)",
    },
    key=("window_start", "pickup_community_area"),
    dated_by="window_start",
)

# Each trip's current contribution to the payment KPIs.
PAYMENT_LEDGER = TableSpec(
    "counted_payments",
    {
        "trip_id": "string",
        "arrival_no": "bigint",
        "trip_date": "date",
        "payment_type": "string",
        "trip_total": "decimal(10,2)",
    },
    key=("trip_id",),
    dated_by="trip_date",
)

# The payment KPIs plus a count of non-null totals, to distinguish zero revenue from null.
PAYMENT_SUMS = TableSpec(
    "payment_sums",
    {**PAYMENT_KPIS.columns, "trips_with_total": "bigint"},
    key=PAYMENT_KPIS.key,
    dated_by="dt",
)


def start_hourly_kpis(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly KPI table from a stream that delivers each staged trip exactly once."""
    return start_totals_upsert(
        hourly_kpis(derive_fact(staged)), warehouse, HOURLY_KPIS, interval
    )


def start_zone_demand(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate trips and revenue per pickup area in one-hour windows sliding every 15 minutes."""
    valid_df = staged.filter(
        f"{START_COLUMN} IS NOT NULL AND pickup_community_area IS NOT NULL"
    )
    windows = valid_df.groupBy(
        window(START_COLUMN, "60 minutes", "15 minutes"), "pickup_community_area"
    )
    demand_df = windows.agg(*get_measures("trips", "revenue_total")).selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
    return start_totals_upsert(demand_df, warehouse, ZONE_DEMAND, interval)


def start_payment_kpis(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the payment KPI table from a stream of raw trips that includes corrections."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_payments(warehouse, batch_df)

    return start(deliveries, warehouse, PAYMENT_KPIS, process_batch, interval)


def apply_payments(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Add the batch's newer trip versions to the totals and retract the versions they supersede.

    Totals are updated with deltas rather than recomputed. Groups left with no trips are deleted.
    """
    typed_df = cast_trip_fields(
        batch_df.select(
            "trip_id", "arrival_no", START_COLUMN, "payment_type", "trip_total"
        )
    )
    dated_df = typed_df.withColumn("trip_date", to_date(START_COLUMN)).drop(
        START_COLUMN
    )
    ledger = warehouse.table(PAYMENT_LEDGER)
    sums_table = warehouse.table(PAYMENT_SUMS)
    if ledger.exists and not sums_table.exists:
        sums_table = sums_table.with_rows(
            _compute_signed_payment_sums(ledger.read(), 1)
        )
    with workspace() as materialize:
        latest_df = materialize(get_latest_versions(dated_df, ["arrival_no"]))
        changes = find_changes(
            ledger, latest_df, materialize, "arrival_no", ["payment_type", "trip_total"]
        )
        upsert = apply_changes(ledger, changes)
        deltas_df = _compute_signed_payment_sums(changes.arriving, 1).union(
            _compute_signed_payment_sums(changes.leaving, -1)
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            merged_df = roll_up(
                existing_df.unionByName(deltas_df), PAYMENT_SUMS.key
            ).filter("trips > 0")
            revenue = expr("if(trips_with_total > 0, revenue_total, NULL)")
            return merged_df.withColumn("revenue_total", revenue)

        if days := upsert.days:
            updated_df = add_batch_idempotently(
                sums_table, ledger, days, apply_deltas
            ).read(days)
            warehouse.table(PAYMENT_KPIS).with_days(
                days, updated_df, clustered=True
            ).publish()
    upsert.publish()


def _compute_signed_payment_sums(trips_df: DataFrame, sign: int) -> DataFrame:
    sums_df = aggregate_totals(
        trips_df.filter("trip_date IS NOT NULL"), PAYMENT_SUMS.key, "trips_with_total"
    )
    signed_exprs = (
        f"{sign} * {name} AS {name}" for name in sums_df.drop(*PAYMENT_SUMS.key).columns
    )
    return sums_df.selectExpr(*PAYMENT_SUMS.key, *signed_exprs)
