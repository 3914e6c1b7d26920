"""Trip aggregations and rollups to coarser grains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from meterhouse.functions.labels import PAYMENT_LABEL
from meterhouse.functions.metrics import MEASURES, get_measures
from meterhouse.functions.times import truncate_to_month

# Grouping keys that are renamed or derived from fact table columns.
DIMENSIONS = {
    "dt": "trip_date",
    "hour": "trip_hour",
    "month_start": truncate_to_month("trip_date"),
    "payment_type": PAYMENT_LABEL,
}


def get_dimension_columns(*names: str) -> list[Column]:
    """Return column expressions for the named fact table dimensions."""
    return [expr(f"{DIMENSIONS.get(name, name)} AS {name}") for name in names]


def aggregate_totals(
    trips: DataFrame, group_by: Sequence[str], *extra_measures: str
) -> DataFrame:
    """Aggregate fact rows into ``trips``, ``revenue_total`` and ``extra_measures`` per group."""
    return trips.groupBy(*get_dimension_columns(*group_by)).agg(
        *get_measures("trips", "revenue_total", *extra_measures)
    )


def sum_measures(totals: DataFrame) -> list[Column]:
    """Return a sum expression for each measure in ``totals``, preserving its data type."""
    return [
        expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
        for name, data_type in totals.dtypes
        if name in MEASURES
    ]


def roll_up(
    totals: DataFrame, group_by: Sequence[str], *extra_aggregates: str
) -> DataFrame:
    """Roll up totals, such as a KPI table's rows, to a coarser grain.

    ``group_by`` and ``extra_aggregates`` are SQL expressions.
    """
    return totals.groupBy(*map(expr, group_by)).agg(
        *sum_measures(totals), *map(expr, extra_aggregates)
    )


def add_overall_totals(totals: DataFrame) -> DataFrame:
    """Add an ``overall`` struct with the grand total of each measure."""
    grand_totals = totals.agg(struct(*sum_measures(totals)))
    return totals.withColumn("overall", grand_totals.scalar())
