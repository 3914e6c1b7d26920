"""Build and publish the twelve datasets used by the four dashboards."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.fact import explode_trip_zones
from meterhouse.operators.totals import aggregate_totals
from meterhouse.reports import companies, demand, executive, geography
from meterhouse.schemas import (
    DAILY_KPIS,
    FACT,
    HOURLY_KPIS,
    KPI_TABLES,
    PAYMENT_KPIS,
    ZONE_KPIS,
    TableSpec,
)
from meterhouse.scratch import materialize
from meterhouse.session import run_concurrently
from meterhouse.sources.table import Table
from meterhouse.sources.warehouse import Warehouse


class Dataset(NamedTuple):
    """A dashboard dataset, built by ``report`` from trips or their totals at a shared ``grain``.

    ``kpis`` is the KPI table that can serve as the report's input instead, if there is one.
    """

    dashboard: str
    name: str
    report: Callable[..., DataFrame]
    grain: str | None = None
    kpis: TableSpec | None = None
    needs_trips: bool = False


DATASETS = (
    Dataset("executive", "executive_daily_trend", executive.trend_of_days, "days"),
    Dataset(
        "executive",
        "monthly_comparison",
        executive.monthly_comparison,
        "hours",
        DAILY_KPIS,
    ),
    Dataset(
        "executive", "payment_mix", executive.payment_mix, "companies", PAYMENT_KPIS
    ),
    Dataset(
        "executive", "premium_trips", executive.premium_trips, "days", needs_trips=True
    ),
    Dataset("companies", "top_companies", companies.top_companies, "companies"),
    Dataset("companies", "company_scorecard", companies.scorecard, "companies"),
    Dataset("time", "demand_by_hour", demand.demand_by_hour, "hours", HOURLY_KPIS),
    Dataset(
        "time", "speed_and_duration_by_hour", demand.speed_and_duration_by_hour, "hours"
    ),
    Dataset(
        "time", "revenue_by_weekday", demand.revenue_by_weekday, "hours", DAILY_KPIS
    ),
    Dataset("geography", "top_zones", geography.top_zones, "zones", ZONE_KPIS),
    Dataset(
        "geography",
        "zone_average_ticket",
        geography.zone_average_ticket,
        "zones",
        ZONE_KPIS,
    ),
    Dataset("geography", "centroid_demand", geography.centroid_demand),
)

# The row label and primary metric of each dataset that can be built from the KPI tables.
_ZONE_LABEL_SQL = "zone_type || ':' || community_area"
_KPI_FIGURE_COLUMNS = {
    "monthly_comparison": ("month_start", "revenue_growth"),
    "payment_mix": ("payment_type", "revenue_share"),
    "demand_by_hour": ("hour", "trip_share"),
    "revenue_by_weekday": ("weekday", "revenue_per_day"),
    "top_zones": (_ZONE_LABEL_SQL, "zone_rank"),
    "zone_average_ticket": (_ZONE_LABEL_SQL, "avg_ticket"),
}

_Step = Callable[[], list[Table]]


def publish_dashboards(trips: DataFrame, output: Warehouse) -> None:
    """Overwrite every dataset in ``output``, each as a table of the same name.

    ``trips`` should be a snapshot of a stored table, so that the datasets stay consistent during
    concurrent loads. Datasets with the same grain share one scan of the trips, and none is
    published until all are written.
    """
    _publish(output, _build_trip_steps(trips, DATASETS, output))


def publish_from_kpis(warehouse: Warehouse, output: Warehouse) -> None:
    """Overwrite only the six datasets derivable from the KPI tables, without reading trips."""
    _publish(
        output,
        _build_kpi_steps([warehouse.existing(spec) for spec in KPI_TABLES], output),
    )


def publish_from_warehouse(warehouse: Warehouse, output: Warehouse) -> None:
    """Overwrite every dataset, preferring up-to-date KPI tables to the fact table as input."""
    fact = warehouse.existing(FACT)
    kpis = [
        table
        for table in map(warehouse.table, KPI_TABLES)
        if table.built_from == fact.version
    ]
    remaining = [
        dataset
        for dataset in DATASETS
        if dataset.kpis not in [table.spec for table in kpis]
    ]
    _publish(
        output,
        _build_kpi_steps(kpis, output)
        + _build_trip_steps(fact.read(), remaining, output),
    )


def describe_dashboards(output: Warehouse) -> DataFrame:
    """Return the dashboard, row count and trip count of each stored dataset."""

    def select_counts(dataset: Dataset) -> DataFrame:
        df = output.read_named(dataset.name)
        trips_sql = "trips" if "trips" in df.columns else "1L"
        return df.selectExpr(
            f"'{dataset.name}'", f"'{dataset.dashboard}'", "1L", trips_sql
        )

    zero_rows = ", ".join(
        f"('{dataset.name}', '{dataset.dashboard}', 0L, 0L)" for dataset in DATASETS
    )
    zeros_df = output.spark.sql(
        f"VALUES {zero_rows} AS zeros(dataset_name, dashboard, row_count, trips)"
    )
    counts_df = reduce(DataFrame.union, map(select_counts, DATASETS), zeros_df)
    return counts_df.groupBy("dataset_name", "dashboard").agg(
        expr("sum(row_count) AS row_count"), expr("sum(trips) AS trips")
    )


def list_kpi_figures(output: Warehouse) -> DataFrame:
    """List the rows :func:`publish_from_kpis` wrote, with ``item`` label and ``figure`` metric."""
    metric_dfs = (
        output.read_named(name).selectExpr(
            f"'{name}' AS dataset_name",
            f"string({label}) AS item",
            "trips",
            "revenue_total",
            f"double({metric}) AS figure",
        )
        for name, (label, metric) in _KPI_FIGURE_COLUMNS.items()
    )
    return reduce(DataFrame.union, metric_dfs)


def _build_kpi_steps(tables: Sequence[Table], output: Warehouse) -> list[_Step]:
    def write_draft(dataset: Dataset, table: Table) -> list[Table]:
        return [output.draft(dataset.name, dataset.report(table.read()))]

    return [
        partial(write_draft, dataset, table)
        for dataset, table in product(DATASETS, tables)
        if dataset.kpis == table.spec
    ]


def _build_trip_steps(
    trips: DataFrame, datasets: Sequence[Dataset], output: Warehouse
) -> list[_Step]:
    company_keys = ["month_start", "company", "payment_type"]
    aggregators = {
        "days": lambda: executive.totals_with_p99(trips, "dt"),
        "hours": lambda: aggregate_totals(trips, ["dt", "hour"], *demand.PACE_MEASURES),
        "companies": lambda: aggregate_totals(
            trips, company_keys, *companies.SCORECARD_MEASURES
        ),
        "zones": lambda: aggregate_totals(
            explode_trip_zones(trips), geography.ZONE_KEYS
        ),
    }

    def write_draft(dataset: Dataset, df: DataFrame) -> Table:
        inputs = (trips, df) if dataset.needs_trips else (df,)
        return output.draft(dataset.name, dataset.report(*inputs))

    def write_grain_drafts(grain: str | None) -> list[Table]:
        df = materialize(aggregators[grain]()) if grain else trips
        grain_datasets = (dataset for dataset in datasets if dataset.grain == grain)
        return run_concurrently(
            output.spark,
            [partial(write_draft, dataset, df) for dataset in grain_datasets],
        )

    return [
        partial(write_grain_drafts, grain)
        for grain in {dataset.grain for dataset in datasets}
    ]


def _publish(output: Warehouse, steps: list[_Step]) -> None:
    for tables in run_concurrently(output.spark, steps):
        for table in tables:
            table.publish()
