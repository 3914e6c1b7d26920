"""The end-to-end nightly pipeline, from the source to the tables that feed the dashboards."""

import logging
from dataclasses import dataclass
from datetime import datetime

from meterhouse.plans.ingest import LoadResult, ingest
from meterhouse.plans.rebuild import rebuild, refresh
from meterhouse.plans.setup import create_tables
from meterhouse.quality.tables import row_counts
from meterhouse.sources.feed import TripSource
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRunResult:
    """The load result and the row counts of the fact and daily tables after the run."""

    load: LoadResult
    row_counts: dict[str, int]


def run_nightly(
    warehouse: Warehouse,
    source: TripSource,
    run_time: datetime,
    incremental: bool = False,
    **load_options,
) -> NightlyRunResult:
    """Create missing tables, ingest, rebuild the derived tables and count their rows.

    ``load_options`` are passed to :func:`ingest`. An ``incremental`` run rebuilds only the days
    that changed, so its cost is largely independent of the size of the history.
    """
    create_tables(warehouse)
    load_result = ingest(warehouse, source, run_time, **load_options)
    build_derived_tables = refresh if incremental else rebuild
    build_derived_tables(warehouse, run_time)
    counts = dict(row_counts(warehouse).collect())
    logger.info("rows after the rebuild: %s", counts)
    return NightlyRunResult(load_result, counts)
