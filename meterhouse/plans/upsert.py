"""Upsert rows into a table by key, rewriting only the affected days."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.matching import (
    filter_possible_matches,
    exclude_batch_keys_split,
    exclude_batch_keys,
)
from meterhouse.operators.records import get_latest_deliveries, add_audit_columns
from meterhouse.schemas import STAGING
from meterhouse.scratch import (
    Materializer,
    broadcast_if_small,
    is_broadcastable,
    workspace,
)
from meterhouse.session import run_concurrently
from meterhouse.sources.table import Days, Table
from meterhouse.sources.warehouse import Warehouse, to_run_id

logger = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """One day's counts of rows inserted (new key), replaced (existing key) and removed."""

    inserted: int
    replaced: int
    removed: int


@dataclass(frozen=True)
class Upsert:
    """A table ``before`` and ``after`` an upsert, with row counts for each affected day."""

    before: Table
    after: Table
    days: Mapping[date | None, RowCounts]

    @property
    def inserted(self) -> int:
        return sum(counts.inserted for counts in self.days.values())

    @property
    def replaced(self) -> int:
        return sum(counts.replaced for counts in self.days.values())

    def publish(self) -> "Upsert":
        """Commit the upsert. If no rows changed, an existing table keeps its current version."""
        if self.days or not self.before.exists:
            self.after.publish()
        name = self.after.spec.name
        logger.info(
            "%s: %d rows inserted, %d replaced", name, self.inserted, self.replaced
        )
        return self


class ChangeSet(NamedTuple):
    """The rows to upsert (``arriving``) and the existing rows they replace (``leaving``).

    ``leaving`` holds the key, a subset of the old columns and the replacement row's ``new_day``.
    """

    arriving: DataFrame
    leaving: DataFrame


def prepare_upsert(
    table: Table, updates_df: DataFrame, version: str | None = None
) -> Upsert:
    """Write an unpublished whole-row upsert of ``updates_df``, which must have one row per key.

    With a ``version`` column, an existing row is replaced only if its version is lower or null.
    """
    with workspace() as materializer:
        return apply_changes(
            table, find_changes(table, materializer(updates_df), materializer, version)
        )


def find_changes(
    table: Table,
    batch: DataFrame,
    materializer: Materializer,
    version: str | None = None,
    extra_columns: Sequence[str] = (),
) -> ChangeSet:
    """Compute the change set for a materialized batch. Replaced rows include ``extra_columns``.

    A correction can move a row to another day, so all stored keys are scanned. Only those that
    pass the batch's Bloom filter are shuffled.
    """
    join_keys = list(table.spec.key)
    date_column = table.spec.dated_by
    target_df = table.read().selectExpr(
        *join_keys, date_column, *extra_columns, f"{version or 0} AS old_version"
    )
    source_df = batch.selectExpr(
        *join_keys, f"{_day(table)} AS new_day", f"{version or 0} AS new_version"
    )
    matched_df = materializer(
        filter_possible_matches(target_df, batch, join_keys).join(
            broadcast_if_small(source_df), join_keys
        )
    )
    if (
        version
        and not (stale_df := matched_df.filter("old_version >= new_version")).isEmpty()
    ):
        updates_df = materializer(exclude_batch_keys(batch, stale_df, join_keys))
        return ChangeSet(
            updates_df, matched_df.filter("(old_version >= new_version) IS NOT TRUE")
        )
    return ChangeSet(batch, matched_df)


def apply_changes(table: Table, changes: ChangeSet) -> Upsert:
    """Write the changes, rewriting only the days with removed rows and appending to the others."""
    daily_counts = _count_by_day(changes, _day(table))
    if not daily_counts:
        return Upsert(table, table, {})
    rewrite_days = [day for day, counts in daily_counts.items() if counts.removed]
    return Upsert(
        table,
        merge_into_days(table, rewrite_days, changes, adding_to=daily_counts),
        daily_counts,
    )


def merge_into_days(
    table: Table, days: Days, changes: ChangeSet, adding_to: Days = ()
) -> Table:
    """Rewrite ``days``, dropping the replaced rows by key and adding the incoming rows.

    Unchanged rows are copied by the tasks that read them. They are shuffled only if there are
    few of them, or if their days are fragmented across files.
    """
    target_df = table.read(days)
    unshuffled_df, shuffled_df = exclude_batch_keys_split(
        target_df, changes.leaving, table.spec.key
    )
    to_cluster_df = shuffled_df.unionByName(changes.arriving, allowMissingColumns=True)
    if (
        is_clustered := bool(days)
        and table.lies_by_day(days)
        and not is_broadcastable(target_df)
    ):
        to_cluster_df = table.by_day(to_cluster_df)
    merged_df = unshuffled_df.unionByName(to_cluster_df, allowMissingColumns=True)
    return table.with_days(days, merged_df, is_clustered, adding_to)


def _day(table: Table) -> str:
    return f"CAST({table.spec.dated_by} AS DATE)"


def _count_by_day(changes: ChangeSet, day_sql: str) -> dict[date | None, RowCounts]:
    """Count row changes per affected day. The result is one row per date, so safe to collect."""
    inserts_df = changes.arriving.selectExpr(day_sql, "1", "0", "0")
    replacements_df = changes.leaving.selectExpr(
        f"stack(2, new_day, -1, 1, 0, {day_sql}, 0, 0, 1)"
    )
    deltas_df = inserts_df.union(replacements_df).toDF("day", *RowCounts._fields)
    counts_df = deltas_df.groupBy("day").agg(*map(F.sum, RowCounts._fields))
    return {row[0]: RowCounts(*row[1:]) for row in counts_df.collect()}


def quarantine_keyless(
    warehouse: Warehouse, batch: DataFrame, run_time: datetime
) -> None:
    """Quarantine the flat records that have no ``trip_id``, preserving all their fields."""
    null_key_df = (
        batch.filter("trip_id IS NULL") if "trip_id" in batch.columns else batch
    )
    records = null_key_df.selectExpr(
        "'no_trip_id' AS reason", "arrival_no", "to_json(struct(*)) AS record"
    )
    warehouse.quarantine("batch").append(records, to_run_id(run_time))


def upsert_batch(
    warehouse: Warehouse, batch: DataFrame, run_time: datetime, with_hash: bool = False
) -> int:
    """Upsert flat string records into staging and return the input row count.

    The row with the highest ``arrival_no`` is kept per trip. Its nulls overwrite existing values.
    """
    trips = add_audit_columns(
        get_latest_deliveries(batch).drop("arrival_no"), run_time, with_hash
    )
    upsert, _, input_count = run_concurrently(
        warehouse.spark,
        [
            lambda: prepare_upsert(warehouse.table(STAGING), trips),
            lambda: quarantine_keyless(warehouse, batch, run_time),
            batch.count,
        ],
    )
    upsert.publish()
    logger.info("the batch had %d rows", input_count)
    return input_count
