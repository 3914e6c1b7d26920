"""Change detection between two versions of the same trips."""

from pyspark.sql import DataFrame

from meterhouse.functions.arithmetic import cast_money
from meterhouse.schemas import TRIP_DETAIL_COLUMNS

# Expressions over the join_versions output. Comparisons are null-safe; null totals count as zero.
IS_CHANGED = "NOT (old <=> new)"
REVENUE_DELTA = cast_money("coalesce(new.trip_total, 0) - coalesce(old.trip_total, 0)")
CHANGED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRIP_DETAIL_COLUMNS
    )
)


def join_versions(new_df: DataFrame, old_df: DataFrame, how: str = "left") -> DataFrame:
    """Join two versions on ``trip_id``, packing trip details into ``new`` and ``old`` structs.

    A struct is null if the trip is missing from that side. Other ``new_df`` columns are preserved.
    """
    details_struct = f"struct({', '.join(TRIP_DETAIL_COLUMNS)})"
    passthrough_columns = (
        name for name in new_df.columns if name not in TRIP_DETAIL_COLUMNS
    )
    return new_df.selectExpr(*passthrough_columns, f"{details_struct} AS new").join(
        old_df.selectExpr("trip_id", f"{details_struct} AS old"), "trip_id", how
    )
