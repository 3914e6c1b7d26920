"""Ranks and running sums over groups of any size.

A standard window sorts a whole group in one task. Here each group is split into consecutive blocks
that are sorted independently, and the group-level window processes only one totals row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from meterhouse.scratch import materialize


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute running sum offsets, with one row per group and ``block``.

    Each name in ``sum_exprs`` produces ``<name>_before``, the sum over the group's preceding blocks,
    and ``<name>_overall``, the sum over the whole group.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    block_totals = df.groupBy(*keys, "block").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    return block_totals.selectExpr(
        *keys,
        "block",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY block) - {name} AS {name}_before"
            for name in sum_exprs
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_overall"
            for name in sum_exprs
        ),
    )


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running sum and a ``<name>_overall`` group total for each of ``sum_exprs``.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_by`` order. ``sum_exprs``
    maps output column names to non-null SQL expressions; summing ``1`` produces row numbers.
    """
    # Prepend each block's offsets as the first row of its window to avoid a join.
    offset_rows = compute_block_offsets(df, keys, sum_exprs).selectExpr(
        "*", "true AS leading"
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(desc_nulls_last("leading"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_columns = {}
    for name, expr in sum_exprs.items():
        sum_columns[name] = F.expr(f"sum(coalesce({name}_before, {expr}))").over(
            running_window
        )
        sum_columns[f"{name}_overall"] = F.max(f"{name}_overall").over(running_window)
    with_sums = df.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        sum_columns
    )
    return with_sums.filter("leading IS NULL").selectExpr(
        *df.drop("block").columns, *sum_columns
    )


def assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size and add the ``block`` ID.

    Range boundaries are sampled, so the result is materialized to keep it stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so this scales to any group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")
