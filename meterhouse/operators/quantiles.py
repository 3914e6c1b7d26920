"""Exact quantiles and equal-frequency buckets, without sorting or collecting any group's rows.

Rows are pre-aggregated into value counts to reduce the shuffle. The values are then ranked in
fixed-width blocks, so that no task ever sorts more than a block.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import quantile_rank
from meterhouse.operators.ordering import add_running_sums
from meterhouse.scratch import materialize

MEDIAN = Fraction(1, 2)
P99 = Fraction(99, 100)

# A block holds at most 409,600 distinct amounts, and a 32-bit range spans about a million blocks.
BLOCK_WIDTH = 4096


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the ``frequency`` of each value in each group."""
    return df.groupBy(*keys, column).agg(expr("count(*) AS frequency"))


def rank_values(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add each value's cumulative frequency within its group to :func:`value_counts` output.

    ``place`` is the value's highest rank and ``place_overall`` is the group's total count. Nulls
    are not counted.
    """
    block = expr(f"floor(CAST({column} AS DOUBLE) / {BLOCK_WIDTH})")
    sum_exprs = {"place": f"if({column} IS NULL, 0, frequency)"}
    return add_running_sums(
        counts.withColumn("block", block), keys, [column], sum_exprs
    )


def quantile(column: str, fraction: Fraction) -> Column:
    """Build a nearest-rank quantile aggregate over :func:`rank_values` output.

    There is no interpolation: the result is an observed value, or null if there are none.
    """
    return expr(
        f"min({column}) FILTER (WHERE place >= {quantile_rank(fraction, 'place_overall')})"
    )


def group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fraction: Fraction,
    output_column: str,
) -> DataFrame:
    """Return each group's quantile as ``output_column`` and its count of non-null ``observations``."""
    return _quantile_of_counts(
        value_counts(df, keys, column), keys, column, fraction, output_column
    )


def quantile_with_overall(
    df: DataFrame, key: str, column: str, fraction: Fraction
) -> DataFrame:
    """Compute ``quantile`` and ``observations`` per key, plus the ``overall_quantile``, in one scan.

    The output row with a null key aggregates all rows. Input rows with a null key contribute only
    to that row.
    """
    grouping_expr = (
        f"explode(if({key} IS NULL, array({key}), array({key}, NULL))) AS {key}"
    )
    exploded_counts = value_counts(df, [key], column).selectExpr(
        grouping_expr, column, "frequency"
    )
    counts = exploded_counts.groupBy(key, column).agg(
        expr("sum(frequency) AS frequency")
    )
    quantiles = materialize(
        _quantile_of_counts(counts, [key], column, fraction, "quantile")
    )
    overall = quantiles.filter(f"{key} IS NULL").select("quantile")
    return quantiles.withColumn("overall_quantile", overall.scalar())


def _quantile_of_counts(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    fraction: Fraction,
    output_column: str,
) -> DataFrame:
    groups = rank_values(counts, keys, column).groupBy(*keys)
    return groups.agg(
        quantile(column, fraction).alias(output_column),
        expr("max(place_overall) AS observations"),
    )


def compute_ntile_buckets(
    df: DataFrame, keys: Sequence[str], column: str, num_buckets: int
) -> DataFrame:
    """Return the ``frequency`` of each non-null value per group and ``bucket``.

    Buckets match ``ntile(num_buckets)``: sizes differ by at most one, with larger buckets first.
    """
    base_size = f"(place_overall DIV {num_buckets})"
    remainder = f"(place_overall % {num_buckets})"

    def build_bucket_sql(rank: str) -> str:
        return f"""CAST(1 + if({rank} <= {remainder} * ({base_size} + 1),
            ({rank} - 1) DIV ({base_size} + 1), ({rank} - 1 - {remainder}) DIV {base_size}) AS INT)"""

    def build_max_rank_sql(bucket: str) -> str:
        return f"({bucket}) * {base_size} + least({bucket}, {remainder})"

    ranked = rank_values(
        value_counts(df.filter(f"{column} IS NOT NULL"), keys, column), keys, column
    )
    bucket_range = f"sequence({build_bucket_sql('place - frequency + 1')}, {build_bucket_sql('place')})"
    upper = f"least(place, {build_max_rank_sql('bucket')})"
    lower = f"greatest(place - frequency, {build_max_rank_sql('bucket - 1')})"
    return ranked.selectExpr("*", f"explode({bucket_range}) AS bucket").selectExpr(
        *keys, "bucket", column, f"{upper} - {lower} AS frequency"
    )
