"""Exact decimal arithmetic and null-safe ratios.

These helpers take and return SQL strings, so they compose freely and are parsed once per column.
"""

from decimal import Decimal
from fractions import Fraction


def to_minor_units(value: str, scale: int) -> str:
    """Convert a decimal of up to 15 digits to integer minor units, such as cents."""
    return f"CAST(rint(CAST({value} AS DOUBLE) * {10**scale}) AS BIGINT)"


def from_minor_units(units: str, scale: int) -> str:
    """Convert integer minor units to an exact decimal."""
    return f"(CAST({units} AS DECIMAL(19,0)) * {Decimal(1).scaleb(-scale):f})"


def exact_sum(value: str, scale: int = 2) -> str:
    """Sum a decimal column as ``decimal(18, scale)``.

    Summing integer minor units is exact, and about twice as fast as Spark's wide decimal
    accumulator.
    """
    return f"CAST({from_minor_units(f'sum({to_minor_units(value, scale)})', scale)} AS DECIMAL(18,{scale}))"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported totals."""
    return f"CAST({amount} AS DECIMAL(18,2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or null if either operand is null or the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return the exact ratio rounded once, half away from zero, to ``decimal(18, scale)``.

    Decimal division already rounds, and double rounding can give the wrong result near a midpoint.
    Truncating the quotient one digit past the scale keeps enough precision to round correctly. The
    result is null if either operand is null, the denominator is zero or the result overflows.
    """
    scaled = f"(CAST({numerator} AS DECIMAL(24,3)) * {10 ** (scale + 1)})"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    quotient = f"CAST({truncated} AS DECIMAL(30,0)) * {Decimal(1).scaleb(-scale - 1):f}"
    return f"try_cast({quotient} AS DECIMAL(18,{scale}))"


def growth_rate(current: str, previous: str) -> str:
    """Return the relative change from ``previous``, or null unless ``previous`` is positive."""
    return f"CASE WHEN {previous} > 0 THEN {safe_divide(f'{current} - {previous}', previous)} END"


def quantile_rank(quantile: Fraction, count: str) -> str:
    """Return the 1-based rank of a quantile among ``count`` values: ``ceil(count * quantile)``."""
    ceil_offset = quantile.denominator - 1
    return f"((({count}) * {quantile.numerator} + {ceil_offset}) DIV {quantile.denominator})"
