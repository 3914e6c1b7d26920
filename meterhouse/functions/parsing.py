"""SQL expressions that parse timestamps and numbers. Invalid input yields null and never raises.

Spark's casts accept more than the source's formats (a bare year, unpadded dates, non-ASCII
digits), so each cast is guarded. Common formats take a fast path with a cheap check; only other
values are matched against the full patterns.
"""

from meterhouse.functions.binding import let

_TZ_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STANDARD_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d\.000\z"
_COMPACT_TIMESTAMP_PATTERN = (
    rf"\A(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d){_TZ_OFFSET_PATTERN}\z"
)
_TIMESTAMP_TENTHS_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d)?)?))(?:(?<=\.\d)\d+)?{_TZ_OFFSET_PATTERN}\z"

# Captures the integer part, fractional part and exponent.
_NUMBER_PATTERN = r"\A *+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"

# No stored type has more digits than this on either side of the decimal point.
_MAX_MAGNITUDE = 38


def parse_timestamp(column: str) -> str:
    """Parse an ISO 8601 date or timestamp as ``TIMESTAMP_NTZ``, rounded half up to whole seconds.

    A trailing ``Z`` or offset is dropped, not applied. ``20240402T081500`` is also accepted.
    """
    extended = f"regexp_replace({column}, r'{_COMPACT_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6')"
    timestamp = f"try_cast(regexp_extract({extended}, r'{_TIMESTAMP_TENTHS_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    rounded = let(
        "later",
        f"{timestamp} + INTERVAL '0.5' SECOND",
        "if(year(later) <= 9999, CAST(left(CAST(later AS STRING), 19) AS TIMESTAMP_NTZ), NULL)",
    )
    return f"if({column} RLIKE r'{_STANDARD_TIMESTAMP_PATTERN}', try_cast({column} AS TIMESTAMP_NTZ), {rounded})"


def parse_decimal(column: str, data_type: str) -> str:
    """Parse a number as ``data_type``, rounding half away from zero; null on overflow."""
    # Handle extreme exponents before the cast, which would expand them in memory.
    range_checked = f"""CASE
        WHEN number.digits = '' OR number.magnitude < -{_MAX_MAGNITUDE} THEN '0'
        WHEN number.magnitude <= {_MAX_MAGNITUDE} THEN {column}
    END"""
    validated = f"if({_is_safe_to_cast(column)}, {column}, {_bind_number_parts(column, range_checked)})"
    return f"try_cast({validated} AS {data_type})"


def parse_integer(column: str) -> str:
    """Parse an integer in any notation (``12``, ``12.0``, ``1e3``); null for non-integer values."""
    checked_cast = f"""CASE
        WHEN number.digits = '' THEN 0
        WHEN number.magnitude >= length(trim(TRAILING '0' FROM number.digits))
            AND number.magnitude <= {_MAX_MAGNITUDE}
            THEN try_cast(try_cast({column} AS DECIMAL(10,0)) AS INT)
    END"""
    use_fast_path = (
        f"{_is_safe_to_cast(column)} AND contains({column}, '.') IS NOT TRUE"
    )
    return f"if({use_fast_path}, try_cast({column} AS INT), {_bind_number_parts(column, checked_cast)})"


def _is_safe_to_cast(column: str) -> str:
    """Check for null or unpadded ASCII with no exponent, where casts accept only valid numbers."""
    return f"""({column} IS NULL
        OR {column} > '*' AND {column} < ':'
        AND contains('0123456789', substring({column}, -1))
        AND length({column}) = octet_length({column})
        AND NOT contains({column}, 'e') AND NOT contains({column}, 'E'))"""


def _bind_number_parts(column: str, body: str) -> str:
    """Bind ``number`` in ``body`` to a struct of the parsed parts, or to null for invalid input.

    ``digits`` has no leading zeros, and ``magnitude`` is how many digits precede the decimal point.
    """
    integer, fraction, exponent = (
        f"regexp_extract({column}, r'{_NUMBER_PATTERN}', {n})" for n in (1, 2, 3)
    )
    digits = f"trim(LEADING '0' FROM {integer} || {fraction})"
    shift = f"CAST({exponent} || '.0' AS DOUBLE) - length({fraction})"
    number = (
        f"named_struct('digits', {digits}, 'magnitude', length({digits}) + {shift})"
    )
    return let(
        "number", f"if({column} RLIKE r'{_NUMBER_PATTERN}', {number}, NULL)", body
    )


def parse(column: str, data_type: str) -> str:
    """Parse a string column as one of the trip field types. String fields are left unchanged."""
    if data_type == "string":
        return column
    if data_type == "timestamp_ntz":
        return parse_timestamp(column)
    if data_type == "int":
        return parse_integer(column)
    if data_type.startswith("decimal"):
        return parse_decimal(column, data_type)
    raise ValueError(f"no lenient conversion to {data_type}")
