"""SQL expressions for timestamps and calendar keys. No time zone conversion is applied."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from itertools import groupby


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, dropping any time zone on ``timestamp``."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def interval(duration: timedelta) -> str:
    """Build a day-time interval that can be added to a timestamp."""
    return f"make_dt_interval({duration.days}, 0, 0, {duration.seconds}.{duration.microseconds:06})"


def truncate_to_month(column: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({column}, 'month')"


def is_in_dates(column: str, dates: Collection[date | None]) -> str:
    """Build a non-null predicate for membership in ``dates``, where ``None`` matches a null date.

    Consecutive dates are merged into ranges, so Parquet data skipping works even when the
    predicate is negated.
    """
    sorted_dates = sorted(set(dates) - {None})
    conditions = []
    for _, run in groupby(
        enumerate(sorted_dates), lambda entry: entry[1].toordinal() - entry[0]
    ):
        first, *rest = (f"DATE '{day.isoformat()}'" for _, day in run)
        conditions.append(
            f"{column} >= {first} AND {column} <= {rest[-1]}"
            if rest
            else f"{column} = {first}"
        )
    predicate = f"({' OR '.join(conditions) or 'false'})"
    return (
        f"({column} IS NULL OR {predicate})"
        if None in dates
        else f"({column} IS NOT NULL AND {predicate})"
    )
