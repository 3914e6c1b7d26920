"""Row content hashes that other systems can reproduce."""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from meterhouse.schemas import TRIP_FIELDS

_CONTROL_ESCAPES = ", ".join(
    f"r'{json.dumps(chr(code))[1:-1]}'" for code in range(0x20)
)


def _to_json_string(name: str) -> str:
    escaped = reduce(
        lambda expr, char: rf"replace({expr}, r'{char}', r'\{char}')", '\\"', name
    )
    fully_escaped = f"""aggregate(
        sequence(0, 31), {escaped},
        (text, code) -> replace(text, chr(code), array({_CONTROL_ESCAPES})[code]))"""
    content = rf"""if({name} RLIKE r'[\x00-\x1f"\\]', {fully_escaped}, {name})"""
    return f"""concat('"', {content}, '"')"""


def _to_json_value(name: str, data_type: str) -> str:
    text = f"try_cast({name} AS STRING)"
    if data_type == "string":
        return _to_json_string(name)
    if data_type == "timestamp_ntz":
        return f"""concat('"', left({text}, 19), '"')"""
    if data_type.startswith("decimal"):
        trimmed = f"trim(TRAILING '0' FROM {text})"
        return f"concat({trimmed}, if(endswith({trimmed}, '.'), '0', ''))"
    return text


def to_canonical_json(columns: Mapping[str, str] = TRIP_FIELDS) -> Column:
    """Serialise the columns as compact JSON with sorted keys and canonical value formats.

    Nulls are kept and timestamps use ``YYYY-MM-DD HH:MM:SS``. Decimals have no exponent and no
    trailing zeros past the first decimal place. Strings escape only quotes, backslashes and
    control characters.
    """
    members = ", ".join(
        f"""concat('"{name}":', coalesce({_to_json_value(name, columns[name])}, 'null'))"""
        for name in sorted(columns)
    )
    return F.expr(f"concat('{{', concat_ws(',', {members}), '}}')")


def fingerprint(columns: Mapping[str, str] = TRIP_FIELDS) -> Column:
    """Return the MD5 of :func:`to_canonical_json`, to tell changed rows from redelivered ones."""
    return md5(to_canonical_json(columns))
