"""Tests for lenient type casting. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from meterhouse.functions.parsing import parse
from meterhouse.operators.records import (
    conform_to_trip_schema,
    cast_trip_fields,
    typed_bodies,
)
from meterhouse.schemas import TRIP_FIELDS
from tests.support import collect_rows, make_df

VALID_TIMESTAMPS = {
    "2024-04-02T08:15:00.000": "2024-04-02 08:15:00",
    "2024-03-10T02:30:00.000": "2024-03-10 02:30:00",
    "2024-03-10 01:59:59.7": "2024-03-10 02:00:00",
    "2024-04-02 08:15": "2024-04-02 08:15:00",
    "2024-04-02T08:15Z": "2024-04-02 08:15:00",
    "2024-04-02": "2024-04-02 00:00:00",
    "20240402T081500": "2024-04-02 08:15:00",
    "20240402T081500-06:00": "2024-04-02 08:15:00",
    "2024-01-01T23:45:00-06:00": "2024-01-01 23:45:00",
    "2024-01-01T23:45:00.25+05:30": "2024-01-01 23:45:00",
    "2024-01-01T23:59:59.4999999999": "2024-01-01 23:59:59",
    "2024-12-31T23:59:59.500": "2025-01-01 00:00:00",
    "1969-12-31T23:59:58.5": "1969-12-31 23:59:59",
    "0001-01-01": "0001-01-01 00:00:00",
    "2024-02-29": "2024-02-29 00:00:00",
}
INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-4-7",
    "20240402",
    "04/02/2024 08:15:00",
    " 2024-04-02",
    "2024-04-02T08:15:00\n",
    "2024-04-02Z",
    "2024-04-02T08",
    "2024-04-02T08:15.5",
    "2024-04-02T08:15:00.",
    "2024-04-02T08:15:001",
    "2023-02-29T00:00:00.000",
    "2024-04-02T24:00:00",
    "2024-04-02T23:59:60",
    "0000-01-01T00:00:00.000",
    "9999-12-31T23:59:59.9",
    "２０２４-04-02",
    "now",
]
NUMBERS = [
    *(
        "12",
        "12.0",
        "12.",
        ".5",
        "+7",
        "-0",
        " 3 ",
        "1e3",
        "15350E-1",
        "1.005",
        "-1.005",
        "007",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "99999999.994",
        "99999999.995",
        "1e40",
        "0e99",
    ),
    *("1e-400", "12." + "0" * 40 + "1", "1.004" + "9" * 40),
    *("0" * 50 + "1", "1" + "0" * 50 + "e-50"),
    *(
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "NaN",
        "Infinity",
        "$5",
        "1,000",
        "１２",
        "7.5.0",
        "1 2",
    ),
    *(
        "\t3",
        "3\n",
        "0x10",
        "1d",
        "1f",
        "1L",
        "1_000",
        "--1",
        "1e1.5",
        "3\x7f",
        "\x7f3",
    ),
]


def parse_texts(spark, texts, data_type) -> dict:
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(
        collect_rows(
            input_df.selectExpr("text", f"{parse('text', data_type)} AS value")
        )
    )


def exact_value(text: str | None) -> Fraction | None:
    is_valid = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Fraction(Decimal(text)) if is_valid else None


@pytest.fixture(scope="module")
def spellings() -> list[str | None]:
    rng = random.Random(1)
    fuzz_inputs = (
        "".join(rng.choices("0012559..eE+- ", k=rng.randint(1, 6))) for _ in range(4000)
    )
    return [None, *NUMBERS, *fuzz_inputs]


def test_timestamps_preserve_wall_clock_time_and_invalid_input_is_null(spark):
    expected = {
        text: datetime.fromisoformat(value) for text, value in VALID_TIMESTAMPS.items()
    }
    expected |= dict.fromkeys([None, *INVALID_TIMESTAMPS])
    assert parse_texts(spark, expected, "timestamp_ntz") == expected


def test_integer_parsing_requires_whole_number_in_range(spark, spellings):
    def expected_value(text):
        value = exact_value(text)
        is_integer = value is not None and value.denominator == 1
        return int(value) if is_integer and -(2**31) <= value < 2**31 else None

    assert parse_texts(spark, spellings, "int") == {
        text: expected_value(text) for text in spellings
    }


@pytest.mark.parametrize("scale", [2, 7])
def test_decimals_round_half_away_from_zero(spark, spellings, scale):
    def expected_value(text):
        value = exact_value(text)
        if (
            value is None
            or (unscaled := int(abs(value) * 10**scale + Fraction(1, 2))) >= 10**10
        ):
            return None
        return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)

    actual = parse_texts(spark, spellings, f"decimal(10,{scale})")
    assert actual == {text: expected_value(text) for text in spellings}


def test_extreme_exponents_are_never_expanded(spark):
    texts = ["1e-2000000000", "1e2000000000", "0e99999999999999", "5e-99999999999999"]
    assert parse_texts(spark, texts, "decimal(10,2)") == dict(
        zip(texts, [0, None, 0, 0])
    )
    assert parse_texts(spark, texts, "int") == dict(zip(texts, [None, None, 0, None]))


def test_quoted_and_unquoted_json_numbers_parse_identically(spark):
    numbers = [
        "22.0",
        "1.005",
        "-0",
        "1e3",
        "1e400",
        "1e-400",
        "12345678.9",
        "2147483647.0",
    ]
    numbers += [
        f"{prefix}{'9' * 30}"
        for prefix in ("1.004", "0.0004", "0.00000004", "11.", "1.00")
    ]
    field_names = [
        "trip_seconds",
        "trip_miles",
        "fare",
        "pickup_centroid_latitude",
        "company",
    ]

    def parse_numbers(quote: str):
        rows = [
            (n, name, f'{{"{name}":{quote}{n}{quote}}}')
            for n in numbers
            for name in field_names
        ]
        input_df = make_df(spark, "number string, name string, body string", rows)
        return collect_rows(typed_bodies(input_df), "number", "name", *field_names)

    assert parse_numbers("") == parse_numbers('"')


def test_arbitrary_dataframe_is_conformed_to_trip_schema(spark):
    rows = [(1, 2.5, 7), (1, float("nan"), 8)]
    input_df = make_df(spark, "other int, fare double, trip_id int", rows)
    typed_df = cast_trip_fields(conform_to_trip_schema(input_df))
    assert typed_df.dtypes == list(TRIP_FIELDS.items())
    assert collect_rows(typed_df, "trip_id", "fare", "tips") == [
        ("7", 2.5, None),
        ("8", None, None),
    ]
