"""Tests for strict JSON parsing against Python's parser. The malformed documents are synthetic."""

import json
import random

from meterhouse.operators.json_text import (
    to_json_string,
    parse_json_array,
    parse_json_fields,
    infer_field_types,
)
from tests.support import collect_rows, make_df

DEEPLY_NESTED_ARRAY = "[" * 60 + "]" * 60
UNREADABLE = (False, None, None)

OBJECTS = {
    r'{"a":"x\u00e9\n\"","b":" y "}': (True, 'xé\n"', " y "),
    '{"a":1.50,"b":-0}': (True, "1.50", "-0"),
    '{ "a" :\n1E+400 , "b"\t: 1.0049999999999999999}\n': (
        True,
        "1E+400",
        "1.0049999999999999999",
    ),
    r'{"\u0061":2.50}': (True, "2.50", None),
    '{"a":true,"b":null}': (True, "true", None),
    '{"a":{"b": 1.10},"b":[ 1,"]" ]}': (True, '{"b": 1.10}', '[ 1,"]" ]'),
    '{"a":"[not nested","b":3.0}': (True, "[not nested", "3.0"),
    r'{"a":"said \"b\":1.0,","b":":1.0"}': (True, 'said "b":1.0,', ":1.0"),
    '{"a":"first","a":"last","b":"x","b":null}': (True, "last", None),
    '{"A":"case","other":{"a":"nested"}}': (True, None, None),
    f'{{"other":{DEEPLY_NESTED_ARRAY},"a":"deep"}}': (True, "deep", None),
    f'{{"a":{DEEPLY_NESTED_ARRAY}}}': (True, DEEPLY_NESTED_ARRAY, None),
    f'{{"a":{{"x": 1.50}},"é":{DEEPLY_NESTED_ARRAY},"b":[ "é" ]}}': (
        True,
        '{"x": 1.50}',
        '[ "é" ]',
    ),
    "{}": (True, None, None),
}
NOT_OBJECTS = [
    *(None, "", " ", "null", "12", '"text"', '""', '[{"a":"x"}]', "<html>"),
    *('{"a":"x"', '{"a":"x",}'),
    *(
        '{"a":"x"} tail',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"}]}',
        "{'a':'x'}",
    ),
    *(
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":"tab\there"}',
        r'{"c":"\q","a":"x"}',
        "{a:1}",
    ),
    *('{"a":"x"},{"_strict_end":""}', '{"a":"x"},{"_end":""}]}'),
]


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def strict_json(text):
    try:
        return json.loads(
            text, parse_float=str, parse_int=str, parse_constant=lambda _: int("x")
        )
    except ValueError:
        return None


def generate_mutations(text: str, count: int) -> set[str]:
    """Generate variants of the text by randomly inserting, replacing or deleting one character."""
    rng = random.Random(3)
    positions = (rng.randrange(len(text) + 1) for _ in range(count))
    replacements = ["", *'"\\{}[],: 1.e-']
    return {
        text[:pos] + rng.choice(replacements) + text[pos + rng.randrange(2) :]
        for pos in positions
    }


def test_parse_fields_preserves_values_and_rejects_invalid_objects(spark):
    expected = OBJECTS | dict.fromkeys(NOT_OBJECTS, UNREADABLE)
    actual = collect_rows(
        parse_json_fields(make_text_df(spark, expected), "text", ["a", "b"])
    )
    assert {text: tuple(fields) for text, *fields in actual} == expected


def test_parse_fields_matches_strict_parser_on_fuzzed_objects(spark):
    def parse_expected(text):
        value = strict_json(text)
        return (
            (True, value.get("a"), value.get("b"))
            if isinstance(value, dict)
            else UNREADABLE
        )

    variants = generate_mutations(
        r'{"a":"x\"y:1","c":[1.0,{"b":2}],"b":-10.50e1}', 3000
    )
    actual = collect_rows(
        parse_json_fields(make_text_df(spark, variants), "text", ["a", "b"])
    )
    assert {text: tuple(fields) for text, *fields in actual} == {
        v: parse_expected(v) for v in variants
    }


def test_parse_array_preserves_raw_element_text(spark):
    expected = {
        "[]": [],
        " [ ]\n": [],
        '[{"a":1.10}\n,{}]': ['{"a":1.10}', "{}"],
        '[ {"a":"},{"}, {"b":[{},{}]} ]': ['{"a":"},{"}', '{"b":[{},{}]}'],
        f'[{{"a":{DEEPLY_NESTED_ARRAY},"b":"}},{{"}}]': [
            f'{{"a":{DEEPLY_NESTED_ARRAY},"b":"}},{{"}}'
        ],
    }
    expected[f'[{{"a":{DEEPLY_NESTED_ARRAY},"b":"}},{{"}},{{"c": 1.50}}]'] = [
        f'{{"a":{DEEPLY_NESTED_ARRAY},"b":"}},{{"}}',
        '{"c": 1.50}',
    ]
    expected |= dict.fromkeys(
        [None, "", "{}", "[{}] x", "[{}", '[{"a":1}],[{"_strict_end":""}]']
    )
    expected |= dict.fromkeys(["[1]", "[{},null]", '["{}"]', "[[]]"])
    assert (
        dict(
            collect_rows(
                parse_json_array(make_text_df(spark, expected), "text", "elements")
            )
        )
        == expected
    )


def test_parse_array_matches_strict_parser_on_fuzzed_arrays(spark):
    def parse_expected(text):
        value = strict_json(text)
        return (
            value
            if isinstance(value, list) and all(type(v) is dict for v in value)
            else None
        )

    variants = generate_mutations('[{"a":"},{"},{"b":[1.0]},{},{}]', 3000)
    actual = collect_rows(
        parse_json_array(make_text_df(spark, variants), "text", "elements")
    )
    parsed = {
        text: elements and list(map(strict_json, elements)) for text, elements in actual
    }
    assert parsed == {text: parse_expected(text) for text in variants}


def test_type_inference_distinguishes_quoted_from_unquoted_values(spark):
    body = r'{"a":"1","b\" ":1e999,"c":"{}","d":{"x":1},"e":[],"f":null,"g":false,"":"","a":2}'
    names = ["a", 'b" ', "c", "d", "e", "f", "g", "", "a"]
    types = "string number string object array null boolean string number".split()
    actual_df = infer_field_types(make_text_df(spark, [body, *NOT_OBJECTS]), "text")
    assert collect_rows(actual_df) == [(body, names, types)]


def test_json_string_encoding_round_trips(spark):
    values = [None, "", "[x]", 'a"\\\n\x01é']
    actual = collect_rows(
        make_text_df(spark, values).select("text", to_json_string("text").alias("json"))
    )
    assert {text: json.loads(encoded) for text, encoded in actual} == dict(
        zip(values, values)
    )
