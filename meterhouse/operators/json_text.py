"""Strict JSON parsing that preserves the original text of values.

Parsing uses Spark's ``from_json``, with two workarounds. It ignores trailing content after the
first value, so the input is parsed with an end marker that must be reached. It also reformats
unquoted numbers through a double, which can lose precision, so affected records are parsed again
with their numbers quoted.

A regular expression costs several times as much as the parse, so substring checks decide which
rows need one.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.binding import let

# Random suffixes prevent the input from spoofing these internal field names.
_VALUES, _END, _FAULT = (
    f"_{name}_{secrets.token_hex(8)}" for name in ("values", "end", "fault")
)
_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'columnNameOfCorruptRecord', '{_FAULT}')"
)
_JSON_WHITESPACE = (" ", r"\t", r"\n", r"\r")
_SENTINEL = r"\u0001"

# A quote after a word character must be a closing quote, so this never matches inside a string.
_NUMERIC_FIELD_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?\d[\d.eE+-]*+)'

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},:]|[^"\[\]{{}},:]++'


def to_json_string(column: str) -> Column:
    """Encode a string column as a JSON string literal, or ``null`` for null input."""
    return F.expr(_to_json_string_sql(column))


def parse_json_fields(
    df: DataFrame,
    column: str,
    field_names: Sequence[str],
    scales: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a ``readable`` flag and the given top-level JSON fields as string columns.

    Strings are decoded and other values keep their original JSON text. For duplicate keys, the
    last value is used. All fields are null unless the input is exactly one valid object.

    ``scales`` gives the decimal scale of fields that will be cast to numbers. They may keep the
    parser's formatting if it yields the same number, which lets most rows skip the search.
    """
    scales = scales or {}
    schema = "struct<{}>".format(
        ", ".join(f"{name}: string" for name in (*field_names, _END))
    )
    text_fields = [f"document.{name}" for name in field_names if name not in scales]
    maybe_reformatted = " OR ".join(
        _may_be_reformatted_number(f"document.{n}", scales.get(n)) for n in field_names
    )
    lossless_sql = f"""CASE
        WHEN {_any_nested(text_fields)}
            THEN from_json({_quote_values(column)}, '{schema}')
        WHEN ({maybe_reformatted}) AND {_may_contain_unquoted_number(column)}
            THEN from_json(regexp_replace({column}, r'{_NUMERIC_FIELD_PATTERN}', '$1"$2"'), '{schema}')
        ELSE document
    END"""
    field_exprs = (f"exact.{name} AS {name}" for name in field_names)
    return _with_column_evaluated_once(
        _parse_document(df, column, schema), "exact", lossless_sql
    ).selectExpr(*df.columns, "exact IS NOT NULL AS readable", *field_exprs)


def parse_json_array(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add an array of each element's JSON text, or null unless the input is a valid array of objects.

    Splitting on ``},{`` is correct if the number of parts equals the parsed element count.
    Otherwise the array is tokenized.
    """
    array_content = (
        rf"trim(BOTH '[] \t' FROM replace(replace({column}, '\n', ''), '\r', ''))"
    )
    has_whitespace = _contains_any("inner", ("} ", r"}\t", " {", r"\t{"))
    delimited = rf"""if({has_whitespace},
        regexp_replace(inner, r'\}}\s*+,\s*+\{{', '}}\n{{'), replace(inner, '}},{{', '}}\n{{'))"""
    fast_split = let("inner", array_content, rf"split({delimited}, '\n')")
    tokenized_split = f"slice({_split_top_level(column)}, 1, size(document))"
    elements = let(
        "pieces",
        fast_split,
        f"if(size(pieces) = size(document), pieces, {tokenized_split})",
    )
    objects = f"CASE WHEN forall(document, element -> element IS NOT NULL) THEN {elements} END"
    parsed = _parse_document(df, column, f"array<struct<{_END}: string>>")
    return _with_column_evaluated_once(parsed, output_column, objects).drop("document")


def infer_field_types(df: DataFrame, column: str) -> DataFrame:
    """Keep rows holding one valid JSON object, and add its top-level field ``names`` and ``types``.

    A space is inserted after every quote so that strings can be identified by their first character.
    """
    types_sql = """transform(map_values(document), value -> CASE ascii(value)
        WHEN ascii(' ') THEN 'string'
        WHEN ascii('{') THEN 'object'
        WHEN ascii('[') THEN 'array'
        WHEN ascii('t') THEN 'boolean'
        WHEN ascii('f') THEN 'boolean'
        ELSE if(value IS NULL, 'null', 'number')
    END)"""
    parsed = _parse_document(
        df, f"""replace({column}, '"', '" ')""", "map<string, string>"
    )
    objects = _with_column_evaluated_once(parsed, "types", types_sql).filter(
        "types IS NOT NULL"
    )
    return objects.selectExpr(
        *df.columns, f"json_object_keys({column}) AS names", "types"
    )


def _parse_document(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Parse exactly one JSON value into ``document``. ``schema`` must also accept the end marker."""
    marker = f'{{"{_END}":""}}'
    parsed_marker = f"get(parsed.{_VALUES}, 1)"
    if schema.startswith("array"):
        marker = f"[{marker}]"
        parsed_marker = f"get({parsed_marker}, 0)"
    wrapped = f"""concat('{{"{_VALUES}":[', {json_expr}, ',{marker}]}}')"""
    parsed = f"from_json({wrapped}, '{_VALUES} array<{schema}>, {_FAULT} string', {_PARSER_OPTIONS})"
    has_end_marker = (
        f"size(parsed.{_VALUES}) = 2 AND {parsed_marker}['{_END}'] IS NOT NULL"
    )
    is_valid = f"parsed.{_FAULT} IS NULL AND {has_end_marker}"
    document = f"CASE WHEN {is_valid} THEN parsed.{_VALUES}[0] END AS document"
    return _with_column_evaluated_once(df, "parsed", parsed).selectExpr(
        *df.columns, document
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column through a generator so Spark does not re-evaluate it in each filter."""
    return df.selectExpr("*", f"inline(array(named_struct('{name}', {expr})))")


def _any_nested(exprs: Sequence[str]) -> str:
    joined = f"concat_ws('{_SENTINEL}', '', array({', '.join(exprs)}))"
    return let(
        "joined", joined, _contains_any("joined", (_SENTINEL + "{", _SENTINEL + "["))
    )


def _may_be_reformatted_number(expr: str, scale: int | None) -> str:
    """Build a predicate for values that the parser's number formatting may have changed.

    A reformatted number has a decimal point and no colon, or is ``0`` (from ``-0``) or
    ``"Infinity"``. A value with at most ``scale`` decimal places is far from a rounding tie, so it
    casts to the same number as the original text.
    """
    if scale is None:
        return f"""contains({expr}, '.') AND NOT contains({expr}, ':')
            OR {expr} = '0' OR endswith({expr}, 'Infinity"')"""
    return f"instr(reverse({expr}), '.') > {scale + 1} OR contains({expr}, 'E')"


def _may_contain_unquoted_number(column: str) -> str:
    """Build a predicate for JSON text that may contain an unquoted number.

    Non-string values are marked with a sentinel character, which is rare and so fast to search for.
    """
    marked = f"""replace(replace({column}, '":"', ''), '":', '{_SENTINEL}')"""
    has_numeric_prefix = _contains_any(
        "marked", (_SENTINEL + char for char in (*"-0123456789", *_JSON_WHITESPACE))
    )
    number_after_colon = let(
        "marked", marked, f"contains(marked, '{_SENTINEL}') AND {has_numeric_prefix}"
    )
    return f"({number_after_colon} OR {_contains_any(column, (f'{space}:' for space in _JSON_WHITESPACE))})"


def _quote_values(column: str) -> str:
    quoted_parts = f"""transform({_split_top_level(column)}, (part, at) ->
        if(part = 'null' OR startswith(part, '"'), part, {_to_json_string_sql("part")})
        || if(at % 2 = 0, ':', ','))"""
    return f"'{{' || trim(TRAILING ',' FROM array_join({quoted_parts}, '')) || '}}'"


def _split_top_level(column: str) -> str:
    """Build SQL that splits valid JSON into raw array elements or alternating keys and values.

    Tracks nesting depth to record the offsets of the outer brackets and top-level separators.
    """
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    is_boundary = f"if({is_opening}, seen.depth = 0, seen.depth = 1 AND ({is_closing} OR token IN (',', ':')))"
    part = "CAST(substring(raw, seen.cuts[at] + 1, cut - seen.cuts[at] - 1) AS STRING)"
    parts = f"""aggregate(
        regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 0),
        named_struct('depth', 0, 'bytes', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (seen, token) -> named_struct(
            'depth', seen.depth + int({is_opening}) - int({is_closing}),
            'bytes', seen.bytes + octet_length(token),
            'cuts', if({is_boundary}, concat(seen.cuts, array(seen.bytes + 1)), seen.cuts)),
        seen -> transform(slice(seen.cuts, 2, size(seen.cuts)),
            (cut, at) -> trim(BOTH '{"".join(_JSON_WHITESPACE)}' FROM {part})))"""
    return let("raw", f"CAST({column} AS BINARY)", parts)


def _contains_any(expr: str, substrings: Iterable[str]) -> str:
    return "({})".format(
        " OR ".join(f"contains({expr}, '{substring}')" for substring in substrings)
    )


def _to_json_string_sql(expr: str) -> str:
    return f"trim(BOTH '[]' FROM to_json(array({expr})))"
