"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from candleflow.functions.json_values import (
    parse_json_object,
    parse_json_array,
    to_json_text,
    with_json_fields,
)
from candleflow.functions.text import parse_decimal, parse_symbol_list
from candleflow.functions.times import (
    iso_text,
    parse_iso,
    period_start,
    utc_date,
    utc_text,
)
from candleflow.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, record
from tests.building import timestamp_at, make_dataframe
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = record(s=STRING, i=LONG, d=DOUBLE, b=BOOLEAN)
NULL_RECORD = dict.fromkeys(SCHEMA.names)
VALUE_COLUMN = "value"


def evaluate(spark, column_fn, inputs, data_type=STRING) -> list:
    df = make_dataframe(
        spark, record(value=data_type), [{VALUE_COLUMN: value} for value in inputs]
    )
    return [
        row["result"]
        for row in collect_rows(
            df.select(column_fn(F.col(VALUE_COLUMN)).alias("result"))
        )
    ]


def decode(spark, text):
    df = make_dataframe(spark, record(value=STRING), [{VALUE_COLUMN: text}])
    return with_json_fields(df, F.col(VALUE_COLUMN), SCHEMA).drop(VALUE_COLUMN)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"i":1}]',
        '{"i":1',
        '{"i":1} x',
        '{"i":1},{"i":2}',
        "{'i':1}",
    ],
)
def test_is_object_requires_single_well_formed_json_object(spark, text):
    assert_same_rows(decode(spark, text), [{"is_object": False, **NULL_RECORD}])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("{}", {}),
        (' {"b":true,"d":3,"i":-1,"s":""} ', {"s": "", "i": -1, "d": 3.0, "b": True}),
        ('{"s":417,"i":"1","d":"1.5","b":"true"}', {}),
        ('{"s":["x"],"i":1.0,"d":{"d":1},"b":1}', {}),
        ('{"S":"x","I":1,"other":{"i":2},"d":1e2}', {"d": 100.0}),
        ('{"i":9223372036854775807,"d":NaN}', {"i": 2**63 - 1, "d": math.nan}),
        ('{"i":9223372036854775808,"d":-Infinity}', {"d": -math.inf}),
        ('{"d":"NaN","s":"NaN"}', {"s": "NaN"}),
    ],
)
def test_fields_match_declared_type_or_are_null(spark, text, expected):
    assert_same_rows(
        decode(spark, text), [{"is_object": True, **NULL_RECORD, **expected}]
    )


@pytest.mark.parametrize(
    "rest", ['],"x":[1', ",{}]}", ',{}],"x":[1', '],"items":[{}', ",[]]} "]
)
def test_rejects_json_injection_into_parser_wrapper(spark, rest):
    assert_same_rows(
        decode(spark, '{"i":1}' + rest), [{"is_object": False, **NULL_RECORD}]
    )
    assert evaluate(
        spark, lambda col: parse_json_array(col, SCHEMA), ['[{"i":1}]' + rest]
    ) == [None]
    assert evaluate(
        spark, lambda col: parse_json_object(col).isNull(), ["{}" + rest]
    ) == [True]


def test_detects_single_error_in_otherwise_valid_object(spark):
    valid_record = {"s": "x", "i": 1, "d": 2.0, "b": True}
    non_string_literals = [
        "417",
        "-1.5E+3",
        "1e999",
        "NaN",
        "-Infinity",
        "true",
        "[]",
        "{}",
    ]
    cases = {
        f'{{"s":{value},"i":1,"d":2,"b":true}}': {**valid_record, "s": None}
        for value in non_string_literals
    }
    cases['{"s":"x","i":1,"d":"Infinity","b":true}'] = {**valid_record, "d": None}
    cases['{"s":"417","i":1,"d":2,"b":true}'] = {**valid_record, "s": "417"}
    valid_json = json.dumps(valid_record)
    malformed = [
        f"{valid_json} x",
        f"{valid_json}{{",
        f"[{valid_json}",
        f"{valid_json[:-1]},}}",
        f'{valid_json[:-1]},"e":{{}}',
    ]
    cases |= dict.fromkeys(malformed, NULL_RECORD)

    df = make_dataframe(
        spark, record(value=STRING), [{VALUE_COLUMN: text} for text in cases]
    )
    expected = [
        {VALUE_COLUMN: t, "is_object": t not in malformed, **fields}
        for t, fields in cases.items()
    ]
    assert_same_rows(with_json_fields(df, F.col(VALUE_COLUMN), SCHEMA), expected)


def test_invalid_element_does_not_invalidate_array(spark):
    inputs = ['[{"i":1},2,null,"{\\"i\\":3}",{"i":1.0}]', "[]", '[{"i":1}', '{"i":1}']
    parsed = evaluate(spark, lambda col: parse_json_array(col, record(i=LONG)), inputs)
    assert parsed == [[{"i": 1}, None, None, None, {"i": None}], [], None, None]


def test_json_serialization_preserves_nulls_and_unquoted_numbers(spark):
    rows = [
        {"s": '"d":"NaN"\n\\é', "i": -(2**63), "d": math.nan, "b": True},
        {"s": "NaN", "i": 1, "d": -math.inf, "b": False},
        NULL_RECORD,
    ]
    json_rows = (
        make_dataframe(spark, SCHEMA, rows).select(to_json_text(SCHEMA)).collect()
    )
    assert_same_rows([json.loads(text) for (text,) in json_rows], rows)


def test_parse_decimal_accepts_only_plain_unsigned_decimals(spark):
    inputs = ["1", "007.50", "", "1.", ".5", "-1", "1e3", "1,5", "1\n", "٣", None]
    assert evaluate(spark, parse_decimal, inputs) == [1.0, 7.5] + [None] * 9


def test_parse_symbol_list_normalizes_and_deduplicates(spark):
    inputs = ["b, a,\tB ,,zë ,x y", " , ", None]
    assert evaluate(spark, parse_symbol_list, inputs) == [
        ["B", "A", "ZË", "X Y"],
        [],
        None,
    ]


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [timestamp_at(0), timestamp_at(-0.000001), timestamp_at(5.9)]

    def apply(column_fn):
        return evaluate(spark, column_fn, timestamps, TIMESTAMP)

    assert apply(utc_date) == [ts.date() for ts in timestamps]
    assert apply(lambda col: period_start(col, 3600)) == [
        timestamp_at(0),
        timestamp_at(-3600),
        timestamp_at(0),
    ]
    assert apply(utc_text) == [
        "2024-01-01 00:00:00",
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:05",
    ]
    assert apply(iso_text)[1:] == [
        "2023-12-31T23:59:59.999999Z",
        "2024-01-01T00:00:05.900Z",
    ]
    assert apply(lambda col: parse_iso(iso_text(col))) == timestamps


def test_parse_iso_returns_null_for_invalid_or_incomplete_timestamps(spark):
    inputs = [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-02-30T00:00:00Z",
        "pending",
        "now",
    ]
    assert evaluate(spark, parse_iso, inputs) == [None] * 5
