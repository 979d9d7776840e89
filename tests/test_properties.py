"""Property-based tests using generated trades and synthetic, sometimes malformed JSON."""

import json
import math
from operator import or_

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleflow.functions.json_values import parse_json_array, with_json_fields
from candleflow.operators.candles import build_candles
from candleflow.operators.messages import decode_messages, encode_messages
from candleflow.operators.quality import candle_rules, with_failed_rules
from candleflow.operators.trades import clean_trades
from candleflow.schemas import BOOLEAN, DOUBLE, LONG, STRING, TRADE, record
from tests.building import make_dataframe, trade
from tests.comparing import assert_same_rows, collect_rows

# Each example runs a Spark job, so use a few examples with many rows each.
large_example_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

SCHEMA = record(s=STRING, i=LONG, d=DOUBLE, b=BOOLEAN)

longs = st.integers(-(2**63), 2**63 - 1)
texts = st.text(max_size=4) | st.sampled_from(
    ["NaN", "1.5", "true", '"s":1', '","d":"', "\\"]
)
names = st.sampled_from([*SCHEMA.names, "S", 'x"s', "_s"])
scalars = st.none() | st.booleans() | longs | st.floats() | texts
json_values = (
    scalars
    | st.lists(scalars, max_size=2)
    | st.dictionaries(names, scalars, max_size=2)
)
complete_records = st.fixed_dictionaries(
    {"s": texts, "i": longs, "d": st.floats(), "b": st.booleans()}
)
field_overrides = st.dictionaries(names, json_values, max_size=1)
json_objects = st.dictionaries(names, json_values, max_size=5) | st.builds(
    or_, complete_records, field_overrides
)
json_format_options = st.sampled_from(
    [{}, {"separators": (",", ":")}, {"separators": (" ,\n", "\t: ")}]
)


@st.composite
def object_texts(draw) -> str:
    """Generate a JSON object string, sometimes truncated or with trailing content."""
    text = json.dumps(
        draw(json_objects),
        ensure_ascii=draw(st.booleans()),
        **draw(json_format_options),
    )
    return draw(
        st.sampled_from([text, text, text, text[:-1], text[:-4], f"{text}}}", text * 2])
    )


def exactly_typed(fields: dict) -> dict:
    types_by_field = {"s": (str,), "i": (int,), "d": (float, int), "b": (bool,)}
    return {
        name: (
            allowed_types[0](fields[name])
            if type(fields.get(name)) in allowed_types
            else None
        )
        for name, allowed_types in types_by_field.items()
    }


@large_example_settings
@given(st.lists(object_texts(), min_size=60, max_size=60))
def test_object_parsing_matches_stdlib_json(spark, json_strings):
    def build_expected_row(text: str) -> dict:
        try:
            return {"text": text, "is_object": True, **exactly_typed(json.loads(text))}
        except ValueError:
            return {"text": text, "is_object": False, **exactly_typed({})}

    df = make_dataframe(
        spark, record(text=STRING), [{"text": text} for text in json_strings]
    )
    assert_same_rows(
        with_json_fields(df, F.col("text"), SCHEMA),
        list(map(build_expected_row, json_strings)),
    )


@large_example_settings
@given(st.lists(json_objects, min_size=60, max_size=60), json_format_options)
def test_array_parsing_matches_stdlib_json(spark, elements, format_options):
    df = make_dataframe(
        spark, record(text=STRING), [{"text": json.dumps(elements, **format_options)}]
    )
    parsed_df = df.select(F.inline(parse_json_array(F.col("text"), SCHEMA)))
    assert_same_rows(parsed_df, list(map(exactly_typed, elements)))


strategies_by_type = {
    STRING: texts,
    LONG: longs,
    DOUBLE: st.floats(),
    BOOLEAN: st.booleans(),
}
arbitrary_trades = st.fixed_dictionaries(
    {f.name: st.none() | strategies_by_type[f.dataType] for f in TRADE}
)


@large_example_settings
@given(st.lists(arbitrary_trades, min_size=40, max_size=40))
def test_trades_round_trip_through_message_encoding(spark, rows):
    messages_df = encode_messages(make_dataframe(spark, TRADE, rows)).select(
        "msg_value"
    )
    expected = [{name: row[name] for name in TRADE.names} for row in rows]
    assert_same_rows(
        decode_messages(messages_df).select(*TRADE.names), expected, slack=0
    )


valid_trades = st.builds(
    trade,
    st.sampled_from(["AAA", "aaa"]),
    st.integers(0, 99),
    st.integers(0, 20),
    st.floats(0.01, 1e4),
    st.floats(1e-8, 1e6),
)


@large_example_settings
@given(
    st.lists(
        valid_trades,
        min_size=20,
        unique_by=lambda row: (row["symbol"], row["trade_id"]),
    )
)
def test_valid_trades_produce_valid_candles_without_double_counting(spark, rows):
    candles_df = build_candles(
        clean_trades(make_dataframe(spark, TRADE, rows + rows[::2]))
    )
    candle_rows = collect_rows(with_failed_rules(candles_df, candle_rules()))
    assert not any(row["violations"] for row in candle_rows)
    assert sum(row["trade_count"] for row in candle_rows) == len(rows)
    assert math.isclose(
        sum(row["volume"] for row in candle_rows), sum(row["qty"] for row in rows)
    )
