"""Encode and decode keyed trade log messages in batch or streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleflow.functions.json_values import to_json_text, with_json_fields
from candleflow.functions.numbers import all_positive
from candleflow.operators.quality import first_failure
from candleflow.operators.trades import with_event_time
from candleflow.schemas import TRADE


def encode_messages(trades: DataFrame, schema: StructType = TRADE) -> DataFrame:
    """Add binary ``msg_key`` (the symbol) and ``msg_value`` (the ``schema`` fields as JSON)."""
    return trades.withColumns(
        {
            "msg_key": F.col("symbol").cast("binary"),
            "msg_value": to_json_text(schema).cast("binary"),
        }
    )


def decode_messages(messages: DataFrame, schema: StructType = TRADE) -> DataFrame:
    """Parse ``msg_value`` as JSON, adding ``is_object`` and the fields of ``schema``.

    Malformed messages are kept and never raise an error. A field is null if it is missing or has
    the wrong JSON type, or if the payload is not a single valid UTF-8 JSON object.
    """
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return with_json_fields(messages, payload, schema)


def decode_trades_with_id(messages: DataFrame) -> DataFrame:
    """Decode messages and keep all that have a trade id, even if other fields are missing."""
    return with_event_time(decode_messages(messages).filter("trade_id IS NOT NULL"))


def screen_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate messages. ``reason`` is the first failed check, or null if valid."""
    reason = first_failure(
        empty="octet_length(msg_value) > 0",
        not_object="is_object",
        trade_id="trade_id IS NOT NULL",
        symbol="symbol IS NOT NULL",
        price=all_positive("price"),
        qty=all_positive("qty"),
        quote_qty=all_positive("quote_qty"),
        trade_time="event_time IS NOT NULL",
    )
    return with_event_time(decode_messages(messages)).withColumn("reason", reason)


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only those that pass :func:`screen_messages`."""
    return screen_messages(messages).filter("reason IS NULL").drop("reason")
