"""Explicit schemas for all inputs. The library does not use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# One response to an API poll. The payload is a JSON array of RAW_TRADE.
PAGE = record(
    page_id=LONG, symbol=STRING, http_status=INT, payload=STRING, ingest_time=LONG
)

# The exchange's field names for id, price, quantity, epoch milliseconds and "buyer was the maker".
RAW_TRADE = record(a=LONG, p=STRING, q=STRING, T=LONG, m=BOOLEAN)

# Trades are keyed by symbol and trade_id. Both time columns are epoch milliseconds.
TRADE = record(
    symbol=STRING,
    trade_id=LONG,
    price=DOUBLE,
    qty=DOUBLE,
    quote_qty=DOUBLE,
    trade_time=LONG,
    is_buyer_maker=BOOLEAN,
    ingest_time=LONG,
)

LOG_POSITION = record(log_partition=LONG, log_offset=LONG)

# One trade log message. The key is the symbol and the value is a TRADE as JSON, both UTF-8.
MESSAGE = record(LOG_POSITION, log_time=TIMESTAMP, msg_key=BINARY, msg_value=BINARY)

# Candles are keyed by symbol and window_start. first_price and last_price are open and close.
CANDLE = record(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trade_count=LONG,
    volume=DOUBLE,
    quote_volume=DOUBLE,
    vwap=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    first_price=DOUBLE,
    last_price=DOUBLE,
)
CANDLE_KEY = ("symbol", "window_start")

EXPORTED_CANDLE = record(CANDLE, price_change_pct=DOUBLE)
CANDLE_BATCH = record(record(batch_id=LONG), CANDLE)
CANDLE_BATCH_KEY = ("batch_id", *CANDLE_KEY)
DOCUMENT = record(doc_id=STRING, doc_json=STRING)

MARKET = record(symbol=STRING, base_asset=STRING, quote_asset=STRING, tick_size=DOUBLE)
WATCHLIST = record(list_name=STRING, symbol_list=STRING)
CURSOR = record(symbol=STRING, last_trade_id=LONG)
READER_POSITION = record(log_partition=LONG, next_offset=LONG)
