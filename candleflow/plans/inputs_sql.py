"""DuckDB SQL for the cleaned and decoded inputs, as CTEs shared by other queries."""

from candleflow.schemas import CANDLE

CANDLE_COLUMNS = ", ".join(CANDLE.names)
TRADE_COLUMNS = (
    "symbol, trade_id, price, qty, quote_qty, trade_time, is_buyer_maker, ingest_time"
)

PLAUSIBLE_TIME = "trade_time >= 946684800000 AND trade_time < 4102444800000"


def all_positive_sql(*columns: str) -> str:
    """Return a SQL predicate that checks all ``columns`` are finite and positive."""
    return " AND ".join(f"isfinite({column}) AND {column} > 0" for column in columns)


def period_start_sql(micros: str, seconds: int | str) -> str:
    """Return SQL that floors epoch microseconds to the start of a ``seconds``-long period."""
    return f"make_timestamp(({micros}) // 1000000 // {seconds} * {seconds} * 1000000)"


def round_sql(value: str, scale: int) -> str:
    """Return SQL that rounds a double half away from zero, using its shortest decimal form."""
    rounded = f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 22)), {scale})::DOUBLE"
    return f"coalesce({rounded}, {value})"


def json_field(source: str, name: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON field as ``sql_type``, or null on a JSON type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "BOOLEAN": "'BOOLEAN'",
    }
    return f"""CASE WHEN json_type({source}, '$.{name}') IN ({json_types[sql_type]})
        THEN TRY_CAST(json_extract_string({source}, '$.{name}') AS {sql_type}) END"""


def candles_sql(
    trades: str, tiebreak: str = "trade_id", seconds: int = 5, extra: str = ""
) -> str:
    """Return SQL that aggregates trades into candles.

    When trade IDs tie for the open or close, the first row ordered by ``tiebreak`` is used.
    """
    start_ms = f"trade_time // {seconds * 1000} * {seconds * 1000}"
    return f"""
    SELECT symbol, epoch_ms({start_ms}) AS window_start,
        epoch_ms({start_ms} + {seconds * 1000}) AS window_end,
        count(*) AS trade_count, sum(qty) AS volume, sum(quote_qty) AS quote_volume,
        sum(quote_qty) / nullif(sum(qty), 0) AS vwap, max(price) AS high, min(price) AS low,
        first(price ORDER BY trade_id, {tiebreak}) AS first_price,
        first(price ORDER BY trade_id DESC, {tiebreak}) AS last_price {extra}
    FROM {trades} GROUP BY 1, 2, 3"""


PRICE_CHANGE = round_sql("(last_price - first_price) / nullif(first_price, 0) * 100", 4)

RULES = {
    "count": "trade_count > 0",
    "volume": "volume > 0",
    "vwap": "vwap >= low - 1e-9 AND vwap <= high + 1e-9",
    "open": "first_price >= low AND first_price <= high",
    "close": "last_price >= low AND last_price <= high",
    "extremes": "high >= low",
    "length": "epoch_us(window_end) // 1000000 - epoch_us(window_start) // 1000000 = 5",
}

VALID_TRADES = f"""valid AS (
    SELECT *, epoch_ms(trade_time)::DATE AS trade_date FROM trades
    WHERE {all_positive_sql("price", "qty", "quote_qty")} AND {PLAUSIBLE_TIME})"""

CLEAN_TRADES = f"""{VALID_TRADES}, clean AS (
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingest_time) = 1)"""

_UTC_BOUNDS = """REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
    make_timestamp(epoch_us(window_end)) AS window_end)"""

HISTORY = f"history AS (SELECT * {_UTC_BOUNDS} FROM candle_history)"
BATCHES = f"batches AS (SELECT * {_UTC_BOUNDS} FROM candle_batches)"
USABLE_CANDLES = (
    f"{HISTORY}, usable AS (FROM history WHERE {all_positive_sql(*CANDLE.names[4:])})"
)

LIST_ENTRIES = r"""entries AS (
    SELECT DISTINCT list_name, upper(regexp_replace(entry, '^\s+|\s+$', '', 'g')) AS symbol
    FROM (SELECT list_name, unnest(string_split(symbol_list, ',')) AS entry FROM watchlists)
    WHERE symbol <> '')"""

PAGE_ELEMENTS = f"""parsed_pages AS (
    SELECT *, CASE WHEN http_status = 200 AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
        THEN json_extract(TRY_CAST(payload AS JSON), '$[*]') END AS items
    FROM trade_pages),
elements AS (
    SELECT page_id, (place - 1)::INT AS element_index, symbol,
        {json_field("item", "a", "BIGINT")} AS trade_id,
        TRY_CAST(regexp_extract({json_field("item", "p", "VARCHAR")}, '^[0-9]+([.][0-9]+)?$')
            AS DOUBLE) AS price,
        TRY_CAST(regexp_extract({json_field("item", "q", "VARCHAR")}, '^[0-9]+([.][0-9]+)?$')
            AS DOUBLE) AS qty,
        price * qty AS quote_qty,
        {json_field("item", "T", "BIGINT")} AS trade_time,
        {json_field("item", "m", "BOOLEAN")} AS is_buyer_maker,
        ingest_time, json_type(item) IS NOT DISTINCT FROM 'OBJECT' AS is_object
    FROM (SELECT page_id, symbol, ingest_time, unnest(items) AS item,
        generate_subscripts(items, 1) AS place FROM parsed_pages))"""

PAGE_TRADES = f"""{PAGE_ELEMENTS},
usable AS (
    FROM elements WHERE trade_id IS NOT NULL AND price > 0 AND qty > 0
        AND is_buyer_maker IS NOT NULL AND {PLAUSIBLE_TIME}),
fetched AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY page_id, element_index) = 1),
waiting AS (
    SELECT fetched.*, row_number() OVER (PARTITION BY symbol ORDER BY trade_id) AS place
    FROM fetched JOIN ingest_cursors USING (symbol) WHERE trade_id > last_trade_id)"""

DECODED_MESSAGES = f"""decoded AS (
    SELECT log_partition, log_offset, msg_key, msg_value,
        make_timestamp(epoch_us(log_time))::DATE AS log_day,
        json_type(body) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        {json_field("body", "symbol", "VARCHAR")} AS symbol,
        {json_field("body", "trade_id", "BIGINT")} AS trade_id,
        {json_field("body", "price", "DOUBLE")} AS price,
        {json_field("body", "qty", "DOUBLE")} AS qty,
        {json_field("body", "quote_qty", "DOUBLE")} AS quote_qty,
        {json_field("body", "trade_time", "BIGINT")} AS trade_time
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM trade_messages))"""

VALID_MESSAGES = f"""{DECODED_MESSAGES}, valid AS (
    FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
        AND {all_positive_sql("price", "qty", "quote_qty")} AND {PLAUSIBLE_TIME})"""
