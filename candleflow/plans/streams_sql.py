"""DuckDB SQL for the expected results of the streaming queries."""

from candleflow.plans.inputs_sql import (
    BATCHES,
    DECODED_MESSAGES,
    PAGE_TRADES,
    PLAUSIBLE_TIME,
    RULES,
    TRADE_COLUMNS,
    VALID_MESSAGES,
    VALID_TRADES,
    candles_sql,
)

_LOG_ORDER = "log_partition, log_offset"
_WINDOW_CLOSED = "epoch_ms(window_end) <= (SELECT max(trade_time) - 10000 FROM valid)"

_LENIENT_MESSAGES = f"""{DECODED_MESSAGES},
valid AS (FROM decoded WHERE trade_id IS NOT NULL AND {PLAUSIBLE_TIME})"""


def _watermarks_cte(relation: str, batch_col: str) -> str:
    """Build a CTE with the watermark at the start of each micro-batch, keyed by ``batch_col``."""
    return f"""marks AS (
    SELECT {batch_col}, coalesce(max(max(trade_time)) OVER (ORDER BY {batch_col}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 10000 AS mark
    FROM {relation} GROUP BY {batch_col})"""


_IS_LATE = "trade_time // 5000 * 5000 + 5000 <= mark"

STREAM_CANDLES_TO_STORE = f"""
WITH {_LENIENT_MESSAGES}
FROM ({candles_sql("valid", _LOG_ORDER)}) WHERE {_WINDOW_CLOSED}
"""

STREAM_PROVISIONAL_CANDLES = f"""
WITH {_LENIENT_MESSAGES},
parts AS (SELECT log_day, -ntile(3) OVER (ORDER BY log_day DESC) AS part FROM decoded GROUP BY 1),
parted AS (FROM valid JOIN parts USING (log_day)),
{_watermarks_cte("parted", "part")},
timely AS (FROM parted JOIN marks USING (part) WHERE NOT {_IS_LATE})
FROM ({candles_sql("timely", _LOG_ORDER)})
"""

FINAL_CANDLES_OF_INSTALMENTS = f"{STREAM_PROVISIONAL_CANDLES} WHERE {_WINDOW_CLOSED}"

REPAIR_LATE_CANDLES = f"""
WITH {VALID_MESSAGES}, {_watermarks_cte("valid", "log_day")},
marked AS (FROM valid JOIN marks USING (log_day))
FROM ({candles_sql("marked", _LOG_ORDER, 5, f", count(*) FILTER ({_IS_LATE}) AS late_trades")})
WHERE {_WINDOW_CLOSED}
"""

STREAM_CANDLES_RESTART = f"""
WITH {VALID_MESSAGES},
runs AS (SELECT *, log_day = (SELECT min(log_day) FROM decoded) AS is_first FROM valid),
counted AS (
    FROM runs WHERE is_first OR trade_time // 5000 * 5000 + 5000
        > (SELECT coalesce(max(trade_time), 0) - 10000 FROM runs WHERE is_first))
FROM ({candles_sql("counted", _LOG_ORDER)}) WHERE {_WINDOW_CLOSED}
"""

STREAM_DEDUP_CANDLES = f"""
WITH {VALID_MESSAGES},
once AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY {_LOG_ORDER}) = 1)
FROM ({candles_sql("once")}) WHERE {_WINDOW_CLOSED}
"""

STREAM_RESUME_AFTER_LOG_LOSS = """
WITH reading AS (
    SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset,
        max(log_offset) AS last_offset
    FROM trade_messages LEFT JOIN saved_offsets USING (log_partition)
    WHERE next_offset IS NULL OR log_offset >= next_offset GROUP BY 1)
SELECT log_partition, coalesce(messages, 0) AS consumed, first_offset,
    coalesce(last_offset + 1, saved.next_offset) AS next_offset,
    coalesce(last_offset + 1 - coalesce(saved.next_offset, first_offset) - messages, 0)
        AS lost_offsets
FROM reading FULL JOIN saved_offsets AS saved USING (log_partition)
"""

STREAM_ARCHIVE_TRADES = f"""
WITH {VALID_MESSAGES}
SELECT epoch_ms(trade_time)::DATE AS trade_date, symbol, count(*) AS messages,
    count(DISTINCT trade_id) AS distinct_trades, sum(qty) AS volume,
    min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id
FROM valid GROUP BY 1, 2
"""

STREAM_LATE_TRADES = f"""
WITH {VALID_MESSAGES}, {_watermarks_cte("valid", "log_day")}
SELECT log_partition, log_offset, symbol, trade_id,
    epoch_ms(trade_time // 5000 * 5000) AS window_start, epoch_ms(mark) AS watermark
FROM valid JOIN marks USING (log_day) WHERE {_IS_LATE}
"""

STREAM_PAGE_INGEST = f"""
WITH {PAGE_TRADES},
fresh AS (
    FROM usable QUALIFY trade_id > max(trade_id) OVER (PARTITION BY symbol ORDER BY page_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {TRADE_COLUMNS}, page_id FROM fresh
QUALIFY row_number() OVER (PARTITION BY page_id, trade_id ORDER BY element_index) = 1
"""

STREAM_PAGES_TO_LIVE_TAIL = f"""
WITH valid AS ({STREAM_PAGE_INGEST})
SELECT *, row_number() OVER (ORDER BY window_start DESC, symbol) <= 10000 AS in_tail
FROM ({candles_sql("valid")}) WHERE {_WINDOW_CLOSED}
"""

_SHORT_CANDLES = (
    ", count(DISTINCT trade_time // 5000) AS candles, max(burst) AS peak_trade_count"
)

STREAM_MINUTE_ROLLUP = f"""
WITH {VALID_TRADES},
sized AS (SELECT *, count(*) OVER (PARTITION BY symbol, trade_time // 5000) AS burst FROM valid)
FROM ({candles_sql("sized", "ingest_time", 60, _SHORT_CANDLES)}) WHERE {_WINDOW_CLOSED}
"""

STREAM_SLIDING_VWAP = f"""
WITH {VALID_TRADES},
spread AS (SELECT *, (trade_time // 5000 - unnest(range(12))) * 5000 AS opening FROM valid)
SELECT symbol, epoch_ms(opening) AS window_start, epoch_ms(opening + 60000) AS window_end,
    count(*) AS trade_count, sum(qty) AS volume, sum(quote_qty) / sum(qty) AS vwap,
    max(price) AS high, min(price) AS low
FROM spread WHERE {_WINDOW_CLOSED} GROUP BY 1, 2, 3
"""

STREAM_TRADING_BURSTS = f"""
WITH {VALID_TRADES},
pauses AS (
    SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
    FROM valid),
bursts AS (
    SELECT *, count(*) FILTER (pause > 2000) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst
    FROM pauses)
SELECT symbol, epoch_ms(min(trade_time)) AS burst_start, epoch_ms(max(trade_time)) AS burst_end,
    count(*) AS trade_count, sum(qty) AS volume, max(price) AS high, min(price) AS low
FROM bursts GROUP BY symbol, burst
HAVING count(*) >= 5 AND max(trade_time) <= (SELECT max(trade_time) - 12000 FROM valid)
"""

STREAM_CROSS_RATES = f"""
WITH {VALID_TRADES}, closed AS (FROM ({candles_sql("valid")}) WHERE {_WINDOW_CLOSED})
SELECT own.symbol, own.window_start, home.symbol AS rate_symbol, own.vwap, leg.vwap AS rate,
    own.vwap * leg.vwap AS home_price
FROM closed AS own
JOIN markets AS pair ON pair.symbol = own.symbol AND pair.quote_asset <> 'ZUVK'
JOIN markets AS home ON home.base_asset = pair.quote_asset AND home.quote_asset = 'ZUVK'
JOIN closed AS leg ON leg.symbol = home.symbol AND leg.window_start = own.window_start
"""

STREAM_LATEST_TICKER = f"""
WITH {VALID_MESSAGES}
SELECT symbol, max(trade_id) AS last_trade_id,
    first(price ORDER BY trade_id DESC, {_LOG_ORDER}) AS last_price,
    epoch_ms(first(trade_time ORDER BY trade_id DESC, {_LOG_ORDER})) AS last_trade_time,
    count(*) AS trade_count, sum(qty) AS volume, max(price) AS high, min(price) AS low
FROM valid GROUP BY symbol
"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH {VALID_MESSAGES},
accepted AS (
    FROM valid QUALIFY coalesce(trade_id > max(trade_id) OVER (PARTITION BY log_partition, symbol
        ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT log_partition, log_offset, symbol, trade_id, price,
    lag(trade_id) OVER lane AS previous_trade_id, lag(price) OVER lane AS previous_price,
    price / previous_price AS price_ratio
FROM accepted WINDOW lane AS (PARTITION BY log_partition, symbol ORDER BY log_offset)
QUALIFY price_ratio > 1.01 OR price_ratio < 0.99
"""

STREAM_QUALITY_MONITOR = f"WITH {BATCHES} " + " UNION ALL ".join(
    f"""SELECT date_trunc('hour', window_start) AS hour_start, '{name}' AS rule,
        count(*) AS checked, count(*) FILTER (({rule}) IS FALSE) AS violations,
        count(*) FILTER (({rule}) IS NULL) AS undecided
    FROM (SELECT DISTINCT * FROM batches) GROUP BY 1""" for name, rule in RULES.items()
)
