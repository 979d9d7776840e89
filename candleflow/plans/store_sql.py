"""DuckDB SQL equivalents of the candle store queries."""

from candleflow.plans.inputs_sql import (
    BATCHES,
    CANDLE_COLUMNS,
    CLEAN_TRADES,
    HISTORY,
    PRICE_CHANGE,
    candles_sql,
)

CANDLES_FROM_TRADES = f"""
WITH {CLEAN_TRADES}
SELECT *, {PRICE_CHANGE} AS price_change_pct FROM ({candles_sql("clean")})
"""

BACKFILL_CANDLE_STORE = f"""
WITH {CLEAN_TRADES}, {HISTORY}, recomputed AS ({candles_sql("clean")})
FROM recomputed UNION ALL FROM history ANTI JOIN recomputed USING (symbol, window_start)
"""

REFRESH_CANDLES_AFTER_CURSOR = f"""
WITH {CLEAN_TRADES}, placed AS (FROM clean JOIN ingest_cursors USING (symbol))
FROM ({candles_sql("placed", extra=", count(*) FILTER (trade_id > last_trade_id) AS new_trades")})
WHERE new_trades > 0
"""

UPSERT_CANDLE_BATCHES = f"""
WITH {HISTORY}, {BATCHES}
SELECT {CANDLE_COLUMNS}, batch_id AS last_batch_id
FROM (FROM batches UNION ALL BY NAME FROM history)
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC NULLS LAST) = 1
"""

FAN_OUT_CANDLE_BATCHES = f"""
WITH {BATCHES},
deliveries AS (
    SELECT batch_id, window_start, count(*) AS copies,
        batch_id = min(batch_id) OVER (PARTITION BY symbol, window_start) AS is_new
    FROM batches GROUP BY batch_id, symbol, window_start)
SELECT batch_id, count(*) AS windows_written, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new) AS replaced, sum(copies - 1)::BIGINT AS replayed_rows,
    max(window_start) AS newest_window
FROM deliveries GROUP BY batch_id
"""

LIVE_TAIL_NEWEST = f"""
WITH {HISTORY}
SELECT * REPLACE (date_trunc('second', window_start) AS window_start,
    date_trunc('second', window_end) AS window_end)
FROM (FROM history ORDER BY window_start DESC, symbol LIMIT 10000)
"""
