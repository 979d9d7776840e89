"""DuckDB reference SQL for the feed audit queries."""

from candleflow.plans.inputs_sql import (
    CLEAN_TRADES,
    DECODED_MESSAGES,
    HISTORY,
    PAGE_ELEMENTS,
    candles_sql,
)

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

TRADE_ID_GAPS = """
WITH ids AS (SELECT symbol, trade_id, min(ingest_time) AS seen FROM trades GROUP BY 1, 2)
SELECT symbol, trade_id + 1 AS first_missing, lead(trade_id) OVER along - 1 AS last_missing,
    last_missing - trade_id AS missing, seen AS seen_before, lead(seen) OVER along AS seen_after
FROM ids WINDOW along AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing > 0
"""

TRADE_TIME_REVERSALS = f"""
WITH {CLEAN_TRADES},
timed AS (
    SELECT *, max(trade_time) OVER (PARTITION BY symbol ORDER BY trade_id {_PRECEDING_FRAME}) AS reached
    FROM clean)
SELECT symbol, trade_id, reached - trade_time AS behind_ms,
    reached // 5000 <> trade_time // 5000 AS crosses_window
FROM timed WHERE trade_time < reached
"""

INGEST_LATENCY_PERCENTILES = f"""
WITH {CLEAN_TRADES},
lists AS (
    SELECT symbol, trade_date, count(*) AS trades, list_sort(list(ingest_time - trade_time)) AS ms,
        count(*) FILTER (ingest_time - trade_time > 10000) AS over_delay
    FROM clean GROUP BY 1, 2)
SELECT symbol, trade_date, trades, ms[(50 * trades + 99) // 100] AS p50_ms,
    ms[(95 * trades + 99) // 100] AS p95_ms, ms[(99 * trades + 99) // 100] AS p99_ms,
    ms[trades] AS max_ms, over_delay
FROM lists
"""

WATERMARK_LOSS_BY_DELAY = f"""
WITH {CLEAN_TRADES},
delays AS (SELECT unnest([0, 2, 5, 10, 30, 60]) AS delay_seconds),
arrivals AS (
    SELECT symbol, trade_time // 5000 * 5000 + 5000 AS window_end,
        max(trade_time) OVER (ORDER BY floor(ingest_time / 5000)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM clean),
candles AS (
    SELECT delay_seconds, count(*) AS held,
        count(*) FILTER (window_end <= reached - 1000 * delay_seconds) AS lost
    FROM arrivals, delays GROUP BY delay_seconds, symbol, window_end)
SELECT delay_seconds, coalesce(sum(held), 0)::BIGINT AS trades,
    coalesce(sum(lost), 0)::BIGINT AS lost_trades,
    count(*) FILTER (lost > 0 AND lost < held) AS damaged_candles,
    count(*) FILTER (lost = held) AS vanished_candles
FROM delays LEFT JOIN candles USING (delay_seconds) GROUP BY 1
"""

LOG_ORDER_AUDIT = f"""
WITH {DECODED_MESSAGES},
marked AS (
    SELECT log_partition, symbol, msg_key IS DISTINCT FROM encode(symbol) AS wrong_key,
        row_number() OVER (PARTITION BY log_partition, symbol, trade_id ORDER BY log_offset) > 1
            AS repeated,
        trade_id < max(trade_id)
            OVER (PARTITION BY log_partition, symbol ORDER BY log_offset {_PRECEDING_FRAME}) AS overtaken
    FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL)
SELECT log_partition, symbol, count(*) AS messages, count(*) FILTER (wrong_key) AS wrong_keys,
    count(*) FILTER (repeated) AS repeats,
    count(*) FILTER (overtaken AND NOT repeated) AS out_of_order,
    (count(*) OVER (PARTITION BY symbol))::INT AS symbol_partitions
FROM marked GROUP BY 1, 2
"""

RECONCILE_STORE_WITH_TRADES = f"""
WITH {CLEAN_TRADES}, {HISTORY}, archive AS ({candles_sql("clean")})
SELECT symbol, window_start,
    CASE WHEN history.trade_count IS NULL THEN 'missing'
        WHEN archive.trade_count IS NULL THEN 'orphan'
        WHEN history.trade_count < archive.trade_count THEN 'short'
        WHEN history.trade_count > archive.trade_count THEN 'excess'
        WHEN isnan(history.volume) OR abs(history.volume - archive.volume) > 1e-9 * archive.volume
            THEN 'volume_differs' END AS status,
    history.trade_count AS stored_count, archive.trade_count AS archive_count,
    history.volume AS stored_volume, archive.volume AS archive_volume
FROM history FULL JOIN archive USING (symbol, window_start)
WHERE status IS NOT NULL AND window_start::DATE IN (
    SELECT window_start::DATE FROM history INTERSECT SELECT window_start::DATE FROM archive)
"""

FEED_SILENCES = f"""
WITH {HISTORY},
timeline AS (SELECT DISTINCT window_start FROM history),
pauses AS (
    SELECT symbol, window_start AS last_seen,
        lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_seen
    FROM history QUALIFY next_seen > last_seen + INTERVAL 60 SECOND)
SELECT symbol, last_seen, next_seen, count(window_start) AS live_windows,
    count(window_start) = 0 AS feed_down
FROM pauses LEFT JOIN timeline ON window_start > last_seen AND window_start < next_seen
GROUP BY 1, 2, 3
"""

PRICE_SPIKES = f"""
WITH {CLEAN_TRADES},
near AS (
    SELECT symbol, trade_id, price, list_sort(list(price) OVER (PARTITION BY symbol
        ORDER BY trade_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS prices
    FROM clean)
SELECT symbol, trade_id, price, prices[6] AS median_price, price / prices[6] AS price_ratio
FROM near WHERE len(prices) = 11 AND (price_ratio > 1.01 OR price_ratio < 0.99)
"""

POLL_REQUEST_LOAD = """
SELECT epoch_ms(ingest_time // 60000 * 60000) AS minute_start, count(*) AS requests,
    count(*) FILTER (http_status = 200) AS answered,
    count(*) FILTER (http_status IN (429, 418)) AS rate_limited,
    CASE WHEN requests > 1200 THEN 'exceeded' WHEN rate_limited > 0 THEN 'throttled'
        WHEN requests >= 1000 THEN 'tight' ELSE 'ok' END AS budget
FROM trade_pages GROUP BY 1
"""

POLL_STALLS = f"""
WITH {PAGE_ELEMENTS},
polls AS (
    SELECT symbol, page_id, ingest_time, items IS NOT NULL AS answered FROM parsed_pages
    UNION ALL
    SELECT DISTINCT symbol, NULL, max(ingest_time) OVER (), true FROM trade_pages)
SELECT symbol, page_id,
    coalesce(max(ingest_time) FILTER (answered) OVER before, min(ingest_time) OVER before) AS since,
    ingest_time AS until, until - since AS stall_ms
FROM polls WINDOW before AS (PARTITION BY symbol ORDER BY page_id NULLS LAST {_PRECEDING_FRAME})
QUALIFY answered AND stall_ms > 10000
"""

LOG_READER_LAG = """
WITH placed AS (
    SELECT *, epoch_us(log_time) // 1000 AS published,
        coalesce(log_offset >= next_offset, log_offset IS NOT NULL) AS waits
    FROM trade_messages FULL JOIN saved_offsets USING (log_partition))
SELECT log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (waits) AS unread,
    coalesce(max(published) - min(published) FILTER (waits), 0) AS lag_ms
FROM placed GROUP BY 1, 2
"""
