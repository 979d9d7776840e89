"""DuckDB reference SQL for the ingest queries."""

from candleflow.plans.inputs_sql import (
    DECODED_MESSAGES,
    LIST_ENTRIES,
    PAGE_ELEMENTS,
    PAGE_TRADES,
    PLAUSIBLE_TIME,
    TRADE_COLUMNS,
    all_positive_sql,
)

INGEST_PAGES_TO_LOG = f"""
WITH {PAGE_TRADES}, {LIST_ENTRIES}
SELECT {TRADE_COLUMNS} FROM waiting
WHERE symbol IN (SELECT symbol FROM entries WHERE list_name = 'main')
"""

INGEST_POLL_CYCLE = f"""
WITH {PAGE_TRADES},
seen AS (SELECT symbol, max(trade_id) AS highest FROM fetched GROUP BY symbol),
taken AS (
    SELECT symbol, count(*) AS taken, max(trade_id) AS last_taken
    FROM waiting WHERE place <= 5000 GROUP BY symbol)
SELECT symbol, last_trade_id AS old_cursor,
    coalesce(last_taken, last_trade_id, highest) AS new_cursor,
    last_trade_id IS NULL AS seeded, coalesce(taken, 0) AS sent, sent = 5000 AS behind,
    (sum(sent) OVER ())::BIGINT AS total_sent
FROM ingest_cursors FULL JOIN seen USING (symbol) LEFT JOIN taken USING (symbol)
"""

INGEST_CATCH_UP_WITH_RESTART = f"""
WITH {PAGE_TRADES}
SELECT symbol, ceil(place / 5000)::INT AS cycle, count(*) AS sent, min(trade_id) AS first_trade_id,
    max(trade_id) AS last_trade_id, sum(qty) AS volume
FROM waiting GROUP BY 1, 2
"""

NORMALIZE_TRADE_PAGES = f"""
WITH {PAGE_ELEMENTS}
SELECT page_id, element_index, {TRADE_COLUMNS} FROM elements
QUALIFY bool_and(is_object) OVER (PARTITION BY page_id)
"""

AUDIT_TRADE_PAGES = f"""
WITH {PAGE_ELEMENTS}
SELECT symbol,
    CASE WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status IN (429, 418) THEN 'rate_limited'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN items IS NULL THEN 'malformed'
        WHEN len(items) = 0 THEN 'empty'
        WHEN len(items) >= 1000 THEN 'full' ELSE 'short' END AS outcome,
    count(*) AS pages, coalesce(sum(len(items)), 0)::BIGINT AS elements,
    min(ingest_time) AS first_ingest_time, max(ingest_time) AS last_ingest_time
FROM parsed_pages GROUP BY 1, 2
"""

SELECT_WATCHLIST_TRADES = f"""
WITH {LIST_ENTRIES}
SELECT list_name, symbol, count(trade_id) AS trade_rows, min(trade_id) AS first_trade_id,
    max(trade_id) AS last_trade_id
FROM entries LEFT JOIN trades USING (symbol) GROUP BY 1, 2
"""

SEED_SYMBOL_CURSORS = """
FROM ingest_cursors UNION ALL
SELECT symbol, max(trade_id) FROM trades ANTI JOIN ingest_cursors USING (symbol) GROUP BY symbol
"""

LOAD_TRADES_AFTER_CURSOR = f"""
SELECT {TRADE_COLUMNS} FROM trades JOIN ingest_cursors USING (symbol) WHERE trade_id > last_trade_id
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingest_time) = 1
"""

DECODE_TRADE_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT log_partition, log_offset, symbol, trade_id, price, qty, quote_qty,
    epoch_ms(CASE WHEN {PLAUSIBLE_TIME} THEN trade_time END) AS trade_time
FROM decoded WHERE trade_id IS NOT NULL
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT log_partition, log_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT is_object THEN 'not_object'
        WHEN trade_id IS NULL THEN 'trade_id'
        WHEN symbol IS NULL THEN 'symbol'
        WHEN ({all_positive_sql("price")}) IS NOT TRUE THEN 'price'
        WHEN ({all_positive_sql("qty")}) IS NOT TRUE THEN 'qty'
        WHEN ({all_positive_sql("quote_qty")}) IS NOT TRUE THEN 'quote_qty'
        WHEN ({PLAUSIBLE_TIME}) IS NOT TRUE THEN 'trade_time' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM decoded WHERE reason IS NOT NULL
"""

DEDUP_TRADES = f"""
SELECT {TRADE_COLUMNS}, count(*) OVER trade AS copies,
    count(DISTINCT (price, qty, quote_qty, trade_time, is_buyer_maker)) OVER trade > 1
        AS conflicting
FROM trades WINDOW trade AS (PARTITION BY symbol, trade_id)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingest_time) = 1
"""
