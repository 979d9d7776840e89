"""DuckDB SQL for the expected results of the trade analytics queries."""

from candleflow.plans.inputs_sql import CLEAN_TRADES, candles_sql, all_positive_sql

TAKER_FLOW_IMBALANCE = f"""
WITH {CLEAN_TRADES},
flows AS (
    SELECT symbol, epoch_ms(trade_time // 60000 * 60000) AS minute_start,
        coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
        coalesce(sum(qty) FILTER (is_buyer_maker), 0) AS sell_volume,
        coalesce(sum(qty) FILTER (is_buyer_maker IS NULL), 0) AS unknown_volume
    FROM clean GROUP BY 1, 2)
SELECT *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
    sum(buy_volume) OVER so_far / nullif(sum(buy_volume + sell_volume) OVER so_far, 0)
        AS day_buy_share
FROM flows WINDOW so_far AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start)
"""

VOLUME_PROFILE = f"""
WITH {CLEAN_TRADES},
ticks AS (
    SELECT *, round(price / tick_size) AS tick FROM clean JOIN markets USING (symbol)
    WHERE {all_positive_sql("tick_size")}),
bands AS (
    SELECT symbol, trade_date, tick::BIGINT // 10 AS price_band, count(*) AS trade_count,
        sum(qty) AS volume
    FROM ticks WHERE tick <= 1e15 GROUP BY 1, 2, 3)
SELECT *, sum(volume) OVER (PARTITION BY symbol, trade_date ORDER BY price_band)
    / sum(volume) OVER (PARTITION BY symbol, trade_date) AS cumulative_share
FROM bands
"""

VOLUME_BARS = f"""
WITH {CLEAN_TRADES},
sized AS (SELECT *, (qty::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS units FROM clean),
placed AS (
    SELECT *,
        sum(units) OVER (PARTITION BY symbol, trade_date ORDER BY trade_id) - units AS earlier,
        sum(units) OVER (PARTITION BY symbol, trade_date) AS total
    FROM sized)
SELECT symbol, trade_date, if(total = 0, 0, least(50 * earlier // total, 49))::INT AS bar,
    count(*) AS trade_count, sum(qty) AS volume, sum(quote_qty) AS quote_volume,
    sum(quote_qty) / sum(qty) AS vwap, max(price) AS high, min(price) AS low,
    arg_min(price, trade_id) AS first_price, arg_max(price, trade_id) AS last_price
FROM placed GROUP BY 1, 2, 3
"""

TRADE_SLIPPAGE_TO_LAST_CANDLE = f"""
WITH {CLEAN_TRADES},
candles AS (SELECT *, epoch_ms(window_end) AS ended FROM ({candles_sql("clean")})),
compared AS (
    SELECT clean.*, window_start, vwap, trade_time - ended <= 60000 AS fresh
    FROM clean ASOF LEFT JOIN candles ON candles.symbol = clean.symbol AND trade_time >= ended)
SELECT symbol, trade_id, price, if(fresh, window_start, NULL) AS reference_start,
    if(fresh, vwap, NULL) AS reference_vwap, price / reference_vwap AS price_ratio
FROM compared
"""

TRADE_MARKOUTS = f"""
WITH {CLEAN_TRADES},
ticks AS (SELECT symbol, trade_time, arg_max(price, trade_id) AS mark FROM clean GROUP BY 1, 2),
probes AS (
    SELECT *, unnest([5, 30, 60]) AS horizon_seconds FROM clean WHERE is_buyer_maker IS NOT NULL)
SELECT probes.symbol, if(is_buyer_maker, 'sell', 'buy') AS taker_side, horizon_seconds,
    count(*) AS marked_trades, count(*) FILTER (mark > price) AS marked_higher,
    avg((mark / price - 1) * 10000) AS mean_move_bps
FROM probes ASOF JOIN ticks ON ticks.symbol = probes.symbol
    AND probes.trade_time + 1000 * horizon_seconds >= ticks.trade_time
WHERE ticks.trade_time > probes.trade_time GROUP BY 1, 2, 3
"""

LARGEST_ORDER_SWEEPS = f"""
WITH {CLEAN_TRADES},
fills AS (
    SELECT *, trade_id - row_number()
        OVER (PARTITION BY symbol, trade_time, is_buyer_maker ORDER BY trade_id) AS run
    FROM clean WHERE is_buyer_maker IS NOT NULL)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, min(trade_id)))::INT
        AS sweep_rank,
    min(trade_id) AS first_trade_id, trade_time, is_buyer_maker, count(*) AS fills,
    sum(qty) AS volume, max(price) AS high, min(price) AS low
FROM fills GROUP BY symbol, trade_time, is_buyer_maker, run HAVING count(*) >= 2
QUALIFY sweep_rank <= 10
"""
