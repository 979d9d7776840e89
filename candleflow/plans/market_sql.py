"""DuckDB SQL equivalents of the candle analytics queries."""

from candleflow.plans.inputs_sql import HISTORY, USABLE_CANDLES, period_start_sql

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY window_start"

_NUMBERED = f"""{USABLE_CANDLES},
numbered AS (SELECT *, row_number() OVER ({_SYMBOL_WINDOW}) AS n FROM usable)"""

_PAIRS = f"""{USABLE_CANDLES},
closes AS (
    SELECT symbol, date_trunc('minute', window_start) AS minute_start,
        arg_max(last_price, window_start) AS price
    FROM usable GROUP BY 1, 2),
moves AS (
    SELECT later.symbol, later.minute_start, ln(later.price / earlier.price) AS move
    FROM closes AS later JOIN closes AS earlier ON earlier.symbol = later.symbol
        AND earlier.minute_start = later.minute_start - INTERVAL 1 MINUTE),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_minutes,
        CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
            THEN corr(a.move, b.move) END AS correlation
    FROM moves AS a JOIN moves AS b ON a.minute_start = b.minute_start AND a.symbol < b.symbol
    GROUP BY 1, 2)"""

ROLL_UP_CANDLES = f"""
WITH {USABLE_CANDLES},
spread AS (SELECT *, unnest([60, 300, 3600, 86400]) AS resolution_seconds FROM usable),
placed AS (
    SELECT *, {period_start_sql("epoch_us(window_start)", "resolution_seconds")} AS opening FROM spread)
SELECT resolution_seconds, symbol, opening AS window_start,
    opening + to_seconds(resolution_seconds) AS window_end,
    sum(trade_count)::BIGINT AS trade_count, sum(volume) AS volume,
    sum(quote_volume) AS quote_volume, sum(quote_volume) / sum(volume) AS vwap,
    max(high) AS high, min(low) AS low, arg_min(first_price, placed.window_start) AS first_price,
    arg_max(last_price, placed.window_start) AS last_price, count(*) AS candles
FROM placed GROUP BY 1, 2, 3, 4
"""

FILL_CANDLE_GAPS = f"""
WITH {HISTORY},
gaps AS (
    SELECT *, lead(window_start) OVER ({_SYMBOL_WINDOW}) AS next_start FROM history
    QUALIFY next_start <= window_start + INTERVAL 300 SECOND)
SELECT symbol, window_start, false AS filled, trade_count, volume,
    first_price, high, low, last_price
FROM history
UNION ALL
SELECT symbol, unnest(range(window_start + INTERVAL 5 SECOND, next_start, INTERVAL 5 SECOND)),
    true, 0, 0, last_price, last_price, last_price, last_price
FROM gaps
"""

RUNNING_DAILY_VWAP = f"""
WITH {USABLE_CANDLES}
SELECT symbol, window_start, sum(volume) OVER so_far AS day_volume,
    sum(quote_volume) OVER so_far / day_volume AS day_vwap, max(high) OVER so_far AS day_high,
    min(low) OVER so_far AS day_low, last_price / day_vwap AS close_to_vwap
FROM usable WINDOW so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
"""

ROLLING_24H_TICKER = f"""
WITH {USABLE_CANDLES},
moments AS (
    SELECT DISTINCT symbol, date_trunc('minute', window_start) + INTERVAL 1 MINUTE AS as_of
    FROM usable)
SELECT symbol, as_of, sum(trade_count)::BIGINT AS trade_count, sum(volume) AS volume,
    sum(quote_volume) / sum(volume) AS vwap, max(high) AS high, min(low) AS low,
    arg_min(first_price, window_start) AS first_price,
    arg_max(last_price, window_start) AS last_price
FROM moments JOIN usable USING (symbol)
WHERE window_start >= as_of - INTERVAL 24 HOUR AND window_start < as_of GROUP BY 1, 2
"""

MOVING_AVERAGE_BANDS = f"""
WITH {USABLE_CANDLES}
SELECT symbol, window_start, last_price, avg(last_price) OVER recent AS moving_average,
    moving_average + 2 * stddev_pop(last_price) OVER recent AS upper_band,
    moving_average - 2 * stddev_pop(last_price) OVER recent AS lower_band
FROM usable WINDOW recent AS ({_SYMBOL_WINDOW} ROWS 19 PRECEDING) QUALIFY count(*) OVER recent = 20
"""

EMA_MACD = f"""
WITH RECURSIVE {_NUMBERED},
smoothed(symbol, window_start, n, ema_12, ema_26, signal_line) AS (
    SELECT symbol, window_start, n, last_price, last_price, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT candle.symbol, candle.window_start, candle.n,
        ema_12 + (last_price - ema_12) * 2 / 13 AS fast,
        ema_26 + (last_price - ema_26) * 2 / 27 AS slow,
        signal_line + (fast - slow - signal_line) * 2 / 10
    FROM smoothed JOIN numbered AS candle
        ON candle.symbol = smoothed.symbol AND candle.n = smoothed.n + 1)
SELECT symbol, window_start, ema_12, ema_26, ema_12 - ema_26 AS macd, signal_line FROM smoothed
"""

SMOOTHED_RSI_ATR = f"""
WITH RECURSIVE {_NUMBERED},
moves AS (
    SELECT symbol, window_start, n, lag(last_price) OVER ({_SYMBOL_WINDOW}) AS earlier,
        greatest(last_price - earlier, 0) AS up, greatest(earlier - last_price, 0) AS down,
        greatest(high, earlier) - least(low, earlier) AS true_range
    FROM numbered),
smoothed(symbol, window_start, n, gain, loss, atr) AS (
    SELECT symbol, max(window_start), max(n), avg(up), avg(down), avg(true_range)
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.window_start, moves.n, (13 * gain + up) / 14,
        (13 * loss + down) / 14, (13 * atr + true_range) / 14
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol AND moves.n = smoothed.n + 1)
SELECT symbol, window_start, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi, atr
FROM smoothed
"""

REALIZED_VOLATILITY = f"""
WITH {USABLE_CANDLES}
SELECT own.symbol, date_trunc('hour', own.window_start) AS hour_start, count(*) AS candles,
    count(earlier.symbol) AS return_count,
    sqrt(sum(ln(own.last_price / earlier.last_price) ^ 2)) AS close_volatility,
    sqrt(sum(ln(own.high / own.low) ^ 2 / (4 * ln(2)))) AS range_volatility
FROM usable AS own LEFT JOIN usable AS earlier
    ON earlier.symbol = own.symbol AND earlier.window_start = own.window_start - INTERVAL 5 SECOND
GROUP BY 1, 2
"""

DAILY_TOP_MOVERS = f"""
WITH {USABLE_CANDLES},
sessions AS (
    SELECT window_start::DATE AS trade_date, symbol, arg_min(first_price, window_start) AS day_open,
        arg_max(last_price, window_start) AS day_close,
        (day_close - day_open) / day_open * 100 AS change_pct, sum(trade_count)::BIGINT AS trades
    FROM usable GROUP BY 1, 2)
SELECT trade_date, if(change_pct > 0, 'gainer', 'loser') AS direction,
    (row_number() OVER (PARTITION BY trade_date, direction
        ORDER BY abs(change_pct) DESC, symbol))::INT AS mover_rank,
    symbol, day_open, day_close, change_pct, trades
FROM sessions WHERE change_pct <> 0 QUALIFY mover_rank <= 5
"""

MAX_DRAWDOWN = f"""
WITH {USABLE_CANDLES},
falls AS (
    SELECT symbol, window_start AS trough_at, max(last_price) OVER ({_SYMBOL_WINDOW}) AS peak_price,
        1 - last_price / peak_price AS max_drawdown
    FROM usable),
deepest AS (
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, trough_at) = 1)
SELECT symbol, max_drawdown, peak_price,
    min(window_start) FILTER (last_price = peak_price) AS peak_at, trough_at,
    min(window_start) FILTER (window_start > trough_at AND last_price >= peak_price) AS recovered_at
FROM deepest JOIN usable USING (symbol) GROUP BY symbol, max_drawdown, peak_price, trough_at
"""

RETURN_CORRELATION = f"WITH {_PAIRS} FROM pairs WHERE common_minutes >= 3"

CORRELATED_SYMBOL_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
edges AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM pairs WHERE common_minutes >= 10 AND correlation >= 0.7),
reach(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM usable
    UNION
    SELECT symbol, far FROM reach JOIN edges ON near = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE near = symbol) AS links
FROM reach GROUP BY symbol
"""

TURNOVER_IN_HOME_ASSET = f"""
WITH {USABLE_CANDLES},
routed AS (
    SELECT usable.*, own.quote_asset, home.symbol AS rate_symbol
    FROM usable LEFT JOIN markets AS own USING (symbol)
    LEFT JOIN markets AS home ON home.base_asset = own.quote_asset AND home.quote_asset = 'ZUVK'),
rated AS (
    SELECT routed.*, CASE WHEN quote_asset = 'ZUVK' THEN 1
        WHEN leg.window_start >= routed.window_start - INTERVAL 60 SECOND THEN leg.last_price
        END AS rate
    FROM routed ASOF LEFT JOIN usable AS leg
        ON leg.symbol = rate_symbol AND routed.window_start >= leg.window_start)
SELECT symbol, window_start::DATE AS trade_date, count(rate) AS priced_candles,
    count(*) - count(rate) AS unpriced_candles, sum(quote_volume * rate) AS home_turnover
FROM rated GROUP BY 1, 2
"""

TRIANGULAR_SPREADS = f"""
WITH {USABLE_CANDLES},
quotes AS (FROM usable JOIN markets USING (symbol) WHERE base_asset <> quote_asset),
ratios AS (
    SELECT ab.symbol, ac.quote_asset AS via_asset, ab.window_start,
        ab.last_price * bc.last_price / ac.last_price AS ratio
    FROM quotes AS ab
    JOIN quotes AS ac ON ac.window_start = ab.window_start AND ac.base_asset = ab.base_asset
    JOIN quotes AS bc ON bc.window_start = ab.window_start AND bc.base_asset = ab.quote_asset
        AND bc.quote_asset = ac.quote_asset)
SELECT symbol, via_asset, date_trunc('hour', window_start) AS hour_start, count(*) AS windows,
    avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY 1, 2, 3
"""

_BREAKOUTS = " UNION ALL ".join(
    f"""SELECT symbol, {lookback} AS lookback, window_start, first_price, last_price,
        lead(first_price) OVER along AS next_open,
        CASE WHEN next_open IS NULL OR count(*) OVER before < {lookback} THEN NULL
            WHEN last_price > max(last_price) OVER before THEN true
            WHEN last_price < min(last_price) OVER before THEN false END AS buys
    FROM usable WINDOW along AS (PARTITION BY symbol ORDER BY window_start),
        before AS (along ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"""
    for lookback in (12, 60, 180)
)

BACKTEST_BREAKOUT_RULE = f"""
WITH {USABLE_CANDLES}, signals AS ({_BREAKOUTS}),
fills AS (
    FROM signals WHERE buys IS NOT NULL
    QUALIFY buys != lag(buys, 1, false) OVER (PARTITION BY symbol, lookback ORDER BY window_start)),
trips AS (
    SELECT symbol, lookback, next_open AS bought,
        lead(next_open) OVER (PARTITION BY symbol, lookback ORDER BY window_start) AS sold
    FROM fills QUALIFY buys),
ends AS (
    SELECT symbol, lookback, arg_min(first_price, window_start) AS opening,
        arg_max(last_price, window_start) AS closing
    FROM signals GROUP BY ALL)
SELECT symbol, lookback, count(bought) AS round_trips,
    count(*) FILTER (coalesce(sold, closing) > bought) AS winners,
    coalesce(product(coalesce(sold, closing) / bought), 1) AS growth,
    closing / opening AS hold_growth
FROM ends LEFT JOIN trips USING (symbol, lookback) GROUP BY symbol, lookback, hold_growth
"""
