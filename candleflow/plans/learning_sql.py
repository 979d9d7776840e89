"""DuckDB SQL equivalent of the price impact regression, the only model that SQL can fit."""

from candleflow.plans.inputs_sql import CLEAN_TRADES

FIT_PRICE_IMPACT = f"""
WITH {CLEAN_TRADES},
slots AS (
    SELECT symbol, trade_time // 5000 AS slot, arg_max(price, trade_id) AS price,
        sum(CASE is_buyer_maker WHEN false THEN qty WHEN true THEN -qty ELSE 0 END) / sum(qty) AS x
    FROM clean GROUP BY 1, 2),
points AS (
    SELECT own.symbol, own.x, 10000 * ln(own.price / earlier.price) AS y
    FROM slots AS own JOIN slots AS earlier
        ON earlier.symbol = own.symbol AND earlier.slot = own.slot - 1)
SELECT symbol, count(*) AS examples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM points GROUP BY symbol HAVING count(*) >= 3 AND var_pop(x) > 1e-12
"""
