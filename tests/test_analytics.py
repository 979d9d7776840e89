"""Test analytics that cannot be expressed in SQL against brute-force reference implementations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from candleflow.analytics import correlation, polling, sketches
from candleflow.plans import market, market_sql
from candleflow.plans.inputs import read_usable_candles
from candleflow.schemas import CANDLE, PAGE, TRADE
from candleflow.sources.tables import read_table
from tests.building import make_candle, make_dataframe, make_page
from tests.comparing import assert_same_rows, run_sql, values


def reference_range_bars(clean_trades_df) -> list[dict]:
    bars_by_symbol_date = defaultdict(list)
    columns = ("symbol", "trade_id", "event_time", "price", "qty")
    for symbol, trade_id, event_time, price, qty in values(clean_trades_df, *columns):
        bars = bars_by_symbol_date[symbol, event_time.date()]
        if not bars or bars[-1]["closed"]:
            bar_key = {
                "symbol": symbol,
                "trade_date": event_time.date(),
                "bar": len(bars) + 1,
            }
            initial_state = {
                "closed": False,
                "first_trade_id": trade_id,
                "last_trade_id": trade_id,
            }
            bars.append(
                {
                    **bar_key,
                    **initial_state,
                    "trade_count": 0,
                    "volume": 0,
                    "high": 0,
                    "low": price,
                }
            )
        bar = bars[-1]
        bar.update(
            last_trade_id=trade_id,
            high=max(bar["high"], price),
            low=min(bar["low"], price),
        )
        bar.update(trade_count=bar["trade_count"] + 1, volume=bar["volume"] + qty)
        bar["closed"] = bar["high"] >= bar["low"] * 1.002
    return [bar for bars in bars_by_symbol_date.values() for bar in bars]


def test_request_budget_reports_tight_before_exceeded(spark):
    pages = [make_page(second, "AAA", []) for second in (0, 60, 119, 120, 121, 122)]
    load_df = polling.request_load(
        make_dataframe(spark, PAGE, pages), request_weight=500
    )
    assert values(load_df, "requests", "budget") == [
        (1, "ok"),
        (2, "tight"),
        (3, "exceeded"),
    ]


def test_correlation_is_independent_of_tile_size(spark, data_dirs):
    candles_df = read_usable_candles(spark, str(data_dirs["awkward"]))
    result_df = correlation.minute_correlations(
        candles_df, tile_symbols=3, slab_seconds=240
    )
    assert_same_rows(
        result_df, run_sql(data_dirs["awkward"], market_sql.RETURN_CORRELATION)
    )


@pytest.mark.parametrize("slab_seconds", [120, 86_400])
def test_correlation_is_null_for_zero_variance_in_overlapping_minutes(
    spark, slab_seconds
):
    closes = {
        "DOUBLING": [1, 2, 4, 8, 16, 3, 2.5, 2, 1.2, 1, 0.3],
        "OTHER": [5, 6, 4, 9, 7],
    }
    rows = [
        make_candle(symbol, 60 * n, close)
        for symbol, prices in closes.items()
        for n, close in enumerate(prices)
    ]
    result_df = correlation.minute_correlations(
        make_dataframe(spark, CANDLE, rows), slab_seconds=slab_seconds
    )
    assert values(result_df, "common_minutes", "correlation") == [(4, None)]


def test_conversion_routes_match_breadth_first_search(spark, data_dir):
    markets_df = read_table(spark, str(data_dir), "markets")
    pairs = values(markets_df, "symbol", "base_asset", "quote_asset")
    closes_by_date = defaultdict(dict)
    candles_df = read_usable_candles(spark, str(data_dir))
    for start, symbol, close in values(
        candles_df, "window_start", "symbol", "last_price"
    ):
        closes_by_date[start.date()][symbol] = close

    expected = []
    for trade_date, close in closes_by_date.items():
        visited = {"ZUVK": (0, 1.0)}
        for hops, (symbol, base, quote) in product(range(1, len(close) + 1), pairs):
            for asset, parent_asset, exponent in ((base, quote, 1), (quote, base, -1)):
                parent_in_frontier = visited.get(parent_asset, [-1])[0] == hops - 1
                if symbol in close and asset not in visited and parent_in_frontier:
                    visited[asset] = (
                        hops,
                        visited[parent_asset][1] * close[symbol] ** exponent,
                    )
                    route = {
                        "hops": hops,
                        "via_symbol": symbol,
                        "home_value": visited[asset][1],
                    }
                    expected.append({"trade_date": trade_date, "asset": asset, **route})
    assert_same_rows(market.asset_conversion_routes(spark, str(data_dir)), expected)


def get_positive_values_by_symbol(trades_df, column: str) -> dict[str, list[float]]:
    values_by_symbol = defaultdict(list)
    for symbol, value in values(trades_df, "symbol", column):
        if value is not None and 0 < value < math.inf:
            values_by_symbol[symbol].append(value)
    return {
        symbol: sorted(symbol_values)
        for symbol, symbol_values in values_by_symbol.items()
    }


def assert_quantiles(estimates_df, trades_df):
    exact_values = get_positive_values_by_symbol(trades_df, "quote_qty")
    assert values(estimates_df, "symbol", "pct") == sorted(
        product(exact_values, (50, 90, 99))
    )
    for symbol, percentile, row_count, value in values(
        estimates_df, *estimates_df.columns
    ):
        min_rank = bisect_left(exact_values[symbol], value) + 1
        max_rank = bisect_right(exact_values[symbol], value)
        tolerance = 0.001 * row_count + 1
        assert row_count == len(exact_values[symbol])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile * row_count / 100
            <= max_rank + tolerance
        )


def assert_common_sizes(estimates_df, trades_df):
    unmatched_estimates = {
        row[:2]: row[2:] for row in values(estimates_df, *estimates_df.columns)
    }
    for symbol, quantities in get_positive_values_by_symbol(trades_df, "qty").items():
        row_count = len(quantities)
        for qty, count in Counter(quantities).items():
            if (symbol, qty) in unmatched_estimates:
                assert count >= 0.005 * row_count
                assert unmatched_estimates.pop((symbol, qty)) == (
                    row_count,
                    pytest.approx(count, abs=0.005 * row_count),
                )
            else:
                assert count <= 0.01 * row_count
    assert not unmatched_estimates


def test_size_estimates_stay_within_error_bounds_when_sketches_overflow_and_merge(
    spark,
):
    qty_expr = (
        "double(CASE WHEN id % 97 = 0 THEN 0.5 WHEN id % 211 = 0 THEN 0.25 ELSE id END)"
    )
    trades_df = spark.range(1, 150_000, numPartitions=6).selectExpr(
        "'AAA' AS symbol", f"{qty_expr} AS qty", f"{qty_expr} AS quote_qty"
    )
    assert_quantiles(sketches.value_quantiles(trades_df), trades_df)
    assert_common_sizes(sketches.frequent_trade_sizes(trades_df), trades_df)
