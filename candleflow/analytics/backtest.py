"""Backtesting of trading strategies against the candle history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candleflow.operators.series import Series
from candleflow.schemas import CANDLE_KEY
from candleflow.workspace import materialize

LOOKBACKS = (12, 60, 180)
_BACKTEST_KEYS = ("symbol", "lookback")


def backtest_breakouts(
    candles: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Backtest a breakout strategy against buy-and-hold for each symbol and lookback.

    The strategy buys when a close is above all of the previous ``lookback`` closes and sells when
    it is below all of them. Orders fill at the next open. Any open position exits at the last close.

    The position depends only on the latest signal, so the backtest needs no sequential loop and
    the days of a long history are processed in parallel.
    """
    orders = materialize(_generate_signals(candles, lookbacks), "breakout-orders")
    signal = F.struct("window_start", "buys")
    with_previous = Series.by_time(orders, _BACKTEST_KEYS).max_before(
        signal, "previous"
    )
    fills = with_previous.filter("buys != coalesce(previous.buys, false)").drop(
        "previous"
    )
    with_entry = Series.by_time(fills, _BACKTEST_KEYS).max_before(
        F.struct("window_start", "price"), "entry"
    )
    round_trips = with_entry.filter("NOT buys").groupBy(*_BACKTEST_KEYS)
    strategy_stats = round_trips.agg(
        F.count("*").alias("round_trips"),
        F.count_if(F.col("price") > F.col("entry.price")).alias("winners"),
        F.exp(F.sum(F.ln("price") - F.ln("entry.price"))).alias("growth"),
    )
    hold_growth = F.max_by("last_price", "window_start") / F.min_by(
        "first_price", "window_start"
    )
    return (
        candles.groupBy("symbol")
        .agg(hold_growth.alias("hold_growth"))
        .withColumn("lookback", F.explode(F.lit(sorted(set(lookbacks)))))
        .join(strategy_stats, list(_BACKTEST_KEYS), "left")
        .fillna({"round_trips": 0, "winners": 0, "growth": 1.0})
        .select(*_BACKTEST_KEYS, "round_trips", "winners", "growth", "hold_growth")
    )


def _generate_signals(candles: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Return signals with a fill ``price`` and ``buys`` flag. A symbol's last candle is a sell."""
    close = F.col("last_price")

    def breakout_signal(window: WindowSpec, lookback: int) -> Column:
        lookback_window = window.rowsBetween(-lookback, -1)
        is_buy = (
            F.when(F.lead(close).over(window).isNull(), False)
            .when(F.lag(close, lookback).over(window).isNull(), None)
            .when(close > F.max(close).over(lookback_window), True)
            .when(close < F.min(close).over(lookback_window), False)
        )
        return F.struct(F.lit(lookback).alias("lookback"), is_buy.alias("buys"))

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "price": F.coalesce(F.lead("first_price").over(window), close),
            "signals": F.array(
                *(
                    breakout_signal(window, lookback)
                    for lookback in sorted(set(lookbacks))
                )
            ),
        }

    series = Series.by_time(candles.select(*CANDLE_KEY, "first_price", close))
    with_signals = series.with_neighbours(
        build_signal_columns, before=max(lookbacks), after=1
    )
    return with_signals.select(*CANDLE_KEY, "price", F.inline("signals")).filter(
        "buys IS NOT NULL"
    )
