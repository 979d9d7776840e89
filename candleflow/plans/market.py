"""Queries that analyse the candle history."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.analytics import (
    backtest,
    candle_series,
    correlation,
    cross_asset,
    indicators,
)
from candleflow.operators.candles import roll_up
from candleflow.plans.inputs import read_usable_candles
from candleflow.sources.tables import read_table


def roll_up_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up candles to one-minute, five-minute, hourly and daily resolutions."""
    return roll_up(read_usable_candles(spark, data_dir))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to five minutes in the candle history with the previous close."""
    return candle_series.fill_gaps(read_table(spark, data_dir, "candle_history"))


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume, VWAP, high and low since midnight for each candle."""
    return candle_series.intraday_running_stats(read_usable_candles(spark, data_dir))


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 24-hour stats at the end of every minute in which it traded."""
    return candle_series.rolling_ticker_stats(read_usable_candles(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-candle Bollinger Bands on the close, at two standard deviations."""
    return indicators.bollinger_bands(read_usable_candles(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs, the MACD and its signal line."""
    return indicators.macd(read_usable_candles(spark, data_dir))


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_and_atr(read_usable_candles(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volatility from close-to-close returns and from high-low ranges."""
    return candle_series.hourly_volatility(read_usable_candles(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers."""
    return candle_series.top_movers(read_usable_candles(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum drawdown and when it recovered."""
    return candle_series.max_drawdowns(read_usable_candles(spark, data_dir))


def backtest_breakout_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy with 12-, 60- and 180-candle lookbacks against buy-and-hold."""
    return backtest.backtest_breakouts(read_usable_candles(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of one-minute returns between symbols."""
    return correlation.minute_correlations(read_usable_candles(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.correlated_groups(read_usable_candles(spark, data_dir))


def turnover_in_home_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily turnover in the home asset, using as-of exchange rates."""
    markets = read_table(spark, data_dir, "markets")
    return cross_asset.daily_home_turnover(
        read_usable_candles(spark, data_dir), markets
    )


def triangular_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross pair's price with the price implied by its two legs, per hour."""
    markets = read_table(spark, data_dir, "markets")
    return cross_asset.triangle_ratios(read_usable_candles(spark, data_dir), markets)


def asset_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily value in the home asset via the shortest path of traded pairs."""
    markets = read_table(spark, data_dir, "markets")
    return cross_asset.conversion_routes(read_usable_candles(spark, data_dir), markets)
