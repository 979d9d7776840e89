"""Per-symbol candle time series: gap filling, cumulative and rolling statistics, and risk metrics.

Except for :func:`fill_gaps`, these functions take the output of ``filter_usable_candles``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.numbers import percent_change
from candleflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    period_start,
    utc_date,
)
from candleflow.operators.candles import resample, vwap
from candleflow.operators.joins import join_lookup
from candleflow.operators.series import (
    PRECEDING_FRAME,
    RUNNING_FRAME,
    Series,
    lag_by_time,
    with_bounded_window_columns,
)
from candleflow.schemas import CANDLE_KEY
from candleflow.workspace import materialize


def with_log_returns(
    candles: DataFrame, step_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``log_return`` against the close exactly ``step_seconds`` earlier, or null if missing."""
    closes = with_bounded_window_columns(
        candles,
        lambda window: {"_previous": lag_by_time("last_price", window, step_seconds)},
        step_seconds,
    )
    return closes.withColumn("log_return", F.expr("ln(last_price / _previous)")).drop(
        "_previous"
    )


def fill_gaps(
    candles: DataFrame,
    max_gap_seconds: int = 5 * MINUTE,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Forward-fill the close over gaps of up to ``max_gap_seconds`` as flat ``filled`` candles."""
    with_previous = with_bounded_window_columns(
        candles,
        lambda window: {
            "earlier_start": F.lag(F.unix_micros("window_start")).over(window),
            "earlier_close": F.lag("last_price").over(window),
        },
        max_gap_seconds,
    )
    step = window_seconds * MICROS_PER_SECOND
    gap = F.unix_micros("window_start") - F.col("earlier_start")
    fill_count = F.when(
        gap <= max_gap_seconds * MICROS_PER_SECOND, F.ceil(gap / step) - 1
    ).otherwise(0)
    slot = F.col("slot")

    def fill_column(name: str, fill_value: Column) -> Column:
        return F.when(slot > 0, fill_value).otherwise(F.col(name)).alias(name)

    return with_previous.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), fill_count))
    ).select(
        "symbol",
        fill_column(
            "window_start", F.timestamp_micros(F.col("earlier_start") + slot * step)
        ),
        (slot > 0).alias("filled"),
        *[fill_column(name, F.lit(0)) for name in ("trade_count", "volume")],
        *[
            fill_column(name, F.col("earlier_close"))
            for name in ("first_price", "high", "low", "last_price")
        ],
    )


def intraday_running_stats(candles: DataFrame) -> DataFrame:
    """Compute the running volume, VWAP, high and low since UTC midnight for each candle.

    A symbol has at most 17,280 five-second candles per day, which fit safely in one window partition.
    """
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    running_window = day_window.rowsBetween(*RUNNING_FRAME)
    day_vwap = F.sum("quote_volume").over(running_window) / F.sum("volume").over(
        running_window
    )
    return candles.select(
        *CANDLE_KEY,
        F.sum("volume").over(running_window).alias("day_volume"),
        day_vwap.alias("day_vwap"),
        F.max("high").over(running_window).alias("day_high"),
        F.min("low").over(running_window).alias("day_low"),
        (F.col("last_price") / day_vwap).alias("close_to_vwap"),
    )


def rolling_ticker_stats(
    candles: DataFrame, span_seconds: int = DAY, step_seconds: int = MINUTE
) -> DataFrame:
    """Compute per-symbol stats over the last ``span_seconds`` at the end of each step with trades.

    Time is bucketed into periods of ``span_seconds``. Each rolling window is then a prefix of the
    current period plus a suffix of the previous one, and both are running aggregates. This costs
    O(1) per row, whereas a sliding frame would aggregate up to 1,440 minutes per row.
    """
    if span_seconds % step_seconds:
        raise ValueError(
            f"{span_seconds} seconds is not a multiple of {step_seconds} seconds"
        )
    is_current = F.col("current")
    # Duplicate each step one span later. On a timestamp tie, the copy has just left the window.
    shifted_start = add_seconds(
        "window_start", F.when(is_current, 0).otherwise(span_seconds)
    )
    steps = (
        resample(candles, step_seconds)
        .withColumn("current", F.explode(F.lit([True, False])))
        .withColumn("place", shifted_start)
        .withColumn("period", period_start("place", span_seconds))
    )
    period_window = Window.partitionBy("symbol", "period")
    prefix_window = period_window.orderBy("place", is_current).rowsBetween(
        *RUNNING_FRAME
    )
    suffix_window = period_window.orderBy(
        F.desc("place"), is_current.desc()
    ).rowsBetween(*PRECEDING_FRAME)

    def partial_aggregates(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        previous_period = agg_func(F.when(~is_current, F.col(name))).over(suffix_window)
        current_period = agg_func(F.when(is_current, F.col(name))).over(prefix_window)
        return previous_period, current_period

    def rolling_sum(name: str) -> Column:
        previous_sum, current_sum = partial_aggregates(F.sum, name)
        return F.coalesce(previous_sum, F.lit(0)) + current_sum

    rolling_stats = steps.withColumn(
        "opening", F.struct("window_start", "first_price")
    ).withColumns(
        {
            **{
                name: rolling_sum(name)
                for name in ("trade_count", "volume", "quote_volume")
            },
            "high": F.greatest(*partial_aggregates(F.max, "high")),
            "low": F.least(*partial_aggregates(F.min, "low")),
            "first_price": F.least(*partial_aggregates(F.min, "opening"))[
                "first_price"
            ],
        }
    )
    as_of = add_seconds("window_start", step_seconds).alias("as_of")
    return rolling_stats.filter(is_current).select(
        "symbol",
        as_of,
        "trade_count",
        "volume",
        vwap(),
        "high",
        "low",
        "first_price",
        "last_price",
    )


def hourly_volatility(
    candles: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute close-to-close and Parkinson high-low volatility per symbol and hour."""
    log_range = F.ln(F.col("high") / F.col("low"))
    return (
        with_log_returns(candles, window_seconds)
        .groupBy("symbol", period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("candles"),
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("close_volatility"),
            F.sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_volatility"),
        )
    )


def top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers by open-to-close percent change."""
    change_pct = F.col("change_pct")
    daily_changes = resample(candles, DAY).select(
        utc_date("window_start").alias("trade_date"),
        "symbol",
        F.col("first_price").alias("day_open"),
        F.col("last_price").alias("day_close"),
        percent_change(F.col("first_price"), F.col("last_price")).alias("change_pct"),
        F.col("trade_count").alias("trades"),
    )
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs(change_pct).desc(), "symbol"
    )
    return (
        daily_changes.filter(change_pct != 0)
        .withColumn("direction", F.when(change_pct > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select("trade_date", "direction", "mover_rank", *daily_changes.columns[1:])
    )


def max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown of the close, with peak, trough and recovery times."""
    closes = candles.select(*CANDLE_KEY, "last_price")
    peak_expr = "greatest(earlier_peak, last_price)"
    max_drawdown_expr = f"""max(struct(
        1 - last_price / {peak_expr} AS max_drawdown,
        -unix_micros(window_start) AS earliness,
        {peak_expr} AS peak_price,
        window_start AS trough_at)) AS fall"""
    with_peak = Series.by_time(closes).max_before(F.col("last_price"), "earlier_peak")
    troughs = (
        with_peak.groupBy("symbol")
        .agg(F.expr(max_drawdown_expr))
        .select("symbol", "fall.*")
    )

    def earliest_time_where(condition: str) -> Column:
        return F.expr(f"min(window_start) FILTER (WHERE {condition})")

    return (
        join_lookup(closes, materialize(troughs, "troughs"), "symbol")
        .filter("last_price >= peak_price")
        .groupBy("symbol", "max_drawdown", "peak_price", "trough_at")
        .agg(
            earliest_time_where("last_price = peak_price").alias("peak_at"),
            earliest_time_where("window_start > trough_at").alias("recovered_at"),
        )
        .select(
            "symbol",
            "max_drawdown",
            "peak_price",
            "peak_at",
            "trough_at",
            "recovered_at",
        )
    )
