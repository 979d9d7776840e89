"""Aggregate trades into OHLC candles and resample candles to coarser resolutions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.numbers import all_positive, percent_change
from candleflow.functions.times import DAY, HOUR, MINUTE, add_seconds, period_start
from candleflow.schemas import CANDLE, DOUBLE


def trade_total_aggregates() -> list[Column]:
    """Return the order-independent aggregate expressions for a group of trades."""
    return [
        F.count("*").alias("trade_count"),
        F.sum("qty").alias("volume"),
        F.sum("quote_qty").alias("quote_volume"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    ]


def candle_aggregates(tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Return the expressions that aggregate trades into a candle, excluding :func:`vwap`.

    Open and close are selected by trade id because timestamps can tie or be out of order. For
    duplicate ids, the row with the lowest values in the integer ``tie_breakers`` columns is used.
    """
    return [
        *trade_total_aggregates(),
        F.min_by("price", open_sort_key(tie_breakers)).alias("first_price"),
        F.max_by("price", close_sort_key(tie_breakers)).alias("last_price"),
    ]


def open_sort_key(tie_breakers: Sequence[str] = ()) -> Column:
    """Return a sort key whose minimum identifies a candle's opening trade."""
    return F.struct("trade_id", *tie_breakers) if tie_breakers else F.col("trade_id")


def close_sort_key(tie_breakers: Sequence[str] = ()) -> Column:
    """Return a sort key whose maximum identifies a candle's closing trade."""
    inverted_cols = [F.bitwise_not(name).alias(name) for name in tie_breakers]
    return F.struct("trade_id", *inverted_cols) if tie_breakers else F.col("trade_id")


def merged_total_aggregates() -> list[Column]:
    """Return the expressions that merge partial results of :func:`trade_total_aggregates`."""
    return [
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]


def merged_candle_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge consecutive candles into one."""
    return [
        *merged_total_aggregates(),
        F.min_by("first_price", "window_start").alias("first_price"),
        F.max_by("last_price", "window_start").alias("last_price"),
    ]


def vwap() -> Column:
    """Return the volume-weighted average price, or null if the volume is zero."""
    return F.try_divide("quote_volume", "volume").alias("vwap")


def flatten_window(aggregated: DataFrame) -> DataFrame:
    """Flatten Spark's ``window`` struct, add ``vwap`` and put the candle columns first."""
    flat = aggregated.withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "vwap": vwap(),
        }
    ).drop("window")
    return flat.select(
        *CANDLE.names, *[name for name in flat.columns if name not in CANDLE.names]
    )


def build_candles(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    tie_breakers: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate trades into one candle per symbol and non-empty tumbling ``event_time`` window.

    Windows are epoch-aligned and half-open. Every input row is counted, so deduplicate first if
    needed. ``extra`` specifies additional aggregate expressions.
    """
    window = F.window("event_time", f"{window_seconds} seconds")
    aggregated = trades.groupBy("symbol", window).agg(
        *candle_aggregates(tie_breakers), *extra
    )
    return flatten_window(aggregated)


def with_price_change(candles: DataFrame) -> DataFrame:
    """Add ``price_change_pct``, the open-to-close percentage change rounded to four decimals."""
    change = percent_change(F.col("first_price"), F.col("last_price"))
    return candles.withColumn("price_change_pct", F.round(change, 4))


def filter_usable_candles(candles: DataFrame) -> DataFrame:
    """Keep candles with non-null keys and finite, positive prices and volumes.

    These are safe to use in ratios and logarithms.
    """
    double_cols = [field.name for field in CANDLE if field.dataType == DOUBLE]
    has_key = "symbol IS NOT NULL AND window_start IS NOT NULL"
    return candles.filter(f"{has_key} AND {all_positive(*double_cols)}")


def resample(
    candles: DataFrame, seconds: int, extra: Sequence[Column] = ()
) -> DataFrame:
    """Resample each symbol's candles into periods of ``seconds``, based on their start time.

    In the output, ``window_start`` is the start of the period.
    """
    period = period_start("window_start", seconds).alias("period")
    merged = candles.groupBy("symbol", period).agg(
        *merged_candle_aggregates(), F.count("*").alias("candles"), *extra
    )
    return merged.withColumnRenamed("period", "window_start")


def roll_up(
    candles: DataFrame, resolutions: Sequence[int] = (MINUTE, 5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Roll up candles to the given ``resolutions`` in seconds, each a multiple of the finest.

    The source is scanned and resampled once; all resolutions are then built from the finest.
    """
    min_resolution = min(resolutions)
    if any(seconds % min_resolution for seconds in resolutions):
        raise ValueError(
            f"every resolution must be a multiple of {min_resolution} seconds"
        )
    resolution = F.col("resolution_seconds")
    merged = (
        resample(candles, min_resolution)
        .withColumn("resolution_seconds", F.explode(F.lit(sorted(set(resolutions)))))
        .groupBy(
            resolution,
            "symbol",
            period_start("window_start", resolution).alias("period"),
        )
        .agg(*merged_candle_aggregates(), F.sum("candles").alias("candles"))
    )
    bounds = {
        "window_start": F.col("period"),
        "window_end": add_seconds("period", resolution),
    }
    rolled_up = merged.withColumns({**bounds, "vwap": vwap()})
    return rolled_up.select(resolution, *CANDLE.names, "candles")
