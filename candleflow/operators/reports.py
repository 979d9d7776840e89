"""Standard reports for a candle table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.defaults import TAIL_CANDLES
from candleflow.functions.numbers import is_finite
from candleflow.operators.candles import with_price_change

CANDLE_VIEW = "trade_ohlc"


def register_view(candles: DataFrame, name: str = CANDLE_VIEW) -> DataFrame:
    """Register ``candles`` as the temporary view ``name`` and return the view."""
    candles.createOrReplaceTempView(name)
    return candles.sparkSession.table(name)


def summarize_symbols(candles: DataFrame) -> DataFrame:
    """Compute totals and price ranges per symbol. ``avg_vwap`` is an unweighted mean."""
    metrics = {
        "avg_vwap": F.avg("vwap"),
        "highest": F.max("high"),
        "lowest": F.min("low"),
        "quote_volume": F.sum("quote_volume"),
    }
    return candles.groupBy("symbol").agg(
        F.count("*").alias("windows"),
        F.sum("trade_count").alias("trades"),
        *[F.round(metric, 2).alias(name) for name, metric in metrics.items()],
    )


def rank_by_activity(summary: DataFrame) -> DataFrame:
    """Add ``activity_rank``, ordered by descending trade count.

    The unpartitioned window is safe because the summary has only one row per symbol.
    """
    rank_window = Window.orderBy(F.desc("trades"), "symbol")
    return summary.withColumn("activity_rank", F.row_number().over(rank_window))


def most_volatile(candles: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` candles across symbols by finite, absolute open-to-close change."""
    change = F.col("price_change_pct")
    sort_cols = [F.abs(change).desc(), F.col("symbol"), F.col("window_start")]
    top = (
        with_price_change(candles)
        .filter(is_finite(change))
        .orderBy(*sort_cols)
        .limit(count)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("volatility_rank"),
        "symbol",
        "window_start",
        "trade_count",
        "first_price",
        "last_price",
        change,
    )


def newest(candles: DataFrame, count: int = TAIL_CANDLES) -> DataFrame:
    """Return the latest ``count`` candles across symbols, breaking ties by ascending symbol."""
    return candles.orderBy(F.desc("window_start"), "symbol").limit(count)


def get_latest_history_candles(
    candles: DataFrame, count: int = TAIL_CANDLES
) -> DataFrame:
    """Return the latest ``count`` candles, like :func:`newest` but optimized for large tables.

    A plain top-k sends ``count`` candles from every input partition to one task. Counting by window
    first reads only one column and yields a cutoff timestamp, so the scan can skip older data.
    """
    window_counts = candles.groupBy("window_start").agg(F.count("*").alias("candles"))
    latest_windows = window_counts.orderBy(F.desc("window_start")).limit(count)
    newer_count = F.sum("candles").over(Window.orderBy(F.desc("window_start"))) - F.col(
        "candles"
    )
    required_windows = latest_windows.withColumn("newer", newer_count).filter(
        F.col("newer") < count
    )
    cutoff_micros = required_windows.agg(F.min(F.unix_micros("window_start"))).first()[
        0
    ]
    cutoff_time = F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
    return newest(candles.filter(F.col("window_start") >= cutoff_time), count)
