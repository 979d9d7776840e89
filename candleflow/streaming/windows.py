"""Windowed aggregations over a stream of valid trades. Each row is emitted once, when finalized."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.analytics.cross_asset import resolve_rate_symbols
from candleflow.defaults import DELAY_SECONDS, HOME_ASSET, WINDOW_SECONDS
from candleflow.functions.times import MILLIS_PER_SECOND, MINUTE
from candleflow.operators.candles import (
    build_candles,
    merged_total_aggregates,
    trade_total_aggregates,
    vwap,
)
from candleflow.operators.joins import join_lookup
from candleflow.schemas import CANDLE, DOUBLE, STRING, TIMESTAMP, record
from candleflow.sinks.segments import SegmentedTable
from candleflow.streaming.runner import Append, Run
from candleflow.workspace import materialize

CROSS_RATE = record(
    symbol=STRING,
    window_start=TIMESTAMP,
    rate_symbol=STRING,
    vwap=DOUBLE,
    rate=DOUBLE,
    home_price=DOUBLE,
)


def longer_candles(
    trades: DataFrame,
    seconds: int = MINUTE,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Build candles spanning ``seconds``, with statistics on the base candles they contain.

    ``candles`` is the number of base candles and ``peak_trade_count`` is their highest trade count.
    Each base window is a counter in the longer window's state, avoiding a second stateful operator.
    """
    _require_multiple(seconds, window_seconds)
    slot_expr = f"pmod(trade_time, {seconds * MILLIS_PER_SECOND:d}) div {window_seconds * MILLIS_PER_SECOND:d}"
    count_exprs = [
        f"count_if({slot_expr} = {index})" for index in range(seconds // window_seconds)
    ]
    counts_by_slot = F.expr(f"array({', '.join(count_exprs)}) AS by_slot")
    watermarked = _with_watermark(trades, delay_seconds)
    return build_candles(
        watermarked, seconds, ["ingest_time"], [counts_by_slot]
    ).select(
        *CANDLE.names,
        F.size(F.array_remove("by_slot", 0)).cast("long").alias("candles"),
        F.array_max("by_slot").alias("peak_trade_count"),
    )


def sliding_vwap(
    trades: DataFrame,
    seconds: int = MINUTE,
    slide_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Compute volume, VWAP, high and low over the last ``seconds``, every ``slide_seconds``.

    Trades are pre-aggregated per slide interval, so only the partial aggregates are replicated
    across the overlapping windows.
    """
    _require_multiple(seconds, slide_seconds)
    panes = _group_by_window(trades, slide_seconds, delay_seconds).agg(
        *trade_total_aggregates()
    )
    window = F.window("window", f"{seconds} seconds", f"{slide_seconds} seconds")
    merged = panes.groupBy("symbol", window).agg(*merged_total_aggregates())
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return merged.select(
        "symbol", *bounds, "trade_count", "volume", vwap(), "high", "low"
    )


def trading_bursts(
    trades: DataFrame,
    pause_millis: int = 2_000,
    least_trades: int = 5,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Find session windows with at least ``least_trades`` trades and no gap over ``pause_millis``.

    When started through ``Run``, sessions are merged within each partition before the shuffle.
    """
    session = F.session_window("event_time", f"{pause_millis} milliseconds")
    return (
        _with_watermark(trades, delay_seconds)
        .groupBy("symbol", session)
        .agg(
            F.timestamp_millis(F.min("trade_time")).alias("burst_start"),
            F.timestamp_millis(F.max("trade_time")).alias("burst_end"),
            *trade_total_aggregates(),
        )
        .filter(F.col("trade_count") >= least_trades)
        .drop("session_window", "quote_volume")
    )


def start_cross_rates(
    trades: DataFrame,
    markets: DataFrame,
    table: SegmentedTable,
    run: Run,
    home_asset: str = HOME_ASSET,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Price cross pairs in the home asset, for each window in which their quote asset also traded.

    All symbols share one watermark, so a window is finalized for all of them in the same batch.
    Matching them within that batch avoids the state of a stream-stream join. Rows are partitioned
    by rate symbol and window, so each group holds a home market and its cross pairs with at most
    one row per market, regardless of how many windows the batch closes.
    """
    cross_pairs = resolve_rate_symbols(markets, home_asset).dropna()
    home_markets = cross_pairs.selectExpr(
        "rate_symbol AS symbol", "true AS in_home", "rate_symbol"
    ).distinct()
    legs = materialize(cross_pairs.unionByName(home_markets), "cross-legs")
    totals = _group_by_window(trades, window_seconds, delay_seconds).agg(
        F.sum("qty").alias("volume"), F.sum("quote_qty").alias("quote_volume")
    )
    rate_window = Window.partitionBy("rate_symbol", "window_start")
    rate = F.max(F.when(F.col("in_home"), F.col("vwap"))).over(rate_window)

    def write_batch(batch: DataFrame, _: int, append: Append) -> None:
        # Spark estimates a batch's size from its input trades, not the windows it closes. Without
        # the hint, it would broadcast a batch of any size rather than shuffle a large lookup table.
        joined = join_lookup(batch.hint("merge"), legs, "symbol")
        cross_rates = joined.withColumn("rate", rate).filter(
            "NOT in_home AND rate IS NOT NULL"
        )
        append(cross_rates.withColumn("home_price", F.col("vwap") * F.col("rate")))

    prices = totals.select(
        "symbol", F.col("window.start").alias("window_start"), vwap()
    )
    return run.to_segments(prices, table, write_batch)


def _with_watermark(trades: DataFrame, delay_seconds: int) -> DataFrame:
    return trades.withWatermark("event_time", f"{delay_seconds} seconds")


def _group_by_window(
    trades: DataFrame, seconds: int, delay_seconds: int
) -> GroupedData:
    window = F.window("event_time", f"{seconds} seconds")
    return _with_watermark(trades, delay_seconds).groupBy("symbol", window)


def _require_multiple(seconds: int, step_seconds: int) -> None:
    if seconds % step_seconds:
        raise ValueError(
            f"{seconds} seconds is not a multiple of {step_seconds} seconds"
        )
