"""Who traded, at which prices, and what the price did next. All of these take clean trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.numbers import all_positive
from candleflow.functions.reuse import shared
from candleflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    period_start,
    utc_date,
)
from candleflow.operators.joins import join_lookup
from candleflow.operators.series import (
    BLOCK_COLUMN,
    RUNNING_FRAME,
    Series,
    block_bits,
    with_bounded_window_columns,
)
from candleflow.operators.trades import TRADE_KEY
from candleflow.schemas import CANDLE_KEY

# Beyond this many ticks a double no longer tells neighbouring ticks apart reliably.
MAX_TICKS = 10**15


def taker_flow(clean: DataFrame) -> DataFrame:
    """Each minute's volume by who crossed the spread, with the buyers' share so far that day."""

    def volume(maker: bool | None) -> Column:
        return F.sum(
            F.when(F.col("is_buyer_maker").eqNullSafe(maker), F.col("qty")).otherwise(
                0.0
            )
        )

    minutes = clean.groupBy(
        "symbol", period_start("event_time", MINUTE).alias("minute_start")
    ).agg(
        volume(False).alias("buy_volume"),
        volume(True).alias("sell_volume"),
        volume(None).alias("unknown_volume"),
    )
    day = Window.partitionBy("symbol", utc_date("minute_start")).orderBy("minute_start")
    bought = F.col("buy_volume")
    sold = F.col("sell_volume")
    day_bought, day_sold = (
        F.sum(side).over(day.rowsBetween(*RUNNING_FRAME)) for side in (bought, sold)
    )
    return minutes.withColumns(
        {
            "buy_share": F.try_divide(bought, bought + sold),
            "day_buy_share": F.try_divide(day_bought, day_bought + day_sold),
        }
    )


def volume_by_price(
    clean: DataFrame, markets: DataFrame, band_ticks: int = 10
) -> DataFrame:
    """Each symbol's daily volume by bands of ``band_ticks`` ticks, with the share up to each."""
    tick_sizes = markets.filter(all_positive("tick_size")).select("symbol", "tick_size")
    day = ("symbol", "trade_date")
    bands = (
        join_lookup(clean, tick_sizes, "symbol")
        .withColumn("tick", F.floor(F.col("price") / F.col("tick_size") + 0.5))
        .filter(F.col("tick") <= MAX_TICKS)
        .withColumn("trade_date", utc_date("event_time"))
        .groupBy(*day, F.expr(f"tick div {band_ticks:d}").alias("price_band"))
        .agg(F.count("*").alias("trade_count"), F.sum("qty").alias("volume"))
    )
    upwards = Series.by_counter(bands, day, "price_band")
    sums = upwards.running_sum(F.col("volume"), "up_to", "total")
    return sums.select(
        *bands.columns, (F.col("up_to") / F.col("total")).alias("cumulative_share")
    )


def slippage(
    clean: DataFrame, window_seconds: int = WINDOW_SECONDS, stale_seconds: int = MINUTE
) -> DataFrame:
    """Each trade's price against the VWAP of its symbol's last finished candle, if that is fresh.

    A trade's own window always has a candle, so the candle to compare with is the one before
    that. The look-back therefore runs over candles, and trades need only an equality join.
    """
    needed = shared(clean.select(*TRADE_KEY, "event_time", "price", "qty", "quote_qty"))
    trades = needed.withColumn(
        "window_start", period_start("event_time", window_seconds)
    )
    candles = trades.groupBy(*CANDLE_KEY).agg(
        (F.sum("quote_qty") / F.sum("qty")).alias("vwap")
    )
    previous = with_bounded_window_columns(
        candles,
        lambda window: {
            "previous_start": F.lag("window_start").over(window),
            "previous_vwap": F.lag("vwap").over(window),
        },
        stale_seconds + window_seconds,
    )
    fresh = F.col("event_time") <= add_seconds(
        "previous_start", window_seconds + stale_seconds
    )
    return trades.join(previous, list(CANDLE_KEY)).select(
        *TRADE_KEY,
        "price",
        F.when(fresh, F.col("previous_start")).alias("reference_start"),
        F.when(fresh, F.col("previous_vwap")).alias("reference_vwap"),
        F.when(fresh, F.try_divide("price", "previous_vwap")).alias("price_ratio"),
    )


def markouts(clean: DataFrame, horizons: Sequence[int] = (5, 30, 60)) -> DataFrame:
    """Where the price stood some ``horizons`` seconds after aggressive buys and sells.

    Marks are looked up among the last prices of each millisecond, so a burst of simultaneous
    trades costs the look-ahead a single row.
    """
    trades = shared(clean.select(*TRADE_KEY, "event_time", "price", "is_buyer_maker"))
    ticks = trades.groupBy("symbol", "event_time").agg(
        F.max_by("price", "trade_id").alias("last")
    )

    def mark(window: WindowSpec, seconds: int) -> Column:
        # A frame that only grows is evaluated incrementally; a sliding one is summed afresh.
        until = window.rangeBetween(
            Window.unboundedPreceding, seconds * MICROS_PER_SECOND
        )
        later = F.last("event_time").over(until) > F.col("event_time")
        return F.when(later, F.last("last").over(until))

    marks = with_bounded_window_columns(
        ticks,
        lambda window: {
            "marks": F.array(*[mark(window, seconds) for seconds in horizons])
        },
        ahead_seconds=max(horizons),
        time="event_time",
        block_seconds=10 * max(horizons),
    )
    price, later_price = F.col("price"), F.col("mark")
    return (
        trades.join(marks, ["symbol", "event_time"])
        .select(
            "symbol",
            "is_buyer_maker",
            price,
            F.posexplode("marks").alias("index", "mark"),
        )
        .dropna()
        .groupBy(
            "symbol",
            F.when(F.col("is_buyer_maker"), "sell")
            .otherwise("buy")
            .alias("taker_side"),
            F.lit(list(horizons))[F.col("index")].alias("horizon_seconds"),
        )
        .agg(
            F.count("*").alias("marked_trades"),
            F.count_if(later_price > price).alias("marked_higher"),
            F.avg((later_price / price - 1) * 10_000).alias("mean_move_bps"),
        )
    )


def find_sweeps(clean: DataFrame) -> DataFrame:
    """Orders that took several fills at once: runs of consecutive ids with one time and side.

    Runs are found within blocks of ids. Pieces that touch the edge of a block are then joined up.
    """
    bits = block_bits(clean.sparkSession)
    order = ("symbol", "trade_time", "is_buyer_maker")
    first = F.col("first_trade_id")
    fills = F.col("fills")
    in_block = Window.partitionBy(*order, BLOCK_COLUMN).orderBy("trade_id")
    at_edge = (first % 2**bits == 0) | ((first + fills - 1) % 2**bits).isin(
        -1, 2**bits - 1
    )
    pieces = (
        clean.filter(F.col("is_buyer_maker").isNotNull())
        .withColumn(BLOCK_COLUMN, F.shiftright("trade_id", bits))
        .withColumn("run", F.col("trade_id") - F.row_number().over(in_block))
        .groupBy(*order, BLOCK_COLUMN, "run")
        .agg(
            F.min("trade_id").alias("first_trade_id"),
            F.count("*").alias("fills"),
            F.sum("qty").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .filter((fills > 1) | at_edge)
        .withColumn("alone", F.when(~at_edge, first))
    )
    adjoining = (
        Window.partitionBy(*order, "alone").orderBy(first).rowsBetween(*RUNNING_FRAME)
    )
    return (
        pieces.withColumn("run", first + fills - F.sum(fills).over(adjoining))
        .groupBy(*order, "alone", "run")
        .agg(
            F.min(first).alias("first_trade_id"),
            F.sum(fills).alias("fills"),
            F.sum("volume").alias("volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .filter(fills > 1)
        .select("symbol", first, *order[1:], fills, "volume", "high", "low")
    )


def longest_sweeps(clean: DataFrame, count: int = 10) -> DataFrame:
    """Each symbol's ``count`` sweeps with the most fills. Every task sends on only its best."""
    found = find_sweeps(clean)
    longest = Window.partitionBy("symbol").orderBy(F.desc("fills"), "first_trade_id")
    rank = F.row_number().over(longest).alias("sweep_rank")
    return found.select("symbol", rank, *found.columns[1:]).filter(
        F.col("sweep_rank") <= count
    )
