"""Feed quality checks: missing, late and out-of-order trades, price outliers and inactive symbols."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import DELAY_SECONDS, WINDOW_SECONDS
from candleflow.functions.numbers import floor_to, deviates_from_one
from candleflow.functions.reuse import shared
from candleflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MILLIS_PER_SECOND,
    MINUTE,
    period_start,
    utc_date,
)
from candleflow.operators.joins import join_lookup
from candleflow.operators.messages import decode_messages
from candleflow.operators.series import Series
from candleflow.operators.trades import (
    TRADE_KEY,
    clean_trades_in_id_range,
    filter_valid_trades,
)
from candleflow.schemas import CANDLE_KEY, LONG, STRING, record
from candleflow.workspace import materialize

# Relative tolerance for comparing two floating-point sums of the same quantities.
VOLUME_TOLERANCE = 1e-9


def find_id_gaps(archive: DataFrame) -> DataFrame:
    """Find missing trade id ranges per symbol, with the ingest times of the adjacent trades."""
    first_seen = archive.groupBy(*TRADE_KEY).agg(
        F.min("ingest_time").alias("seen_after")
    )
    with_previous = Series.by_counter(first_seen).with_neighbours(
        lambda window: {
            "lower_id": F.lag("trade_id").over(window),
            "seen_before": F.lag("seen_after").over(window),
        },
        before=1,
    )
    return with_previous.filter("lower_id + 1 < trade_id").selectExpr(
        "symbol",
        "lower_id + 1 AS first_missing",
        "trade_id - 1 AS last_missing",
        "trade_id - 1 - lower_id AS missing",
        "seen_before",
        "seen_after",
    )


def find_out_of_order_trades(
    clean_trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find trades timestamped before one with a lower id, flagging candle boundary crossings."""
    trade_time = F.col("trade_time")
    max_prior_time = F.col("reached")
    window_ms = window_seconds * MILLIS_PER_SECOND
    return (
        Series.by_counter(clean_trades.select(*TRADE_KEY, trade_time))
        .max_before(trade_time, "reached")
        .filter(trade_time < max_prior_time)
        .select(
            *TRADE_KEY,
            (max_prior_time - trade_time).alias("behind_ms"),
            (
                floor_to(max_prior_time, window_ms) != floor_to(trade_time, window_ms)
            ).alias("crosses_window"),
        )
    )


def latency_percentiles(
    clean_trades: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Compute exact percentiles of trade-to-ingest latency per symbol and day.

    Percentiles are derived from a histogram, so individual trades are never sorted. ``over_delay``
    counts the trades whose latency exceeds the stream's watermark delay.
    """
    latency = F.col("latency")
    trade_count = F.col("trades")
    histogram = clean_trades.groupBy(
        "symbol",
        utc_date("event_time").alias("trade_date"),
        (F.col("ingest_time") - F.col("trade_time")).alias("latency"),
    ).agg(F.count("*").alias("trades"))
    group_keys = ("symbol", "trade_date")
    cumulative = Series.by_counter(histogram, group_keys, "latency").running_sum(
        trade_count, "up_to", "total"
    )
    percentile_cols = [
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, latency)).alias(
            f"p{p}_ms"
        )
        for p in percentiles
    ]
    return cumulative.groupBy(*group_keys).agg(
        F.sum(trade_count).alias("trades"),
        *percentile_cols,
        F.max(latency).alias("max_ms"),
        F.sum(
            F.when(latency > delay_seconds * MILLIS_PER_SECOND, trade_count).otherwise(
                0
            )
        ).alias("over_delay"),
    )


def simulate_watermark_drops(
    clean_trades: DataFrame,
    delays: Sequence[int] = (0, 2, 5, 10, 30, 60),
    window_seconds: int = WINDOW_SECONDS,
    batch_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Simulate the candle stream's data loss for each watermark delay in ``delays`` (seconds).

    Trades are assumed to arrive in micro-batches of ``batch_seconds`` by ingest time. A trade is
    dropped if the maximum event time of earlier batches is at least its window end plus the delay.
    """
    window_ms = window_seconds * MILLIS_PER_SECOND
    grouped = clean_trades.groupBy(
        floor_to(F.col("ingest_time"), batch_seconds * MILLIS_PER_SECOND).alias(
            "batch"
        ),
        "symbol",
        (floor_to(F.col("trade_time"), window_ms) + window_ms).alias("window_end"),
    )
    aggregates = F.count("*").alias("trades"), F.max("trade_time").alias("latest")
    arrivals = shared(grouped.agg(*aggregates))
    batches = arrivals.groupBy("batch").agg(F.max("latest").alias("latest"))
    batch_series = Series(
        batches, (), "batch", floor_to(F.col("batch"), HOUR * MILLIS_PER_SECOND)
    )
    max_prior_times = batch_series.max_before(F.col("latest"), "reached").select(
        "batch", "reached"
    )

    lateness_ms = F.col("reached") - F.col("window_end")
    drop_counts = [
        F.sum(
            F.when(lateness_ms >= delay * MILLIS_PER_SECOND, F.col("trades")).otherwise(
                0
            )
        )
        for delay in delays
    ]
    candles = (
        arrivals.join(max_prior_times, "batch")
        .groupBy("symbol", "window_end")
        .agg(F.sum("trades").alias("trades"), F.array(*drop_counts).alias("lost"))
    )
    summary_exprs = [
        f"""struct(
            {delay:d} AS delay_seconds,
            coalesce(sum(trades), 0) AS trades,
            coalesce(sum(lost[{index}]), 0) AS lost_trades,
            count_if(lost[{index}] BETWEEN 1 AND trades - 1) AS damaged_candles,
            count_if(lost[{index}] = trades) AS vanished_candles)"""
        for index, delay in enumerate(delays)
    ]
    return candles.agg(F.array(*map(F.expr, summary_exprs)).alias("rows")).select(
        F.inline("rows")
    )


def audit_log_order(messages: DataFrame) -> DataFrame:
    """Count key mismatches, duplicates and out-of-order trades per log partition and symbol."""
    group_keys = ("log_partition", "symbol")
    key_mismatch = ~F.col("msg_key").eqNullSafe(F.col("symbol").cast("binary"))
    trades = (
        decode_messages(messages, record(symbol=STRING, trade_id=LONG))
        .dropna(subset=list(TRADE_KEY))
        .groupBy(*group_keys, "trade_id")
        .agg(
            F.min("log_offset").alias("log_offset"),
            F.count("*").alias("messages"),
            F.count_if(key_mismatch).alias("wrong_keys"),
        )
    )
    trades_by_offset = Series.by_counter(trades, group_keys, "log_offset")
    partition_stats = (
        trades_by_offset.max_before(F.col("trade_id"), "reached")
        .groupBy(*group_keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("wrong_keys").alias("wrong_keys"),
            F.sum(F.col("messages") - 1).alias("repeats"),
            F.count_if(F.col("trade_id") < F.col("reached")).alias("out_of_order"),
        )
    )
    return partition_stats.withColumn(
        "symbol_partitions", F.expr("int(count(*) OVER (PARTITION BY symbol))")
    )


def consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute consumer lag per log partition from the saved offsets in ``positions``.

    ``lag_ms`` is the time from the oldest unread message to the newest message of the partition.
    Partitions with a saved offset but no messages are included, with a null ``end_offset``.
    """
    is_unread = F.expr("next_offset IS NULL OR log_offset >= next_offset")
    oldest_unread = F.min(F.when(is_unread, F.col("log_time")))
    lag_ms = F.unix_millis(F.max("log_time")) - F.unix_millis(oldest_unread)
    with_positions = join_lookup(messages, positions, "log_partition", "left")
    partition_stats = with_positions.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset"),
        F.count_if(is_unread).alias("unread"),
        lag_ms.alias("lag_ms"),
    )
    return positions.join(partition_stats, "log_partition", "full").fillna(
        0, ["unread", "lag_ms"]
    )


def reconcile_candles(
    stored_candles: DataFrame, archive: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the windows where stored candles differ from the trade archive, on days both cover."""
    day = utc_date("window_start").alias("day")
    stored_days = materialize(stored_candles.select(day).distinct(), "stored-days")

    def filter_to_stored_days(trades: DataFrame) -> DataFrame:
        windowed = trades.withColumn(
            "window_start", period_start("event_time", window_seconds)
        )
        return join_lookup(windowed.select("*", day), stored_days, "day", "semi")

    clean_trades = filter_to_stored_days(
        clean_trades_in_id_range(
            archive, filter_to_stored_days(filter_valid_trades(archive))
        )
    )
    recomputed = materialize(
        clean_trades.groupBy(*CANDLE_KEY).agg(
            F.count("*").alias("archive_count"), F.sum("qty").alias("archive_volume")
        ),
        "archive-windows",
    )
    shared_days = materialize(recomputed.select(day).distinct(), "shared-days")
    candles = join_lookup(
        stored_candles.select("*", day), shared_days, "day", "semi"
    ).selectExpr(*CANDLE_KEY, "trade_count AS stored_count", "volume AS stored_volume")
    status_expr = f"""CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN archive_count IS NULL THEN 'orphan'
        WHEN stored_count < archive_count THEN 'short'
        WHEN stored_count > archive_count THEN 'excess'
        WHEN abs(stored_volume - archive_volume) > {VOLUME_TOLERANCE}D * archive_volume
            THEN 'volume_differs'
        END AS status"""
    metric_cols = ("stored_count", "archive_count", "stored_volume", "archive_volume")
    joined = candles.join(recomputed, list(CANDLE_KEY), "full")
    return joined.selectExpr(*CANDLE_KEY, status_expr, *metric_cols).filter(
        "status IS NOT NULL"
    )


def find_inactive_periods(
    candles: DataFrame, threshold_seconds: int = MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each symbol's candles.

    ``live_windows`` counts the windows within the gap in which any symbol traded. It is derived from
    two ranks on the timeline of all windows, which avoids a range join. 0 means a feed-wide outage.
    """
    # A gap above the threshold cannot fit in one bucket, so only its first and last candles matter.
    buckets = candles.groupBy("symbol", period_start("window_start", threshold_seconds))
    bucket_bounds = buckets.agg(F.min("window_start"), F.max("window_start")).toDF(
        "symbol", "period", "next_seen", "latest"
    )
    with_previous = Series.by_time(bucket_bounds, order="next_seen").with_neighbours(
        lambda window: {"last_seen": F.lag("latest").over(window)}, before=1
    )
    gap_micros = F.unix_micros("next_seen") - F.unix_micros("last_seen")
    gaps = with_previous.filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)

    timeline = Series.by_time(candles.select("window_start").distinct(), keys=())
    ranks = timeline.running_sum(F.lit(1), "rank").select("window_start", "rank")
    live_windows = F.col("next_rank") - F.col("last_rank") - 1
    return (
        gaps.join(ranks.toDF("last_seen", "last_rank"), "last_seen")
        .join(ranks.toDF("next_seen", "next_rank"), "next_seen")
        .select("symbol", "last_seen", "next_seen", live_windows.alias("live_windows"))
        .withColumn("feed_down", F.col("live_windows") == 0)
    )


def find_price_outliers(
    clean_trades: DataFrame, radius: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Find trades whose relative deviation from the rolling median price exceeds ``tolerance``.

    The median covers the trade itself and ``radius`` trades on each side.
    """
    prices = Series.by_counter(
        clean_trades.select(*TRADE_KEY, "price")
    ).with_neighbours(
        lambda window: {
            "around": F.collect_list("price").over(window.rowsBetween(-radius, radius))
        },
        before=radius,
        after=radius,
    )
    return (
        prices.filter(F.size("around") == 2 * radius + 1)
        .select(
            *TRADE_KEY,
            "price",
            F.get(F.sort_array("around"), radius).alias("median_price"),
        )
        .withColumn("price_ratio", F.col("price") / F.col("median_price"))
        .filter(deviates_from_one(F.col("price_ratio"), tolerance))
    )
