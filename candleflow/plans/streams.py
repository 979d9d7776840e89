"""Queries that run a streaming job over a captured table and return its output."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.defaults import TRIGGER_SECONDS
from candleflow.jobs.store import repair_late
from candleflow.operators.trades import TRADE_KEY, filter_valid_trades
from candleflow.schemas import CANDLE_KEY, LOG_POSITION, MESSAGE, READER_POSITION
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.replay import Replay
from candleflow.sources.tables import read_table, stream_table
from candleflow.streaming import log_consumers, monitors, windows
from candleflow.streaming.candles import (
    CandleSinks,
    start_candles,
    start_distinct_candles,
)
from candleflow.streaming.pages import (
    TRADE_WITH_PAGE_ID,
    start_live_pipeline,
    start_page_ingest,
)
from candleflow.streaming.progress import ProgressLog
from candleflow.streaming.runner import (
    Run,
    wait_until_caught_up,
    count_finished_batches,
    running,
)
from candleflow.workspace import new_folder

_LOG = "trade_messages"
_INSTALMENTS = 3


def stream_candles_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log into final candles for a store and a live tail, and read the store back."""
    folder, run = _new_run(spark, "candles")
    store = candle_store(spark, f"{folder}/store")
    sinks = CandleSinks(store, LiveTail(spark, f"{folder}/tail"))
    start_candles(stream_table(spark, data_dir, _LOG), sinks, run).awaitTermination()
    return store.read()


def stream_pages_to_live_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages through a log into a store and a live tail, and flag the candles in the tail."""
    folder, run = _new_run(spark, "live-chain")
    store = candle_store(spark, f"{folder}/store")
    tail = LiveTail(spark, f"{folder}/tail")
    pages = stream_table(spark, data_dir, "trade_pages")
    log = TradeLog(spark, f"{folder}/log")
    for query in start_live_pipeline(pages, log, CandleSinks(store, tail), run):
        query.awaitTermination()
    tail_keys = tail.read().select(*CANDLE_KEY, F.lit(True).alias("in_tail"))
    return (
        store.read()
        .join(tail_keys, list(CANDLE_KEY), "left")
        .fillna({"in_tail": False})
    )


def stream_provisional_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in chunks, storing candles for open windows and updating them later."""
    folder, run = _new_run(spark, "provisional")
    store = candle_store(spark, f"{folder}/store")
    replay = _create_replay(spark, data_dir, folder)
    job_args = (replay.stream(), CandleSinks(store), replace(run, trigger_seconds=0))
    with running(start_candles(*job_args, provisional=True)) as query:
        _deliver_remaining(replay, query, instalments=_INSTALMENTS)
    return store.read()


def stream_candles_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's first day, stop, resume with the rest, and return the stored candles."""
    folder, run = _new_run(spark, "restart")
    store = candle_store(spark, f"{folder}/store")
    replay = _create_replay(spark, data_dir, folder)
    for days in (1, None):
        replay.deliver(days)
        start_candles(
            replay.stream(), CandleSinks(store), run, strict=True
        ).awaitTermination()
    return store.read()


def stream_candles_live_trigger(
    spark: SparkSession, data_dir: str, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Run a named candle query on a processing-time trigger and return the stored candles.

    The log is replayed in chunks, each after the previous one has been written, so trades that
    arrive after their window closes are dropped deterministically. The query is then stopped.
    """
    folder, run = _new_run(spark, "live-candles")
    live_run = replace(
        run, trigger_seconds=trigger_seconds, name=folder.rpartition("/")[2]
    )
    store = candle_store(spark, f"{folder}/store")
    replay = _create_replay(spark, data_dir, folder)
    sinks = CandleSinks(store, LiveTail(spark, f"{folder}/tail"))
    with running(start_candles(replay.stream(), sinks, live_run)) as query:
        _deliver_remaining(replay, query, instalments=_INSTALMENTS)
    return store.read()


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's first day and then the rest, and return one progress row per micro-batch."""
    folder, run = _new_run(spark, "progress")
    replay = _create_replay(spark, data_dir, folder)
    progress = ProgressLog(spark, f"{folder}/progress")
    sinks = CandleSinks(candle_store(spark, f"{folder}/store"))
    for days in (1, None):
        replay.deliver(days)
        query = start_candles(replay.stream(), sinks, run)
        query.awaitTermination()
        progress.record(query, sinks)
    return progress.read()


def stream_dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log's trades and aggregate them into final candles."""
    folder, run = _new_run(spark, "distinct-candles")
    store = candle_store(spark, f"{folder}/store")
    messages = stream_table(spark, data_dir, _LOG)
    start_distinct_candles(messages, CandleSinks(store), run).awaitTermination()
    return store.read()


def stream_resume_after_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume reading the log from the saved offsets, and report consumed and lost messages."""
    folder = new_folder(spark, "resume")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return log_consumers.consume_log(
        stream_table(spark, data_dir, _LOG),
        SegmentedTable(spark, f"{folder}/messages", MESSAGE),
        Snapshots(spark, f"{folder}/positions", READER_POSITION, saved_offsets),
        f"{folder}/checkpoint",
    )


def stream_archive_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log by day, restarting halfway, and return totals per day and symbol."""
    folder, run = _new_run(spark, "archive")
    replay = _create_replay(spark, data_dir, folder)
    for _ in replay.deliveries(at_most=2):
        log_consumers.start_archive(
            replay.stream(), f"{folder}/archive", run
        ).awaitTermination()
    archive = log_consumers.read_archive(spark, f"{folder}/archive")
    return log_consumers.summarize_archive(archive.accepted)


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log one day per batch, and return trades that arrived after their window closed.

    The stream is stopped and resumed after the first day.
    """
    folder, run = _new_run(spark, "late")
    table = SegmentedTable(spark, f"{folder}/late", log_consumers.LATE_TRADE)
    replay = _create_replay(spark, data_dir, folder)
    messages = replay.stream()

    replay.deliver(1)
    log_consumers.start_late_trades(messages, table, run).awaitTermination()
    query = log_consumers.start_late_trades(
        messages, table, replace(run, trigger_seconds=0)
    )
    with running(query):
        _deliver_remaining(replay, query)
    return table.read().select(
        *LOG_POSITION.names, *TRADE_KEY, "window_start", "watermark"
    )


def repair_late_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log one day per batch, then repair candles with late trades from the archive."""
    folder, run = _new_run(spark, "repair")
    store = candle_store(spark, f"{folder}/store")
    replay = _create_replay(spark, data_dir, folder)
    late = SegmentedTable(spark, f"{folder}/late", log_consumers.LATE_TRADE)
    log = replay.stream()
    live_run = replace(run, trigger_seconds=0)
    with (
        running(
            start_candles(log, CandleSinks(store), live_run.stage("fold"), strict=True)
        ) as candle_query,
        running(
            log_consumers.start_late_trades(log, late, live_run.stage("late"))
        ) as late_query,
    ):
        _deliver_remaining(replay, candle_query, late_query)
    log_consumers.start_archive(
        log, f"{folder}/archive", run.stage("archive")
    ).awaitTermination()

    repair_late(
        log_consumers.read_archive(spark, f"{folder}/archive").accepted,
        late.read(),
        store,
    )
    late_counts = (
        late.read().groupBy(*CANDLE_KEY).agg(F.count("*").alias("late_trades"))
    )
    return (
        store.read()
        .join(late_counts, list(CANDLE_KEY), "left")
        .fillna({"late_trades": 0})
    )


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pages' trades to a log and return the decoded log.

    The ingest cursors start at the live position rather than a saved one.
    """
    folder, run = _new_run(spark, "page-ingest")
    log = TradeLog(spark, f"{folder}/log", schema=TRADE_WITH_PAGE_ID)
    start_page_ingest(
        stream_table(spark, data_dir, "trade_pages"), log, run
    ).awaitTermination()
    return log.read().select(*TRADE_WITH_PAGE_ID.names)


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the trade stream into final one-minute candles with five-second candle stats."""
    return _stream_trades(spark, data_dir, windows.longer_candles)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's VWAP over a one-minute window that slides every five seconds."""
    return _stream_trades(spark, data_dir, windows.sliding_vwap)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's trades into session windows that end after a gap of over two seconds."""
    return _stream_trades(spark, data_dir, windows.trading_bursts)


def stream_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cross pairs in the home asset for each window of the trade stream."""
    folder, run = _new_run(spark, "cross-rates")
    table = SegmentedTable(spark, f"{folder}/rates", windows.CROSS_RATE)
    trades = filter_valid_trades(stream_table(spark, data_dir, "trades"))
    markets = read_table(spark, data_dir, "markets")
    windows.start_cross_rates(trades, markets, table, run).awaitTermination()
    return table.read()


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to the live ticker in chunks, and return the final ticker table."""
    folder = new_folder(spark, "ticker")
    table = monitors.ticker_table(spark, f"{folder}/ticker")
    replay = _create_replay(spark, data_dir, folder)
    # The state fits on the heap: it is one row per symbol, regardless of log size.
    run = Run(f"{folder}/checkpoint", trigger_seconds=0, state_on_heap=True)
    with running(monitors.start_ticker(replay.stream(), table, run)) as query:
        _deliver_remaining(replay, query, instalments=_INSTALMENTS)
    return table.read()


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each price change over 1% between consecutive trades in the log."""
    folder, run = _new_run(spark, "alerts")
    table = SegmentedTable(spark, f"{folder}/alerts", monitors.PRICE_JUMP)
    monitors.start_jump_alerts(
        stream_table(spark, data_dir, _LOG), table, run
    ).awaitTermination()
    return table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emitted batches through data quality checks, and return hourly counts per rule."""
    folder, run = _new_run(spark, "quality")
    table = monitors.rule_count_table(spark, f"{folder}/counts")
    batches = stream_table(spark, data_dir, "candle_batches")
    monitors.start_quality_monitor(batches, table, run).awaitTermination()
    return table.read()


def _new_run(spark: SparkSession, purpose: str) -> tuple[str, Run]:
    """Return a new working folder and run settings for processing a stream's available data."""
    folder = new_folder(spark, purpose)
    return folder, Run(f"{folder}/checkpoint")


def _create_replay(spark: SparkSession, data_dir: str, folder: str) -> Replay:
    return Replay.by_log_day(read_table(spark, data_dir, _LOG), f"{folder}/replay")


def _deliver_remaining(
    replay: Replay, *queries: StreamingQuery, instalments: int | None = None
) -> None:
    """Deliver the rest of ``replay``, waiting for all ``queries`` to catch up after each chunk."""
    finished_batches = dict.fromkeys(queries, 0)
    for _ in replay.deliveries(instalments):
        for query in queries:
            wait_until_caught_up(query, finished_batches[query])
            finished_batches[query] = count_finished_batches(query)


def _stream_trades(
    spark: SparkSession, data_dir: str, view: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    folder, run = _new_run(spark, "windows")
    stream = view(filter_valid_trades(stream_table(spark, data_dir, "trades")))
    run.to_parquet(stream, f"{folder}/table").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/table")
