"""Streaming subcommands, which run until their queries terminate or a stop is requested."""

import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candleflow import files
from candleflow.operators.watchlists import filter_by_symbols, parse_symbols
from candleflow.schemas import MESSAGE, PAGE
from candleflow.sinks.connectors import KafkaLog, MongoCandleStore
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.segments import SegmentedTable
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.tables import stream_files
from candleflow.streaming.candles import (
    CandleSinks,
    start_candles,
    start_distinct_candles,
)
from candleflow.streaming.log_consumers import (
    LATE_TRADE,
    start_archive,
    start_late_trades,
)
from candleflow.streaming.pages import start_live_pipeline, start_page_ingest
from candleflow.streaming.progress import ProgressLog
from candleflow.streaming.runner import Run, running, wait_until

# Micro-batches to buffer before writing progress: one minute at the default trigger interval.
_PROGRESS_BATCHES = 12


def follow_pages(spark: SparkSession, options: Namespace) -> None:
    """Publish trades to a log as pages arrive, starting each symbol at its live position."""
    query = start_page_ingest(
        _read_page_stream(spark, options),
        _open_log(spark, options),
        _build_run_config(options),
    )
    _supervise_queries(spark, [query], options.stop_file)


def fold_candles(spark: SparkSession, options: Namespace) -> None:
    """Aggregate a trade log into candles and write them to a store and a live tail."""
    sinks = _build_sinks(spark, options)
    job_args = (
        _messages(spark, options),
        sinks,
        _build_run_config(options),
        options.window,
        options.delay,
    )
    if options.distinct:
        query = start_distinct_candles(*job_args)
    else:
        query = start_candles(
            *job_args, strict=options.strict, provisional=options.provisional
        )
    _supervise_candle_queries(spark, [query], sinks, options)


def live_chain(spark: SparkSession, options: Namespace) -> None:
    """Publish trades as pages arrive and aggregate them into candles for a store and a live tail."""
    sinks = _build_sinks(spark, options)
    job_args = (
        _read_page_stream(spark, options),
        _open_log(spark, options),
        sinks,
        _build_run_config(options),
    )
    _supervise_candle_queries(
        spark,
        start_live_pipeline(*job_args, options.window, options.delay),
        sinks,
        options,
    )


def archive_log(spark: SparkSession, options: Namespace) -> None:
    """Archive a trade log to a typed table partitioned by day, quarantining invalid messages."""
    query = start_archive(
        _messages(spark, options), options.output, _build_run_config(options)
    )
    _supervise_queries(spark, [query], options.stop_file)


def capture_late(spark: SparkSession, options: Namespace) -> None:
    """Capture trades that arrive after their window has closed, for a later repair."""
    job_args = (
        _messages(spark, options),
        SegmentedTable(spark, options.output, LATE_TRADE),
    )
    query = start_late_trades(
        *job_args, _build_run_config(options), options.window, options.delay
    )
    _supervise_queries(spark, [query], options.stop_file)


def _read_page_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    pages = stream_files(spark, options.pages, PAGE, options.batch_size)
    return filter_by_symbols(pages, parse_symbols(spark, options.symbols))


def _open_log(spark: SparkSession, options: Namespace) -> TradeLog | KafkaLog:
    if options.kafka:
        return KafkaLog(spark, *options.kafka)
    return TradeLog(spark, options.log, options.log_partitions)


def _messages(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return KafkaLog(spark, *options.kafka).stream(options.batch_size)
    if options.messages:
        return stream_files(spark, options.messages, MESSAGE, options.batch_size)
    # A live stream may start before the job that writes its log.
    if options.once:
        files.require_exists(spark, options.log)
    return TradeLog(spark, options.log).stream(options.batch_size)


def _build_sinks(spark: SparkSession, options: Namespace) -> CandleSinks:
    tail = LiveTail(spark, options.tail, options.tail_size) if options.tail else None
    if options.mongo:
        return CandleSinks(MongoCandleStore(*options.mongo), tail)
    return CandleSinks(candle_store(spark, options.store, hourly=True), tail)


def _build_run_config(options: Namespace) -> Run:
    trigger_seconds = None if options.once else options.trigger
    return Run(options.checkpoint, trigger_seconds, options.name, options.state_on_heap)


def _supervise_candle_queries(
    spark: SparkSession,
    queries: Sequence[StreamingQuery],
    sinks: CandleSinks,
    options: Namespace,
) -> None:
    """Supervise ``queries``, recording the last query's progress if ``--progress`` is set."""
    if not options.progress:
        _supervise_queries(spark, queries, options.stop_file)
        return
    record_progress = partial(
        ProgressLog(spark, options.progress).record, queries[-1], sinks
    )
    _supervise_queries(
        spark, queries, options.stop_file, partial(record_progress, _PROGRESS_BATCHES)
    )
    record_progress()


def _supervise_queries(
    spark: SparkSession,
    queries: Sequence[StreamingQuery],
    stop_file: str | None,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Keep ``queries`` running until the last one ends, one fails, or a stop is requested."""
    with _handle_stop_signals() as stop_event, ExitStack() as stack:
        for query in queries:
            stack.enter_context(running(query))

        def should_stop() -> bool:
            on_poll()
            stop_requested = stop_event.is_set() or bool(
                stop_file and files.exists(spark, stop_file)
            )
            return stop_requested or any(query.exception() for query in queries)

        for query in reversed(queries):
            wait_until(query, should_stop, poll_seconds=0.5)


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in stop_signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
