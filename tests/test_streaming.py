"""Tests for streaming queries across multiple micro-batches, restarts and failures."""

import json
import logging
import math
from dataclasses import replace
from itertools import batched
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candleflow.jobs import ingest
from candleflow.operators.trades import filter_valid_trades
from candleflow.plans import streams, streams_sql
from candleflow.schemas import MESSAGE, PAGE, READER_POSITION, TRADE
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.tables import TABLES, read_table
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
    MicroBatchState,
    Run,
    wait_until_caught_up,
    running,
)
from tests.building import (
    StreamInputDirectory,
    timestamp_at,
    make_api_trade,
    make_dataframe,
    make_message,
    make_page,
    trade,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql, values


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox", MESSAGE)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def store(spark, tmp_path):
    return candle_store(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def in_three_runs(spark, tmp_path, awkward, run):
    """Feed an edge-case table to a job in three ordered chunks, restarting the job for each."""

    def run_in_chunks(table_name: str, order_by: str, start_query, sink) -> None:
        rows = collect_rows(
            read_table(spark, str(awkward), table_name).orderBy(order_by)
        )
        input_dir = StreamInputDirectory(
            spark, tmp_path / table_name, TABLES[table_name]
        )
        for chunk in batched(rows, math.ceil(len(rows) / 3)):
            input_dir.land(chunk)
            start_query(input_dir.stream, sink, run).awaitTermination()

    return run_in_chunks


def messages(*trades: dict, first_offset: int = 0) -> list[dict]:
    return [
        make_message(offset, row) for offset, row in enumerate(trades, first_offset)
    ]


@pytest.mark.parametrize("start", [start_candles, start_distinct_candles])
def test_restart_restores_open_windows_and_drops_late_trades(inbox, run, store, start):
    batches = [
        [trade("A", 1, 101), trade("A", 2, 106)],
        [trade("A", 3, 115)],
        [trade("B", 1, 102), trade("A", 4, 117)],
        [trade("B", 4, 105.5), trade("A", 5, 130)],
    ]
    for trades in batches:
        inbox.land(messages(*trades))
        query = start(inbox.stream, CandleSinks(store), run)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            trades
        )
    assert values(store.read(), "symbol", "window_start", "trade_count") == [
        ("A", timestamp_at(100), 1),
        ("A", timestamp_at(105), 1),
        ("A", timestamp_at(115), 2),
        ("B", timestamp_at(105), 1),
    ]


def test_provisional_candles_are_emitted_immediately_and_updated_until_final(
    inbox, run, store
):
    batches = [
        [trade("A", 1, 1, 7)],
        [trade("A", 2, 2, 8), trade("A", 4, 60)],
        [trade("A", 3, 3)],
    ]
    snapshots = []
    for trades in batches:
        inbox.land(messages(*trades))
        start_candles(
            inbox.stream, CandleSinks(store), run, provisional=True
        ).awaitTermination()
        snapshots.append(
            values(store.read(), "window_start", "trade_count", "last_price")
        )
    assert snapshots[0] == [(timestamp_at(0), 1, 7.0)]
    assert (
        snapshots[1]
        == snapshots[2]
        == [(timestamp_at(0), 2, 8.0), (timestamp_at(60), 1, 100.0)]
    )


def test_restart_completes_batch_that_failed_between_sinks(
    spark, tmp_path, inbox, run, store
):
    inbox.land(messages(trade("A", 1, 0), trade("A", 2, 1), trade("A", 3, 60)))
    failing_sink = Mock(add=Mock(side_effect=OSError("disk full")))
    with pytest.raises(StreamingQueryException, match="disk full"):
        start_candles(
            inbox.stream, CandleSinks(store, failing_sink), run
        ).awaitTermination()
    assert values(store.read(), "trade_count") == [2]

    tail = LiveTail(spark, str(tmp_path / "tail"))
    start_candles(inbox.stream, CandleSinks(store, tail), run).awaitTermination()
    assert (
        values(store.read(), "trade_count") == values(tail.read(), "trade_count") == [2]
    )


def test_named_query_runs_until_stopped_and_reports_progress(
    spark, tmp_path, inbox, store
):
    progress_log = ProgressLog(spark, str(tmp_path / "progress"))
    original_conf = spark.conf.getAll
    live_run = Run(str(tmp_path / "checkpoint"), trigger_seconds=0.1, name="live")
    sinks = CandleSinks(store)
    with running(start_candles(inbox.stream, sinks, live_run, 60, 0)) as query:
        assert [active_query.name for active_query in spark.streams.active] == ["live"]
        for trade_id, seconds in enumerate((1, 62)):
            inbox.land(messages(trade("A", trade_id, seconds)))
            query.processAllAvailable()
            progress_log.record(query, sinks)
    progress_log.record(query, sinks)

    assert not spark.streams.active
    assert spark.conf.getAll == original_conf
    assert values(store.read(), "window_start", "window_end") == [
        (timestamp_at(0), timestamp_at(60))
    ]
    batch_metrics = values(
        progress_log.read(), "batch_id", "rows_read", "windows_written", "watermark"
    )
    assert batch_metrics == [
        (0, 1, 0, None),
        (1, 0, 0, timestamp_at(1)),
        (2, 1, 0, timestamp_at(1)),
        (3, 0, 1, timestamp_at(62)),
    ]
    wait_times_df = (
        progress_log.read().selectExpr("latency_ms - duration_ms AS wait").dropna()
    )
    assert values(wait_times_df, "wait") == [2000]


def test_progress_accounts_for_every_message_and_candle(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "candleflow"):
        progress_df = streams.stream_batch_progress(spark, str(data_dir))
    logged_writes = [
        record.args[::-1]
        for record in caplog.records
        if "windows written" in record.msg
    ]
    assert values(progress_df, "batch_id", "windows_written") == logged_writes
    message_count = read_table(spark, str(data_dir), "trade_messages").count()
    assert sum(values(progress_df, "rows_read")) == message_count


@pytest.mark.parametrize(
    ("tables", "trigger"), [("captured", 0.1), ("awkward", 2), ("empty", 1)]
)
def test_final_candles_are_independent_of_trigger_interval(
    spark, data_dirs, tables, trigger
):
    candles_df = streams.stream_candles_live_trigger(
        spark, str(data_dirs[tables]), trigger
    )
    assert_same_rows(
        candles_df, run_sql(data_dirs[tables], streams_sql.FINAL_CANDLES_OF_INSTALMENTS)
    )
    assert not spark.streams.active


def test_deduplication_keeps_first_record_within_and_across_batches(
    spark, inbox, run, store
):
    batches = [
        [
            make_message(9, trade("A", 1, 101, 7), partition=1),
            make_message(50, trade("A", 1, 101, 5)),
        ],
        messages(trade("A", 1, 101, 9), trade("A", 2, 102, 6), first_offset=60),
        messages(trade("A", 3, 500), first_offset=70),
    ]
    for rows in batches:
        inbox.land(rows)
        start_distinct_candles(inbox.stream, CandleSinks(store), run).awaitTermination()
    assert values(store.read(), "trade_count", "first_price", "high") == [(2, 5.0, 6.0)]
    assert values(MicroBatchState(run, TRADE).before(spark, 3), "trade_id") == [3]


def test_live_deduplication_keeps_trade_behind_watermark_in_open_window(
    inbox, run, store
):
    batches = [
        [trade("A", 1, 106), trade("A", 3, 117)],
        [trade("B", 1, 104)],
        [trade("A", 2, 106.5), trade("A", 1, 106), trade("A", 4, 120)],
    ]
    live_run = replace(run, trigger_seconds=0)
    with running(
        start_distinct_candles(inbox.stream, CandleSinks(store), live_run)
    ) as query:
        for batch_index, trades in enumerate(batches):
            inbox.land(messages(*trades, first_offset=10 * batch_index))
            wait_until_caught_up(query, batch_index)
    assert values(store.read(), "symbol", "window_start", "trade_count") == [
        ("A", timestamp_at(105), 2)
    ]


def test_rerun_consumes_only_new_messages(spark, tmp_path, inbox, run):
    saved_offsets_df = make_dataframe(
        spark, READER_POSITION, [{"log_partition": 0, "next_offset": 3}]
    )
    offset_store = Snapshots(
        spark, str(tmp_path / "positions"), READER_POSITION, saved_offsets_df
    )
    table = SegmentedTable(spark, str(tmp_path / "messages"), MESSAGE)

    def consume() -> list:
        report_df = log_consumers.consume_log(
            inbox.stream, table, offset_store, run.checkpoint
        )
        return values(report_df, *report_df.columns)

    inbox.land([make_message(offset, None) for offset in (2, 5, 7)])
    with patch.object(Snapshots, "save", side_effect=OSError), pytest.raises(OSError):
        consume()
    assert consume() == [(0, 2, 5, 8, 3)]
    assert consume() == [(0, 0, None, 8, 0)]
    inbox.land(
        [
            make_message(7, None),
            make_message(9, None),
            make_message(4, None, partition=1),
        ]
    )
    assert consume() == [(0, 1, 9, 10, 1), (1, 1, 4, 5, 0)]
    assert values(table.read(), "log_offset") == [4, 5, 7, 9]


def test_archive_contains_every_message_exactly_once(
    spark, tmp_path, awkward, in_three_runs
):
    path = str(tmp_path / "archive")
    in_three_runs("trade_messages", "log_offset", log_consumers.start_archive, path)
    archive = log_consumers.read_archive(spark, path)
    source_df = read_table(spark, str(awkward), "trade_messages")
    archived_df = archive.accepted.unionByName(archive.rejected)
    assert values(archived_df, "log_offset") == values(source_df, "log_offset")
    rejected_messages = set(values(archive.rejected, "log_offset", "msg_value"))
    assert rejected_messages and rejected_messages < set(
        values(source_df, "log_offset", "msg_value")
    )
    assert (tmp_path / "archive/verdict=accepted/trade_date=2024-01-02").is_dir()


def test_replayed_batch_starts_from_same_state(spark, tmp_path, inbox, run):
    table = SegmentedTable(spark, str(tmp_path / "late"), log_consumers.LATE_TRADE)
    inbox.land(messages(trade("A", 1, 117)))
    log_consumers.start_late_trades(inbox.stream, table, run).awaitTermination()

    original_save = MicroBatchState.save

    def save_then_fail(*args):
        original_save(*args)
        raise OSError

    inbox.land(messages(trade("B", 1, 104.999), trade("B", 2, 105), trade("A", 2, 900)))
    with patch.object(MicroBatchState, "save", save_then_fail), patch.object(
        SegmentedTable, "append"
    ):
        with pytest.raises(StreamingQueryException):
            log_consumers.start_late_trades(inbox.stream, table, run).awaitTermination()
    log_consumers.start_late_trades(inbox.stream, table, run).awaitTermination()
    assert values(table.read(), "trade_id", "window_start", "watermark") == [
        (1, timestamp_at(100), timestamp_at(107))
    ]


def test_page_ingest_is_consistent_across_restarts(
    spark, tmp_path, awkward, in_three_runs
):
    log = TradeLog(spark, str(tmp_path / "log"), schema=TRADE_WITH_PAGE_ID)
    in_three_runs("trade_pages", "page_id", start_page_ingest, log)
    expected = run_sql(awkward, streams_sql.STREAM_PAGE_INGEST)
    assert_same_rows(log.read().select(*TRADE_WITH_PAGE_ID.names), expected)
    key, value = log.messages().select("msg_key", "msg_value").first()
    assert json.loads(value)["symbol"] == key.decode()


def test_page_ingest_rejects_new_checkpoint_for_non_empty_log(spark, tmp_path, run):
    log = TradeLog(spark, str(tmp_path / "log"))
    pages = StreamInputDirectory(spark, tmp_path / "pages", PAGE)
    log.append(make_dataframe(spark, TRADE, [trade("A", 1)]), 0)
    with pytest.raises(FileExistsError, match="is new"):
        start_page_ingest(pages.stream, log, run)


def test_resumed_stream_fails_on_segment_written_by_another_job(spark, tmp_path, run):
    log = TradeLog(spark, str(tmp_path / "log"))
    pages = StreamInputDirectory(spark, tmp_path / "pages", PAGE)
    pages.land(
        [make_page(0, "A", [make_api_trade(0)]), make_page(1, "A", [make_api_trade(1)])]
    )
    start_page_ingest(pages.stream, log, run).awaitTermination()
    ingest_tables = ingest.cursor_table(spark, f"{tmp_path}/c"), ingest.page_quarantine(
        spark, f"{tmp_path}/q"
    )
    ingest.publish_pages(
        make_dataframe(spark, PAGE, [make_page(2, "A", [make_api_trade(2)])]),
        log,
        *ingest_tables,
    )

    pages.land([make_page(3, "A", [make_api_trade(3), make_api_trade(4)])])
    with pytest.raises(StreamingQueryException, match="another job"):
        start_page_ingest(pages.stream, log, run).awaitTermination()
    assert not (tmp_path / "checkpoint/commits/1").exists()


@pytest.mark.parametrize("repeats_messages", [False, True])
def test_live_pipeline_counts_trades_exactly_once_after_failure(
    spark, tmp_path, run, store, repeats_messages
):
    log = TradeLog(spark, str(tmp_path / "log"))
    pages = StreamInputDirectory(spark, tmp_path / "pages", PAGE)
    target_log = log
    if repeats_messages:
        # Simulate a topic's at-least-once delivery: a replayed batch is appended again.
        target_log = Mock(numbers=list, stream=log.stream)
        target_log.append = lambda trades_df, *_: log.append(
            trades_df, len(log.numbers())
        )

    def run_pipeline() -> None:
        start_live_pipeline(pages.stream, target_log, CandleSinks(store), run, 10, 0)[
            -1
        ].awaitTermination()

    pages.land(
        [
            make_page(0, "A", [make_api_trade(0)]),
            make_page(1, "A", [make_api_trade(1, 1), make_api_trade(2, 2)]),
        ]
    )
    with patch.object(MicroBatchState, "save", side_effect=OSError), pytest.raises(
        Exception
    ):
        run_pipeline()
    run_pipeline()
    pages.land(
        [
            make_page(
                2,
                "A",
                [make_api_trade(2, 2), make_api_trade(3, 9), make_api_trade(4, 10)],
            )
        ]
    )
    run_pipeline()
    assert log.read().count() == (6 if repeats_messages else 4)
    assert values(store.read(), "window_start", "trade_count") == [(timestamp_at(0), 3)]


def test_saved_offset_filter_is_pushed_down_to_scan(spark, tmp_path, inbox, run):
    saved_offsets_df = make_dataframe(
        spark, READER_POSITION, [{"log_partition": 0, "next_offset": 3}]
    )
    offset_store = Snapshots(
        spark, str(tmp_path / "positions"), READER_POSITION, saved_offsets_df
    )
    table = SegmentedTable(spark, f"{tmp_path}/read", MESSAGE)
    original_to_segments = Run.to_segments
    queries = []

    def capture_query(*args):
        queries.append(original_to_segments(*args))
        return queries[0]

    inbox.land([make_message(5, None)])
    with patch.object(Run, "to_segments", capture_query):
        log_consumers.consume_log(inbox.stream, table, offset_store, run.checkpoint)
    assert "GreaterThanOrEqual(log_offset,3)" in queries[0]._jsq.explainInternal(False)


def test_jump_alerts_are_consistent_across_restarts(
    spark, tmp_path, awkward, in_three_runs
):
    table = SegmentedTable(spark, str(tmp_path / "alerts"), monitors.PRICE_JUMP)
    in_three_runs("trade_messages", "log_offset", monitors.start_jump_alerts, table)
    assert_same_rows(
        table.read(), run_sql(awkward, streams_sql.STREAM_PRICE_JUMP_ALERTS)
    )


def test_ticker_is_independent_of_arrival_order(
    spark, tmp_path, awkward, in_three_runs
):
    table = monitors.ticker_table(spark, str(tmp_path / "ticker"))
    in_three_runs("trade_messages", "msg_value", monitors.start_ticker, table)
    assert_same_rows(table.read(), run_sql(awkward, streams_sql.STREAM_LATEST_TICKER))


def test_quality_counts_ignore_late_replays(spark, tmp_path, awkward, in_three_runs):
    table = monitors.rule_count_table(spark, str(tmp_path / "counts"))
    in_three_runs("candle_batches", F.rand(1), monitors.start_quality_monitor, table)
    assert_same_rows(table.read(), run_sql(awkward, streams_sql.STREAM_QUALITY_MONITOR))


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        (windows.longer_candles, streams_sql.STREAM_MINUTE_ROLLUP),
        (windows.sliding_vwap, streams_sql.STREAM_SLIDING_VWAP),
        (windows.trading_bursts, streams_sql.STREAM_TRADING_BURSTS),
    ],
    ids=["rollup", "sliding", "bursts"],
)
def test_windows_are_consistent_across_restarts(
    spark, tmp_path, awkward, in_three_runs, view, sql
):
    def start_query(trades_df, path, run):
        return run.to_parquet(view(filter_valid_trades(trades_df)), path)

    path = str(tmp_path / "table")
    in_three_runs("trades", "trade_time", start_query, path)
    assert_same_rows(spark.read.parquet(path), run_sql(awkward, sql))
