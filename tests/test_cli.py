"""End-to-end CLI tests, covering argument parsing, outputs and exit codes."""

from unittest.mock import patch

import pytest

from candleflow.cli import main
from candleflow.jobs.store import apply_batches, batched_store
from candleflow.plans import store_sql, streams_sql
from candleflow.schemas import CANDLE_BATCH, PAGE, TRADE
from candleflow.sinks.connectors import KafkaLog, to_kafka_records
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.trade_log import TradeLog
from candleflow.streaming.log_consumers import read_archive
from candleflow.streaming.progress import ProgressLog
from tests.building import (
    StreamInputDirectory,
    make_candle,
    make_api_trade,
    make_dataframe,
    make_page,
    omit_fields,
)
from tests.comparing import assert_same_rows, run_sql, values


@pytest.fixture
def tables(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def candleflow(spark, tables, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output paths."""

    def run(command: str, *extra_args: str) -> int:
        return main(
            [arg.format(data=tables, out=tmp_path) for arg in command.split()]
            + list(extra_args)
        )

    return run


def test_ingest_stream_export_and_sql_run_in_sequence(
    spark, tmp_path, candleflow, capsys
):
    ingest_cmd = "ingest --pages {data}/trade_pages.parquet --log {out}/log --cursors {out}/cursors"
    initial_cursor_args = " --initial-cursors {data}/ingest_cursors.parquet"
    assert (
        candleflow(ingest_cmd + initial_cursor_args, "--symbols", " korvqzuvk,,") == 0
    )
    assert set(values(TradeLog(spark, f"{tmp_path}/log").read(), "symbol")) == {
        "KORVQZUVK"
    }
    assert candleflow(ingest_cmd + " --symbols KORVQZUVK") == 0
    assert capsys.readouterr().out.endswith("\n0 trades published\n")

    stream_cmd = "stream --log {out}/log --store {out}/store --checkpoint {out}/checkpoint --once"
    assert candleflow(stream_cmd + " --window 10 --tail {out}/tail --tail-size 2") == 0
    assert LiveTail(spark, f"{tmp_path}/tail").read().count() == 2

    assert candleflow("gate --store {out}/store") == 1
    assert (
        candleflow("export --store {out}/store --window 10 --output {out}/export") == 0
    )
    capsys.readouterr()
    assert (
        candleflow(
            "sql --export {out}/export", "SELECT DISTINCT symbol FROM trade_ohlc"
        )
        == 0
    )
    assert "KORVQZUVK" in capsys.readouterr().out


def test_live_stream_stops_when_stop_file_exists(spark, tmp_path, candleflow):
    (tmp_path / "stop").touch()
    command = "stream --log {out}/log --store {out}/store --checkpoint {out}/c --stop-file {out}/stop"
    assert candleflow(command + " --distinct") == 0
    assert not spark.streams.active


def test_stream_deduplicates_message_files_and_logs_progress(
    spark, tables, tmp_path, candleflow
):
    command = "stream --messages {data}/trade_messages.* --store {out}/store --checkpoint {out}/c"
    assert candleflow(command + " --once --distinct --progress {out}/progress") == 0
    stored_df = candle_store(spark, f"{tmp_path}/store").read()
    assert_same_rows(stored_df, run_sql(tables, streams_sql.STREAM_DEDUP_CANDLES))
    progress_df = ProgressLog(spark, f"{tmp_path}/progress").read()
    assert sum(values(progress_df, "windows_written")) == stored_df.count()


def test_archive_contains_trades_published_by_follow(
    spark, tables, tmp_path, candleflow
):
    follow_cmd = (
        "follow --pages {data}/trade_pages.* --log {out}/log --checkpoint {out}/follow"
    )
    archive_cmd = (
        "archive --log {out}/log --output {out}/archive --checkpoint {out}/landing"
    )
    assert candleflow(follow_cmd, "--once") == candleflow(archive_cmd, "--once") == 0
    archived_df = read_archive(spark, f"{tmp_path}/archive").accepted.select(
        *TRADE.names
    )
    published_rows = run_sql(tables, streams_sql.STREAM_PAGE_INGEST)
    assert_same_rows(
        archived_df, [omit_fields(row, "page_id") for row in published_rows]
    )


def test_second_refresh_is_a_no_op(tables, candleflow, capsys):
    command = "refresh --trades {data}/trades.parquet --store {out}/store --cursors {out}/cursors"
    assert candleflow(command + " --initial-cursors {data}/ingest_cursors.parquet") == 0
    assert candleflow(command) == 0
    refreshed_count = len(run_sql(tables, store_sql.REFRESH_CANDLES_AFTER_CURSOR))
    assert (
        capsys.readouterr().out
        == f"{refreshed_count} candles refreshed\n0 candles refreshed\n"
    )


def test_rejects_zero_window_duration(candleflow):
    with pytest.raises(SystemExit, match="2"):
        candleflow("gate --store {out}/store --window 0")


@pytest.mark.parametrize(
    ("option", "written"),
    [("", True), ("--strict", False), ("--block-on-failure", False)],
)
def test_export_of_invalid_documents_exits_with_code_1(
    tmp_path, candleflow, option, written
):
    command = "export --documents {data}/candle_docs.parquet --output {out}/e "
    assert candleflow(command + option) == 1
    assert (tmp_path / "e").exists() == written


def test_quality_gate_applies_custom_rules(candleflow, capsys):
    assert (
        candleflow("backfill --trades {data}/trades.parquet --store {out}/store") == 0
    )
    assert candleflow("gate --store {out}/store --rule quiet", "trade_count < 0") == 1
    lines = capsys.readouterr().out.splitlines()
    assert lines[-1].split() == [lines[0].split()[0], "quiet"]


@pytest.mark.parametrize(
    "line",
    [
        "gate --documents {out}/absent",
        "gate --store {out}/absent",
        "stream --log {out}/absent --store {out}/store --checkpoint {out}/c --once",
    ],
)
def test_missing_path_is_not_treated_as_empty_input(tmp_path, candleflow, capsys, line):
    assert candleflow(line) == 2
    assert f"{tmp_path}/absent" in capsys.readouterr().err


def test_poll_and_end_to_end_commands(spark, tmp_path, candleflow, capsys):
    input_args = " --pages {data}/trade_pages.parquet --initial-cursors {data}/ingest_cursors.parquet"
    assert (
        candleflow("poll --trades {out}/trades --cursors {out}/cursors" + input_args)
        == 0
    )
    assert "total_sent" in capsys.readouterr().out
    pipeline_cmd = "end-to-end --output {out}/chain --window 10 --delay 0 --tail {out}/tail --tail-size 2"
    assert candleflow(pipeline_cmd + input_args) == 0
    assert "avg_vwap" in capsys.readouterr().out
    tail_windows = values(
        LiveTail(spark, f"{tmp_path}/tail").read(), "window_start", "window_end"
    )
    assert [(end - start).seconds for start, end in tail_windows] == [10, 10]


def test_named_query_writes_result(spark, tables, tmp_path, candleflow):
    assert (
        candleflow("query candles_from_trades --data {data} --output {out}/result") == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, run_sql(tables, store_sql.CANDLES_FROM_TRADES))


def test_query_saves_sketches_to_given_path(spark, tmp_path, candleflow):
    assert candleflow("query approx_distinct_trades --data {data} --save-to {out}") == 0
    assert spark.read.parquet(f"{tmp_path}/sketches").count()


def test_follow_and_ingest_publish_trades_to_kafka(spark, tables, tmp_path, candleflow):
    counts_by_topic = {}

    def fake_send(log: KafkaLog, trades) -> None:
        counts_by_topic[log.topic] = to_kafka_records(trades).count()

    common_args = " --pages {data}/trade_pages.* --kafka broker.invalid:9092 "
    cursor_args = (
        " --cursors {out}/cursors --initial-cursors {data}/ingest_cursors.parquet"
    )
    with patch.object(KafkaLog, "send", fake_send):
        assert (
            candleflow("follow --once --checkpoint {out}/c" + common_args + "live") == 0
        )
        assert (
            candleflow("ingest --log {out}/log" + cursor_args + common_args + "bulk")
            == 0
        )
    live_count = len(run_sql(tables, streams_sql.STREAM_PAGE_INGEST))
    assert counts_by_topic == {
        "live": live_count,
        "bulk": TradeLog(spark, f"{tmp_path}/log").messages().count(),
    }


def test_repair_and_compact_merge_late_trades_into_live_store(
    spark, tmp_path, candleflow, capsys
):
    pages_dir = StreamInputDirectory(spark, tmp_path / "pages", PAGE)
    live_cmd = "live --pages {out}/pages --store {out}/store --tail {out}/tail --checkpoint {out}/a"
    late_cmd = "late --output {out}/late --checkpoint {out}/b --batch-size 1"
    archive_cmd = "archive --output {out}/archive --checkpoint {out}/c"
    on_time_trades = [
        make_api_trade(1, 1),
        make_api_trade(2, 7200),
        make_api_trade(3, 7300),
    ]
    for batch in (
        [make_page(0, "A", [make_api_trade(0)]), make_page(1, "A", on_time_trades)],
        [make_page(2, "A", [make_api_trade(4, 2)])],
    ):
        pages_dir.land(batch)
        assert candleflow(live_cmd + " --log {out}/log --once") == 0
    store = candle_store(spark, f"{tmp_path}/store")
    assert values(store.read(), "trade_count") == [1, 1]

    assert [
        candleflow(command + " --log {out}/log --once")
        for command in (late_cmd, archive_cmd)
    ] == [0, 0]
    assert (
        candleflow(
            "repair --archive {out}/archive --late {out}/late --store {out}/store"
        )
        == 0
    )
    assert candleflow("compact --store {out}/store") == 0
    assert capsys.readouterr().out.splitlines() == [
        "1 partitions compacted",
        *store.superseded(),
    ]
    assert values(store.versions(), "trade_count") == [1, 2]


def test_compacting_batched_store_keeps_highest_batch_id(spark, tmp_path, candleflow):
    store = batched_store(spark, f"{tmp_path}/store")
    for batch_id in (2, 1):
        rows = [
            {"batch_id": batch_id, **make_candle("A", seconds, batch_id)}
            for seconds in (0, 86_400)
        ]
        apply_batches(make_dataframe(spark, CANDLE_BATCH, rows), store)
    assert candleflow("compact --store {out}/store") == 0
    assert values(store.versions(["2024-01-01"]), "high", "first_batch_id") == [
        (2.0, 1)
    ]
