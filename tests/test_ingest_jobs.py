"""Tests that cursor-based ingestion never drops or duplicates trades, even if a run is interrupted."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from candleflow.jobs import ingest
from candleflow.schemas import CURSOR, PAGE, TRADE, WATCHLIST
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from tests.building import (
    StreamInputDirectory,
    make_arrow_table,
    make_api_trade,
    make_dataframe,
    make_page,
    trade,
)
from tests.comparing import values

PAGES = [
    make_page(1, "AAA", [make_api_trade(n) for n in (1, 2, 3, 4)]),
    make_page(2, "BBB", [make_api_trade(n) for n in (1, 2, 3)]),
    make_page(
        3,
        "AAA",
        [
            make_api_trade(4, p="1"),
            make_api_trade(7),
            make_api_trade(5),
            make_api_trade(6),
            make_api_trade(8, q="n/a"),
        ],
    ),
    make_page(4, "AAA", "<html>made up for the test</html>", 503),
    make_page(5, "AAA", []),
]


@pytest.fixture
def cursors(spark, tmp_path):
    initial_cursors = [
        {"symbol": "AAA", "last_trade_id": 2},
        {"symbol": "IDLE", "last_trade_id": 9},
    ]
    return ingest.cursor_table(
        spark, str(tmp_path / "cursors"), make_dataframe(spark, CURSOR, initial_cursors)
    )


def read_cursor_positions(cursors) -> dict:
    return dict(values(cursors.read(), *CURSOR.names))


def run_with_snapshot_save_failure(job) -> None:
    with patch.object(Snapshots, "save", side_effect=OSError), pytest.raises(OSError):
        job()


@pytest.mark.parametrize("interrupted", [False, True])
def test_publish_pages_is_idempotent(spark, tmp_path, cursors, interrupted):
    log = TradeLog(spark, str(tmp_path / "log"))
    quarantine = ingest.page_quarantine(spark, str(tmp_path / "quarantine"))

    def publish(pages=PAGES):
        return ingest.publish_pages(
            make_dataframe(spark, PAGE, pages), log, cursors, quarantine
        )

    run_with_snapshot_save_failure(publish) if interrupted else publish()
    assert publish().isEmpty()
    assert values(log.read(), "trade_id", "price") == [
        (n, 100.5) for n in (3, 4, 5, 6, 7)
    ]
    assert read_cursor_positions(cursors) == {"AAA": 7, "BBB": 3, "IDLE": 9}
    assert values(
        quarantine.read(), "page_id", "element_index", "reason", "payload"
    ) == [
        (3, 4, "qty", None),
        (4, None, "http_error", PAGES[3]["payload"]),
    ]

    new_messages_df = publish(
        [*PAGES, make_page(6, "BBB", [make_api_trade(3), make_api_trade(4)])]
    )
    assert values(new_messages_df, "msg_key") == [b"BBB"]


def test_cursors_do_not_advance_when_trade_write_fails(spark, tmp_path, cursors):
    table = ingest.cycle_table(spark, str(tmp_path / "trades"))

    def raise_broker_error(_):
        raise OSError

    with pytest.raises(OSError):
        ingest.poll_once(
            make_dataframe(spark, PAGE, PAGES),
            table,
            cursors,
            forward=raise_broker_error,
        )
    assert read_cursor_positions(cursors) == {"AAA": 2, "IDLE": 9}
    assert table.read().isEmpty()


def test_poll_loads_lowest_ids_and_initializes_new_symbol_cursors(
    spark, tmp_path, cursors
):
    table = ingest.cycle_table(spark, str(tmp_path / "trades"))
    report_df = ingest.poll_once(
        make_dataframe(spark, PAGE, PAGES), table, cursors, cycle_trades=3
    )
    assert values(report_df, *report_df.columns) == [
        ("AAA", 2, 5, False, 3, True, 3),
        ("BBB", None, 3, True, 0, False, 3),
        ("IDLE", 9, 9, False, 0, False, 3),
    ]
    assert values(table.read(), "trade_id") == [3, 4, 5]


@pytest.mark.parametrize("interrupted", [False, True])
def test_run_cycles_resumes_from_previous_run(spark, tmp_path, cursors, interrupted):
    table = ingest.cycle_table(spark, str(tmp_path / "trades"))

    def run(cycles=1):
        return ingest.run_cycles(
            make_dataframe(spark, PAGE, PAGES), table, cursors, cycles, cycle_trades=2
        )

    run_with_snapshot_save_failure(run) if interrupted else run()
    run(None)
    assert run(None).isEmpty()
    assert values(table.read(), "trade_id", "cycle") == [
        (3, 1),
        (4, 1),
        (5, 2),
        (6, 2),
        (7, 3),
    ]
    assert read_cursor_positions(cursors) == {"AAA": 7, "BBB": 3, "IDLE": 9}


def test_reloading_archive_returns_no_new_trades(spark, tmp_path, cursors):
    table = SegmentedTable(spark, str(tmp_path / "trades"), TRADE)
    archive_df = make_dataframe(
        spark, TRADE, [trade(s, n) for s in ("AAA", "BBB", "IDLE") for n in (2, 3, 3)]
    )
    loaded_df = ingest.load_new_trades(archive_df, table, cursors)
    assert values(loaded_df, "symbol", "trade_id") == [("AAA", 3)]
    assert ingest.load_new_trades(archive_df, table, cursors).isEmpty()
    assert read_cursor_positions(cursors) == {"AAA": 3, "BBB": 3, "IDLE": 9}


def test_watchlist_extract_is_partitioned_by_list_name(spark, tmp_path):
    watchlists = [
        {"list_name": "one", "symbol_list": "aaa"},
        {"list_name": "two", "symbol_list": "aaa,b"},
    ]
    trades_df = make_dataframe(
        spark, TRADE, [trade(symbol, 1) for symbol in ("AAA", "B", "aaa")]
    )
    ingest.extract_watchlists(
        trades_df, make_dataframe(spark, WATCHLIST, watchlists), str(tmp_path)
    )
    for name, symbols in {"one": ["AAA"], "two": ["AAA", "B"]}.items():
        partition_df = spark.read.parquet(f"{tmp_path}/trades/list_name={name}")
        assert values(partition_df, "symbol") == symbols


@pytest.fixture
def parsed_pages():
    """Yield a function that returns the page IDs parsed in each run."""
    with patch.object(ingest, "screen_pages", wraps=ingest.screen_pages) as spy:
        yield lambda: [values(call.args[0], "page_id") for call in spy.call_args_list]


def test_published_pages_are_not_reparsed_for_same_symbols(
    spark, tmp_path, cursors, parsed_pages
):
    sinks = (
        TradeLog(spark, f"{tmp_path}/log"),
        cursors,
        ingest.page_quarantine(spark, f"{tmp_path}/q"),
    )
    for page_count, symbols in [(3, ["AAA"]), (5, ["AAA"]), (5, ["AAA"]), (5, None)]:
        ingest.publish_pages(
            make_dataframe(spark, PAGE, PAGES[:page_count]), *sinks, symbols
        )
    assert parsed_pages() == [[1, 3], [4, 5], [], [1, 2, 3, 4, 5]]


def test_page_is_reparsed_until_fully_ingested(spark, tmp_path, cursors, parsed_pages):
    table = ingest.cycle_table(spark, str(tmp_path / "trades"))
    for _ in range(3):
        ingest.run_cycles(
            make_dataframe(spark, PAGE, PAGES), table, cursors, 1, cycle_trades=3
        )
    assert parsed_pages() == [[1, 2, 3, 4, 5], [3, 4, 5], []]


def test_incremental_load_reads_only_new_or_modified_files(spark, tmp_path, cursors):
    table = SegmentedTable(spark, str(tmp_path / "trades"), TRADE)
    archive_dir = StreamInputDirectory(spark, tmp_path / "archive", TRADE)

    def load() -> list[int]:
        archive_df = spark.read.schema(TRADE).parquet(f"{tmp_path}/archive")
        return values(ingest.load_new_trades(archive_df, table, cursors), "trade_id")

    archive_dir.land([trade("AAA", 3)])
    assert load() == [3]
    archive_dir.garble()
    archive_dir.land([trade("AAA", 4)])
    assert load() == [4]
    updated_trades = make_arrow_table(TRADE, [trade("AAA", 3), trade("AAA", 5)])
    pq.write_table(updated_trades, tmp_path / "archive/0.parquet")
    assert load() == [5]
