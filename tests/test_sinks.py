"""Tests for the append, upsert and overwrite semantics of table and export sinks."""

import json
import math
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from candleflow import files
from candleflow.operators.candles import with_price_change
from candleflow.operators.messages import decode_messages
from candleflow.plans.ingest import publish_keyed_trades
from candleflow.schemas import CANDLE, CURSOR, MESSAGE, TRADE
from candleflow.sinks import keyed_table
from candleflow.sinks.connectors import to_kafka_records, to_mongo_documents
from candleflow.sinks.exports import (
    read_by_symbol,
    read_csv,
    write_by_symbol,
    write_csv,
)
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.connectors import from_kafka_records
from candleflow.sources.tables import read_table
from tests.building import timestamp_at, make_candle, make_dataframe, trade
from tests.comparing import assert_same_rows, values

EDGE_CASE_SYMBOLS = [
    "007",
    "010",
    " padded ",
    'a,"b"',
    "back\\slash",
    "two\nlines",
    "ZË/%41=*",
]


def test_upsert_replaces_by_key_and_writes_only_affected_partitions(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"), hourly=True)
    unchanged_rows = [make_candle("AAA", 0), make_candle("AAA", 7200)]
    store.upsert(
        make_dataframe(
            spark,
            CANDLE,
            [*unchanged_rows, make_candle("AAA", 5), make_candle(None, 5)],
        )
    )
    unaffected_files = set(tmp_path.glob("store/*T02/*/*.parquet"))

    updates = [
        make_candle("AAA", 5, 97, vwap=None),
        make_candle(None, 5, 1),
        make_candle("BBB", 3600),
    ]
    for _ in range(2):
        store.upsert(make_dataframe(spark, CANDLE, updates))
        assert_same_rows(store.read(), unchanged_rows + updates)
    assert len(unaffected_files) == 1
    assert set(tmp_path.glob("store/*T02/*/*.parquet")) == unaffected_files


@pytest.mark.parametrize("hourly", [False, True])
def test_store_preserves_initial_partition_layout(spark, tmp_path, hourly):
    for close, requested_hourly in enumerate([hourly, not hourly]):
        store = candle_store(spark, str(tmp_path), hourly=requested_hourly)
        store.upsert(
            make_dataframe(
                spark,
                CANDLE,
                [make_candle("AAA", 0, close), make_candle("AAA", 3600, close)],
            )
        )
    assert values(store.read(), "last_price") == [1.0, 1.0]
    assert len(list(tmp_path.glob("window_*"))) == (2 if hourly else 1)


def test_upsert_writes_only_incoming_rows_and_preserves_reader_snapshot(
    spark, tmp_path
):
    store = candle_store(spark, str(tmp_path / "store"))
    rows = [make_candle("AAA", 5 * n) for n in range(80)]
    store.add_versions(make_dataframe(spark, CANDLE, rows).coalesce(1).repartition(40))
    snapshot_df = store.read()
    assert len(snapshot_df.inputFiles()) == 40

    updates = [make_candle("AAA", 400), make_candle("AAA", 0, 7)]
    for row in updates:
        store.upsert(make_dataframe(spark, CANDLE, [row]))
    assert set(snapshot_df.inputFiles()) < set(store.read().inputFiles())
    assert store.versions().count() == 82
    assert_same_rows(store.read(), rows[1:] + updates)

    assert store.compact() == ["2024-01-01"]
    assert (len(store.read().inputFiles()), len(store.superseded())) == (1, 3)
    assert_same_rows(store.read(), rows[1:] + updates)
    assert_same_rows(snapshot_df, rows)
    assert store.compact() == []


def test_commit_is_atomic_per_partition(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    original_move = files.move

    def fail_move_on_second_day(spark, source, target):
        if "2024-01-02" in target:
            raise OSError
        original_move(spark, source, target)

    def upsert(close):
        store.upsert(
            make_dataframe(
                spark,
                CANDLE,
                [make_candle("AAA", 0, close), make_candle("AAA", 86_400, close)],
            )
        )

    upsert(1)
    upsert(2)
    for operation in (lambda: upsert(3), store.compact):
        with patch.object(files, "move", fail_move_on_second_day), pytest.raises(
            OSError
        ):
            operation()
        assert values(store.read(), "window_start", "high") == [
            (timestamp_at(0), 3.0),
            (timestamp_at(86_400), 2.0),
        ]
    assert store.compact() == ["2024-01-02"]


def test_compaction_preserves_concurrent_upsert(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    original_fingerprint = keyed_table._fingerprint
    for close in (1, 2):
        store.upsert(make_dataframe(spark, CANDLE, [make_candle("AAA", 0, close)]))

    def upsert_then_fingerprint(*args):
        store.upsert(make_dataframe(spark, CANDLE, [make_candle("AAA", 0, 3)]))
        return original_fingerprint(*args)

    with patch.object(keyed_table, "_fingerprint", side_effect=[1, 2]), pytest.raises(
        OSError
    ):
        store.compact()
    assert store.superseded() == []
    with patch.object(keyed_table, "_fingerprint", upsert_then_fingerprint):
        store.compact()
    assert (values(store.read(), "high"), len(store.superseded())) == ([3.0], 2)


def test_read_raises_on_data_files_outside_layers(spark, tmp_path):
    make_dataframe(spark, CANDLE, [make_candle("AAA", 0)]).write.parquet(
        f"{tmp_path}/window_day=2024-01-01"
    )
    with pytest.raises(OSError, match="outside any layer"):
        candle_store(spark, str(tmp_path)).read()


def test_upsert_replaces_row_with_null_window_start(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    for close in (1, 2):
        store.upsert(
            make_dataframe(
                spark, CANDLE, [make_candle("AAA", 0, close, window_start=None)]
            )
        )
    assert values(store.read(), "last_price") == [2.0]


def test_temporary_files_from_failed_write_are_not_committed(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    rows = [make_candle("AAA", 0)]
    stale_task_dir = tmp_path / "store/_temporary/0/task_202401010000_0001_m_000000"
    make_dataframe(spark, CANDLE, rows).write.parquet(
        str(stale_task_dir / "window_day=2024-01-01")
    )
    store.upsert(make_dataframe(spark, CANDLE, rows))
    assert_same_rows(store.read(), rows)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    original_df = make_dataframe(spark, CANDLE, [make_candle("AAA", 0)])
    store.upsert(original_df)
    failing_expr = F.when(F.col("volume") > 0, F.raise_error(F.lit("lost"))).otherwise(
        0.0
    )
    with pytest.raises(Exception, match="lost"):
        store.upsert(store.read().withColumn("volume", failing_expr))
    assert_same_rows(store.read(), original_df)


def test_only_committed_segments_are_visible(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), TRADE)
    table.append(make_dataframe(spark, TRADE, [trade("AAA", 0)]), 0)
    with patch.object(files, "move", side_effect=OSError), pytest.raises(OSError):
        table.append(make_dataframe(spark, TRADE, [trade("AAA", 1)]), 1)
    assert (table.numbers(), values(table.read(), "trade_id")) == ([0], [0])

    for segment_id in (0, 1):
        table.append(
            make_dataframe(spark, TRADE, [trade("AAA", 10 + segment_id)]), segment_id
        )
    assert values(table.read(), "trade_id") == [0, 11]


def test_snapshots_default_to_initial_rows(spark, tmp_path):
    def make_cursor_df(last_trade_id):
        return make_dataframe(
            spark, CURSOR, [{"symbol": "AAA", "last_trade_id": last_trade_id}]
        )

    snapshots = Snapshots(spark, str(tmp_path), CURSOR, make_cursor_df(1))
    assert values(snapshots.read(), "last_trade_id") == [1]
    for version in (9, 10):
        snapshots.save(make_cursor_df(version), version)
    assert values(snapshots.read(), "last_trade_id") == [10]


def test_log_round_trips_trades_and_preserves_order_per_symbol(spark, data_dir):
    log_df = publish_keyed_trades(spark, str(data_dir))
    assert_same_rows(
        log_df.select(*TRADE.names), read_table(spark, str(data_dir), "trades"), slack=0
    )

    partition_offsets = defaultdict(list)
    symbol_trade_ids = defaultdict(list)
    symbol_partitions = defaultdict(set)
    columns = ("log_partition", "log_offset", "msg_key", "symbol", "trade_id")
    for partition, offset, key, symbol, trade_id in values(log_df, *columns):
        assert key == symbol
        partition_offsets[partition].append(offset)
        symbol_trade_ids[symbol].append(trade_id)
        symbol_partitions[symbol].add(partition)
    assert set(partition_offsets) <= {0, 1, 2}
    assert all(
        len(set(offsets)) == len(offsets) and offsets[0] >= 0
        for offsets in partition_offsets.values()
    )
    assert all(
        trade_ids == sorted(trade_ids) for trade_ids in symbol_trade_ids.values()
    )
    assert all(len(partitions) == 1 for partitions in symbol_partitions.values())


def test_log_offsets_continue_across_segments(spark, tmp_path):
    log = TradeLog(spark, str(tmp_path), partitions=1)
    for segment_id, trade_ids in [(0, [2, 1]), (1, []), (1, [9]), (2, [3]), (5, [4])]:
        log.append(
            make_dataframe(spark, TRADE, [trade("AAA", n) for n in trade_ids]),
            segment_id,
        )
    assert values(log.read(), "log_offset", "trade_id") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]


def test_log_offsets_increase_across_files_without_caching(spark, tmp_path):
    log = TradeLog(spark, str(tmp_path), partitions=1)
    trades_df = make_dataframe(
        spark, TRADE, [trade("AAA", n * 7 % 30_000, n) for n in range(30_000)]
    )
    with patch.object(type(trades_df), "persist", side_effect=AssertionError):
        log.append(trades_df.repartition(3), 0)
        log.append(make_dataframe(spark, TRADE, [trade("AAA", 30_000)]), 1)
    offsets, trade_ids = zip(*values(log.read(), "log_offset", "trade_id"))
    assert len(log.messages([0]).inputFiles()) > 1
    assert (list(trade_ids), len(set(offsets))) == (list(range(30_001)), 30_001)


def test_segment_append_is_idempotent_only_for_same_writer(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), TRADE)
    df = make_dataframe(spark, TRADE, [trade("A", 1)])
    for _ in range(2):
        table.append(df, 3, "one")
    for segment_id, writer_id in [(3, "other"), (2, "one")]:
        with pytest.raises(FileExistsError):
            table.append(df, segment_id, writer_id)
    assert table.read().count() == 1


@pytest.mark.parametrize(
    ("write", "read"), [(write_by_symbol, read_by_symbol), (write_csv, read_csv)]
)
def test_previous_export_is_preserved_on_failure_and_archived_on_overwrite(
    spark, tmp_path, write, read
):
    old_df, new_df = (
        make_dataframe(spark, CANDLE, [make_candle(symbol, 0)])
        for symbol in ("OLD", "NEW")
    )
    write(old_df, str(tmp_path))
    old_files = {file.name for file in tmp_path.rglob("part-*")}

    with pytest.raises(Exception, match="lost"):
        write(
            new_df.repartition(2).withColumn(
                "low", F.expr("raise_error('lost') + low")
            ),
            tmp_path,
        )
    assert_same_rows(read(spark, str(tmp_path), CANDLE), old_df)

    write(new_df, str(tmp_path))
    assert_same_rows(read(spark, str(tmp_path), CANDLE), new_df)
    assert {
        file.name for file in (tmp_path / files.REPLACED).rglob("part-*")
    } == old_files


def test_parquet_export_preserves_symbols_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_by_symbol(
        make_dataframe(spark, CANDLE, [make_candle("OLD", 0)]), str(tmp_path)
    )
    rows = [
        make_candle(symbol, seconds)
        for symbol in EDGE_CASE_SYMBOLS
        for seconds in (0, 5, 10)
    ]
    write_by_symbol(make_dataframe(spark, CANDLE, rows).repartition(4), str(tmp_path))

    assert_same_rows(read_by_symbol(spark, str(tmp_path), CANDLE), rows)
    assert len(list(tmp_path.glob("candles.parquet/*/*.parquet"))) == len(
        EDGE_CASE_SYMBOLS
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"

    filtered_df = read_by_symbol(
        spark, str(tmp_path), CANDLE, ["007", EDGE_CASE_SYMBOLS[-1], "ABSENT"]
    )
    assert values(filtered_df.select("symbol").distinct(), "symbol") == [
        "007",
        EDGE_CASE_SYMBOLS[-1],
    ]
    assert len(filtered_df.inputFiles()) == 2


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        make_candle(symbol, 0, 0.1 + 0.2)
        for symbol in [*EDGE_CASE_SYMBOLS, "", None, "#x", "symbol"]
    ]
    rows += [
        make_candle("ODD", 5, math.nan, volume=math.inf, low=5e-324),
        make_candle("ZERO", 5, 0),
    ]
    export_df = with_price_change(make_dataframe(spark, CANDLE, rows)).coalesce(1)
    for _ in range(2):
        write_csv(export_df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), export_df, slack=0)

    (file,) = tmp_path.glob("candles.csv/*.csv")
    header, first_line, *_, last_line = file.read_text().splitlines()
    assert header == ",".join(export_df.columns)
    assert first_line.startswith("007,2024-01-01 00:00:00,2024-01-01 00:00:05,2,")
    assert last_line.endswith(",")


def test_live_tail_writes_single_bounded_file_without_duplicates(spark, tmp_path):
    tail = LiveTail(spark, str(tmp_path), size=3)
    tail.add(
        make_dataframe(
            spark,
            CANDLE,
            [make_candle("AAA", 0), make_candle("BBB", 5), make_candle("AAA", 5)],
        )
    )
    latest_rows = [
        make_candle(None, 10, vwap=None),
        make_candle("AAA", 15, volume=math.nan),
    ]
    for _ in range(2):
        tail.add(make_dataframe(spark, CANDLE, latest_rows))
    assert_same_rows(tail.read(), [make_candle("AAA", 5), *latest_rows])

    (file,) = tmp_path.glob("*/part-*")
    records = [json.loads(line) for line in file.read_text().splitlines()]
    assert [record["window_start"] for record in records] == [
        str(timestamp_at(n)) for n in (5, 10, 15)
    ]
    assert list(records[1]) == CANDLE.names
    assert math.isnan(records[2]["volume"])

    tail.replace(make_dataframe(spark, CANDLE, [make_candle("CCC", 0)]))
    assert values(tail.read(), "symbol") == ["CCC"]
    tail.replace(make_dataframe(spark, CANDLE, []))
    assert tail.read().isEmpty()


def test_kafka_records_decode_to_ordered_trades(spark):
    rows = [trade("AAA", n) for n in (3, 1, 2)]
    records_df = to_kafka_records(make_dataframe(spark, TRADE, rows)).selectExpr(
        "*",
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    decoded_df = decode_messages(messages_df)
    assert_same_rows(decoded_df.select(*TRADE.names), rows)
    assert [n for _, n in values(decoded_df, "log_offset", "trade_id")] == [1, 2, 3]


def test_mongo_documents_have_deterministic_ids(spark):
    documents_df = to_mongo_documents(
        make_dataframe(spark, CANDLE, [make_candle("AAA", 0), make_candle(None, 5)])
    )
    assert values(documents_df, "_id", "symbol") == [
        ("AAA|2024-01-01T00:00:00", "AAA"),
        ("|2024-01-01T00:00:05", None),
    ]
