"""Idempotency tests for backfill, refresh and delivery jobs. Edge-case documents are synthetic."""

import json
import math
from collections import defaultdict
from unittest.mock import Mock

import pytest

from candleflow.jobs import store as jobs
from candleflow.jobs.ingest import cursor_table
from candleflow.plans.store import compact_candle_store, upsert_candle_documents
from candleflow.schemas import CANDLE, CANDLE_BATCH, CURSOR, DOCUMENT, TRADE
from candleflow.sinks.json_lines import BatchFeed
from candleflow.sinks.keyed_table import candle_store
from candleflow.sources.tables import read_table
from tests.building import (
    StreamInputDirectory,
    timestamp_at,
    make_candle,
    make_document,
    make_dataframe,
    epoch_millis_at,
    trade,
)
from tests.comparing import assert_same_rows, collect_rows, values


def make_batch(batch_id: int, *candles: dict) -> list[dict]:
    return [{"batch_id": batch_id, **row} for row in candles]


def test_backfill_is_idempotent(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    store.upsert(
        make_dataframe(spark, CANDLE, [make_candle("AAA", 0), make_candle("AAA", 5)])
    )
    archive_df = make_dataframe(spark, TRADE, [trade("AAA", 1, 6), trade("AAA", 2, 11)])
    for _ in range(2):
        jobs.backfill(archive_df, store)
        counts = values(store.read(), "window_start", "trade_count")
        assert counts == [
            (timestamp_at(0), 2),
            (timestamp_at(5), 1),
            (timestamp_at(10), 1),
        ]


def test_refresh_includes_existing_trades_and_advances_cursors(spark, tmp_path):
    store = candle_store(spark, str(tmp_path / "store"))
    initial_cursors_df = make_dataframe(
        spark, CURSOR, [{"symbol": "AAA", "last_trade_id": 2}]
    )
    cursors = cursor_table(spark, str(tmp_path / "cursors"), initial_cursors_df)
    duplicate_with_new_timestamp = trade("AAA", 1, 8, ingest_time=epoch_millis_at(50))
    rows = [
        trade("AAA", 1, 0),
        trade("AAA", 2, 6),
        trade("AAA", 3, 7),
        duplicate_with_new_timestamp,
    ]
    archive_df = make_dataframe(spark, TRADE, rows)

    refreshed_df = jobs.refresh(archive_df, store, cursors)
    assert values(refreshed_df, "window_start", "trade_count", "new_trades") == [
        (timestamp_at(5), 2, 1)
    ]
    assert jobs.refresh(archive_df, store, cursors).isEmpty()
    assert_same_rows(store.read(), refreshed_df.drop("new_trades"))
    assert values(cursors.read(), "last_trade_id") == [3]


def test_refresh_reads_new_files_and_existing_trades_in_affected_windows(
    spark, tmp_path
):
    store = candle_store(spark, f"{tmp_path}/store")
    archive = StreamInputDirectory(spark, tmp_path / "in", TRADE)
    initial_cursors_df = make_dataframe(
        spark, CURSOR, [{"symbol": "AAA", "last_trade_id": 0}]
    )
    cursors = cursor_table(spark, str(tmp_path / "cursors"), initial_cursors_df)

    def run_refresh() -> list:
        refreshed_df = jobs.refresh(
            spark.read.schema(TRADE).parquet(f"{tmp_path}/in"), store, cursors
        )
        return values(refreshed_df, "window_start", "trade_count", "new_trades")

    archive.land([trade("AAA", 1, 0), trade("AAA", 2, 6)])
    assert run_refresh() == [(timestamp_at(0), 1, 1), (timestamp_at(5), 1, 1)]
    archive.land(
        [trade("AAA", 3, 7), trade("AAA", 1, 8, ingest_time=epoch_millis_at(50))]
    )
    assert run_refresh() == [(timestamp_at(5), 2, 1)]
    archive.garble()
    assert run_refresh() == []


def test_replaying_stale_batch_is_noop(spark, tmp_path):
    store = jobs.batched_store(spark, str(tmp_path / "store"))
    for batch_id in (1, 2, 1):
        rows = make_batch(batch_id, make_candle("AAA", 0, batch_id))
        jobs.apply_batches(make_dataframe(spark, CANDLE_BATCH, rows), store)
    assert values(store.read(), "last_price", "first_batch_id", "last_batch_id") == [
        (2.0, 1, 2)
    ]


def test_retry_completes_delivery_after_second_sink_fails(spark, tmp_path):
    store = jobs.batched_store(spark, str(tmp_path / "store"))
    feed = BatchFeed(spark, str(tmp_path / "feed"))
    rows = make_batch(1, make_candle("AAA", 0), make_candle(None, 0, math.nan))
    rows += make_batch(2, make_candle("AAA", 0, 7), make_candle("AAA", 5))
    batches_df = make_dataframe(spark, CANDLE_BATCH, rows + rows[:2])

    with pytest.raises(OSError):
        jobs.deliver_batches(batches_df, store, Mock(add=Mock(side_effect=OSError)))
    assert store.read().count() == 3
    for _ in range(2):
        report_df = jobs.deliver_batches(batches_df, store, feed)
        assert values(report_df, *report_df.columns) == [
            (1, 2, 2, 0, 2, timestamp_at(0)),
            (2, 2, 1, 1, 0, timestamp_at(5)),
        ]
        assert_same_rows(feed.read(), rows)


def test_empty_delivery_writes_no_data(spark, tmp_path):
    store = jobs.batched_store(spark, str(tmp_path / "store"))
    feed = BatchFeed(spark, str(tmp_path / "feed"))
    jobs.deliver_batches(make_dataframe(spark, CANDLE_BATCH, []), store, feed)
    assert not list(tmp_path.rglob("part-*"))


def test_document_merge_preserves_extra_fields_and_is_idempotent(spark, tmp_path):
    extra_fields = {
        "VWAP": 2.0,
        "origin": {"tags": ["é", None], "score": math.inf},
        "big": 10**30,
    }
    existing_docs = [
        make_document("AAA|2024-01-01T00:00:00", {**extra_fields, "vwap": "stale"})
    ]
    existing_docs.append(make_document("AAA|2024-01-01T00:00:05", "[not an object]"))
    rows = make_batch(
        2, make_candle("AAA", 0, vwap=None), make_candle("AAA", 5), make_candle(None, 0)
    )
    batches_df = make_dataframe(
        spark, CANDLE_BATCH, rows + make_batch(1, make_candle("AAA", 0.5))
    )

    store = jobs.document_store(spark, f"{tmp_path}/store")
    jobs.load_documents(make_dataframe(spark, DOCUMENT, existing_docs), store)
    jobs.merge_documents(batches_df, store, f"{tmp_path}/quarantine")
    merged_df = store.read()
    first_doc, second_doc = (
        json.loads(doc_json) for _, doc_json in values(merged_df, *DOCUMENT.names)
    )
    assert {name: first_doc[name] for name in (*extra_fields, "vwap")} == {
        **extra_fields,
        "vwap": None,
    }
    assert isinstance(first_doc["VWAP"], float)
    assert list(second_doc) == CANDLE.names
    assert second_doc["window_start"] == "2024-01-01T00:00:05.000Z"
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "symbol") == [None]

    docs_before_replay = values(merged_df, *DOCUMENT.names)
    jobs.merge_documents(batches_df, store, f"{tmp_path}/quarantine")
    assert values(store.read(), *DOCUMENT.names) == docs_before_replay


def test_document_merge_preserves_precision_and_writes_only_updated_documents(
    spark, tmp_path
):
    extra_fields_json = '"fee" : 0.12345678901234567890123,"note":{"vwap": "},\\""}'
    doc_ids = [
        "AAA|2024-01-01T00:00:00",
        "AAA|2024-01-01T00:00:05",
        "AAA|2024-01-02T00:00:00",
        "0a1b",
    ]
    store = jobs.document_store(spark, f"{tmp_path}/store")
    existing_docs = [
        make_document(doc_id, f' {{ "vwap": 1, {extra_fields_json} }}')
        for doc_id in doc_ids
    ]
    jobs.load_documents(make_dataframe(spark, DOCUMENT, existing_docs), store)
    batches_df = make_dataframe(
        spark, CANDLE_BATCH, make_batch(1, make_candle("AAA", 0))
    )
    jobs.merge_documents(batches_df, store, f"{tmp_path}/quarantine")

    (doc_json,) = values(store.read().filter("action = 'updated'"), "doc_json")
    assert (
        doc_json.endswith(f",{extra_fields_json}}}")
        and json.loads(doc_json)["vwap"] == 100
    )
    assert values(store.versions(), "doc_id") == sorted([*doc_ids, doc_ids[0]])


def test_compacts_all_days_except_latest(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in collect_rows(
        read_table(spark, str(data_dir), "candle_batches").orderBy("batch_id")
    ):
        rows_by_day[row["window_start"].date()].append(row)
    report = collect_rows(compact_candle_store(spark, str(data_dir)))
    assert sorted(row["candle_date"] for row in report) == sorted(rows_by_day)
    for day, compacted, *counts, files_before, files_after in map(dict.values, report):
        latest_trade_counts = {
            (row["symbol"], row["window_start"]): row["trade_count"]
            for row in rows_by_day[day]
        }
        rows_after = len(latest_trade_counts if compacted else rows_by_day[day])
        assert compacted == (day < max(rows_by_day))
        assert counts == [
            len(rows_by_day[day]),
            rows_after,
            len(latest_trade_counts),
            sum(latest_trade_counts.values()),
        ]
        assert files_after == (1 if compacted else files_before)


def test_document_upsert_matches_applying_batches_sequentially(spark, data_dir):
    def parse_json_object(doc_json: str) -> dict:
        try:
            return {**json.loads(doc_json)}
        except (TypeError, ValueError):
            return {}

    json_by_id = dict(
        values(read_table(spark, str(data_dir), "candle_docs"), *DOCUMENT.names)
    )
    expected_docs = {
        doc_id: ("untouched", parse_json_object(doc_json))
        for doc_id, doc_json in json_by_id.items()
    }
    updates = collect_rows(
        read_table(spark, str(data_dir), "candle_batches").dropna(subset="symbol")
    )
    for row in sorted(
        updates, key=lambda row: (row.pop("batch_id"), row["window_start"])
    ):
        doc_id = f"{row['symbol']}|{row['window_start']:%Y-%m-%dT%H:%M:%S}"
        for name in ("window_start", "window_end"):
            row[name] = row[name].isoformat(timespec="milliseconds") + "Z"
        action = "updated" if doc_id in json_by_id else "inserted"
        expected_docs[doc_id] = action, {
            **parse_json_object(json_by_id.get(doc_id)),
            **row,
        }

    def make_expected_row(doc_id: str, action: str, fields: dict) -> dict:
        count = fields.get("trade_count")
        vwap = fields.get("vwap")
        return {
            "doc_id": doc_id,
            "action": action,
            "trade_count": count if type(count) is int else None,
            "vwap": float(vwap) if type(vwap) in (int, float) else None,
            "extra_fields": ",".join(sorted(set(fields) - set(CANDLE.names))),
            "doc_json": json.dumps(fields, sort_keys=True),
        }

    actual = [
        {
            **row,
            "doc_json": json.dumps(parse_json_object(row["doc_json"]), sort_keys=True),
        }
        for row in collect_rows(upsert_candle_documents(spark, str(data_dir)))
    ]
    assert_same_rows(
        actual,
        [make_expected_row(doc_id, *state) for doc_id, state in expected_docs.items()],
    )
