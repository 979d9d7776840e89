"""Tests for the structured export and quarantine jobs. Invalid documents and messages are synthetic."""

import pytest

from candleflow.jobs.end_to_end import run_pipeline
from candleflow.jobs.export import export_candles
from candleflow.jobs.quarantine import (
    SchemaMismatchError,
    split_candles,
    split_documents,
    split_messages,
)
from candleflow.operators.documents import (
    validate_candles,
    validate_documents,
    misfits,
    profile_fields,
)
from candleflow.schemas import CANDLE, DOCUMENT, MESSAGE, PAGE, TRADE
from candleflow.sinks.exports import read_by_symbol, read_csv
from tests.building import (
    make_candle,
    make_document,
    make_api_trade,
    make_dataframe,
    make_message,
    make_page,
    trade,
)
from tests.comparing import assert_same_rows, collect_rows, values

VALID_DOCUMENT = make_document("good", make_candle("007", 0))
RULE_VIOLATION_DOCUMENT = make_document("violating", make_candle("AAA", 0, high=1.0))
SCHEMA_MISMATCH_DOCUMENT = make_document(
    "misfit", make_candle("AAA", 5, vwap="100", low=None)
)


def export(spark, output_dir, *documents, **options):
    validated_df = validate_documents(make_dataframe(spark, DOCUMENT, documents))
    return export_candles(validated_df, str(output_dir), **options)


def test_valid_documents_pass_quality_gate(spark, tmp_path):
    result = export(spark, tmp_path, VALID_DOCUMENT)
    assert (result.written, result.verdict.exit_status) == (True, 0)
    assert values(spark.sql("SELECT * FROM trade_ohlc"), "symbol") == ["007"]
    assert values(result.summary, "symbol", "windows") == [("007", 1)]
    assert values(result.most_volatile, "volatility_rank", "price_change_pct") == [
        (1, 0.0)
    ]


def test_invalid_documents_fail_gate_but_are_exported_or_quarantined(spark, tmp_path):
    first_run_rows = collect_rows(
        export(
            spark,
            tmp_path,
            VALID_DOCUMENT,
            RULE_VIOLATION_DOCUMENT,
            SCHEMA_MISMATCH_DOCUMENT,
        ).candles
    )
    result = export(
        spark,
        tmp_path,
        VALID_DOCUMENT,
        RULE_VIOLATION_DOCUMENT,
        SCHEMA_MISMATCH_DOCUMENT,
    )
    verdict = result.verdict
    assert (verdict.documents, verdict.misfits, verdict.bad_candles) == (3, 1, 1)
    assert (
        verdict.violations,
        verdict.by_rule["high >= low"],
        verdict.exit_status,
    ) == (4, 1, 1)
    assert values(result.candles, "symbol") == ["007", "AAA"]
    assert_same_rows(result.candles, first_run_rows)
    assert_same_rows(read_csv(spark, str(tmp_path)), first_run_rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "misfits.parquet"))
    assert values(quarantined_df, *quarantined_df.columns) == [
        ("misfit", "low", "vwap", SCHEMA_MISMATCH_DOCUMENT["doc_json"])
    ]


def test_empty_input_fails_and_writes_nothing(spark, tmp_path):
    result = export(spark, tmp_path)
    assert (result.written, result.verdict.exit_status) == (False, 1)
    assert not list(tmp_path.iterdir())


def test_strict_mode_aborts_before_writing(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="misfit.*low.*vwap"):
        export(spark, tmp_path, VALID_DOCUMENT, SCHEMA_MISMATCH_DOCUMENT, strict=True)
    with pytest.raises(SchemaMismatchError):
        split_documents(
            make_dataframe(spark, DOCUMENT, [VALID_DOCUMENT, SCHEMA_MISMATCH_DOCUMENT]),
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_blocked_export_preserves_previous_output(spark, tmp_path):
    export(spark, tmp_path, VALID_DOCUMENT, block_on_failure=True)
    assert not export(
        spark, tmp_path, RULE_VIOLATION_DOCUMENT, block_on_failure=True
    ).written
    assert values(read_by_symbol(spark, str(tmp_path)), "symbol") == ["007"]


def test_nulls_in_typed_store_are_schema_mismatches(spark):
    rows = [make_candle("AAA", 0), make_candle(None, 5, vwap=None), make_candle("", 5)]
    mismatches_df = misfits(validate_candles(make_dataframe(spark, CANDLE, rows)))
    field_errors = values(mismatches_df, "missing_fields", "mistyped_fields")
    assert field_errors == [("", "symbol"), ("symbol,vwap", "")]


def test_field_profile_counts_duplicate_keys_once(spark):
    profile_df = profile_fields(
        make_dataframe(spark, DOCUMENT, [make_document("d", '{"a":1,"b":2.0,"a":"x"}')])
    )
    counts = values(profile_df, "field", "json_type", "documents")
    assert counts == [("a", "text", 1), ("b", "number", 1)]


def test_documents_are_parsed_or_quarantined_as_raw_json(spark, tmp_path):
    split = split_documents(
        make_dataframe(spark, DOCUMENT, [VALID_DOCUMENT, SCHEMA_MISMATCH_DOCUMENT]),
        str(tmp_path),
    )
    assert_same_rows(split.accepted.select(*CANDLE.names), [make_candle("007", 0)])
    assert_same_rows(split.rejected.select(*DOCUMENT.names), [SCHEMA_MISMATCH_DOCUMENT])


def test_invalid_candles_are_quarantined_with_all_columns(spark, tmp_path):
    valid_candle = make_candle("AAA", 0)
    invalid_candle = make_candle("AAA", 5, volume=0.0)
    split = split_candles(
        make_dataframe(spark, CANDLE, [valid_candle, invalid_candle]), str(tmp_path)
    )
    assert_same_rows(split.accepted, [valid_candle])
    assert_same_rows(
        split.rejected, [{**invalid_candle, "failed_rules": "volume", "violations": 1}]
    )


def test_rejected_messages_preserve_raw_bytes(spark, tmp_path):
    rows = [make_message(0, trade("AAA", 1)), make_message(1, b"\xc3(\x00")]
    split = split_messages(make_dataframe(spark, MESSAGE, rows), str(tmp_path))
    assert_same_rows(split.accepted.select(*TRADE.names), [trade("AAA", 1)])
    assert values(split.rejected, "reason", "msg_value") == [
        ("not_object", b"\xc3(\x00")
    ]


def test_pipeline_processes_new_pages_incrementally(spark, tmp_path):
    pages, summaries = [], []
    polls = [
        [make_api_trade(1, 0)],
        [make_api_trade(2, 1), make_api_trade(3, 16)],
        [make_api_trade(4, 17), make_api_trade(5, 60)],
    ]
    for trades in polls:
        pages.append(make_page(len(pages), "AAA", trades))
        result = run_pipeline(make_dataframe(spark, PAGE, pages), str(tmp_path))
        summaries.append(values(result.summary, "windows", "trades"))
    assert summaries == [[], [(1, 1)], [(2, 3)]]
