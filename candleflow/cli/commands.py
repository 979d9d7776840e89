"""Batch job subcommands. Commands that validate data return an exit status."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleflow import files
from candleflow.jobs import ingest, store
from candleflow.jobs.end_to_end import run_pipeline
from candleflow.jobs.export import (
    ExportResult,
    QualityGateResult,
    export_candles,
    run_quality_gate,
)
from candleflow.operators.documents import validate_candles, validate_documents
from candleflow.operators.quality import Rule, candle_rules
from candleflow.operators.reports import register_view
from candleflow.operators.watchlists import parse_symbols
from candleflow.plans.catalog import named_queries
from candleflow.schemas import CURSOR, DOCUMENT, PAGE, TRADE
from candleflow.sinks.connectors import KafkaLog
from candleflow.sinks.exports import read_by_symbol
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import KeyedTable, candle_store
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.connectors import read_mongo_candles
from candleflow.streaming.log_consumers import LATE_TRADE, read_archive

_MAX_DISPLAY_ROWS = 50


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish new trades from landed pages to a trade log."""
    published = ingest.publish_pages(
        _read_pages(spark, options),
        TradeLog(spark, options.log, options.log_partitions),
        _open_cursor_table(spark, options),
        ingest.page_quarantine(
            spark, options.quarantine or f"{options.log}/quarantine"
        ),
        parse_symbols(spark, options.symbols),
        _build_forwarder(spark, options),
    )
    print(f"{published.count()} trades published")


def poll(spark: SparkSession, options: Namespace) -> None:
    """Run one bounded poll cycle over landed pages and show which symbols still have a backlog."""
    report = ingest.poll_once(
        _read_pages(spark, options),
        ingest.cycle_table(spark, options.trades),
        _open_cursor_table(spark, options),
        options.cycle_trades,
        _build_forwarder(spark, options),
        parse_symbols(spark, options.symbols),
    )
    _show(report.orderBy(F.desc("sent"), "symbol"))


def gate(spark: SparkSession, options: Namespace) -> int:
    """Validate stored candles against the schema and constraints; exit with 1 on failure."""
    return _show_quality_result(
        run_quality_gate(_read_checked_candles(spark, options), _build_rules(options))
    )


def export(spark: SparkSession, options: Namespace) -> int:
    """Validate stored candles, export to Parquet and CSV, and report; exit with the gate's status."""
    validated_candles = _read_checked_candles(spark, options)
    rules = _build_rules(options)
    return _show_export(
        export_candles(
            validated_candles,
            options.output,
            rules,
            options.strict,
            options.block_on_failure,
        )
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute all candles from a trade archive and upsert them into a store."""
    store.backfill(
        _read_parquet(spark, options.trades, TRADE),
        _open_candle_store(spark, options),
        options.window,
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute only the candles affected by archived trades newer than the cursors."""
    archive = _read_parquet(spark, options.trades, TRADE)
    target = _open_candle_store(spark, options)
    refreshed = store.refresh(
        archive, target, _open_cursor_table(spark, options), options.window
    )
    print(f"{refreshed.count()} candles refreshed")


def repair(spark: SparkSession, options: Namespace) -> None:
    """Use an archived log to recompute and upsert candles that are missing late trades."""
    for path in (options.archive, options.late, options.store):
        files.require_exists(spark, path)
    archived_trades = read_archive(spark, options.archive).accepted
    late_trades = SegmentedTable(spark, options.late, LATE_TRADE).read()
    store.repair_late(
        archived_trades, late_trades, candle_store(spark, options.store), options.window
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a store's closed daily or hourly partitions and list the superseded folders."""
    files.require_exists(spark, options.store)
    table = candle_store(spark, options.store)
    if (
        table.partitions()
        and "last_batch_id" in spark.read.parquet(options.store).columns
    ):
        table = store.batched_store(spark, options.store)
    compacted = store.compact_closed_partitions(table)
    print(f"{len(compacted)} partitions compacted", *table.superseded(), sep="\n")


def end_to_end(spark: SparkSession, options: Namespace) -> int:
    """Run ingestion, the candle stream and the export in sequence, with all state in one folder."""
    result = run_pipeline(
        _read_pages(spark, options),
        options.output,
        _read_initial_cursors(spark, options),
        parse_symbols(spark, options.symbols),
        options.window,
        options.delay,
        LiveTail(spark, options.tail, options.tail_size) if options.tail else None,
    )
    return _show_export(result)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against an export, registered as the view trade_ohlc."""
    register_view(read_by_symbol(spark, options.export))
    _show(spark.sql(options.statement))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data folder and show or write the result."""
    query_fn = named_queries()[options.name]
    if "save_to" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, save_to=options.save_to)
    result = query_fn(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read_parquet(spark, options.pages, PAGE)


def _build_forwarder(
    spark: SparkSession, options: Namespace
) -> ingest.Forwarder | None:
    return KafkaLog(spark, *options.kafka).send if options.kafka else None


def _read_initial_cursors(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        _read_parquet(spark, options.initial_cursors, CURSOR)
        if options.initial_cursors
        else None
    )


def _open_cursor_table(spark: SparkSession, options: Namespace) -> Snapshots:
    return ingest.cursor_table(
        spark, options.cursors, _read_initial_cursors(spark, options)
    )


def _open_candle_store(spark: SparkSession, options: Namespace) -> KeyedTable:
    return candle_store(spark, options.store, hourly=options.hourly)


def _build_rules(options: Namespace) -> list[Rule]:
    return candle_rules(options.window, dict(options.rule or []))


def _read_checked_candles(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.documents:
        return validate_documents(_read_parquet(spark, options.documents, DOCUMENT))
    if options.mongo:
        return validate_candles(read_mongo_candles(spark, *options.mongo))
    files.require_exists(spark, options.store)
    return validate_candles(candle_store(spark, options.store).read())


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_quality_result(result: QualityGateResult) -> int:
    print(
        f"{result.documents} documents: {result.misfits} misfits, "
        f"{result.violations} violations in {result.bad_candles} candles"
    )
    for label, violations in result.by_rule.items():
        print(f"{violations:>10}  {label}")
    return result.exit_status


def _show_export(result: ExportResult) -> int:
    if result.written:
        _show(result.summary.orderBy("activity_rank"))
        _show(result.most_volatile.orderBy("volatility_rank"))
    else:
        print("no export was written")
    return _show_quality_result(result.verdict)
