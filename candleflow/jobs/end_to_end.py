"""End-to-end pipeline: ingestion, streaming candle aggregation and export."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from candleflow.defaults import DELAY_SECONDS, WINDOW_SECONDS
from candleflow.jobs.export import ExportResult, export_candles
from candleflow.jobs.ingest import cursor_table, page_quarantine, publish_pages
from candleflow.operators.documents import validate_candles
from candleflow.operators.quality import candle_rules
from candleflow.sinks.json_lines import LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sinks.trade_log import TradeLog
from candleflow.streaming.candles import CandleSinks, start_candles
from candleflow.streaming.runner import Run


def run_pipeline(
    pages: DataFrame,
    base_dir: str,
    initial_cursors: DataFrame | None = None,
    symbols: Collection[str] | None = None,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    tail: LiveTail | None = None,
) -> ExportResult:
    """Run the pipeline from raw pages to export. Each stage reads the previous stage's output.

    All state is stored under ``base_dir``, so a later call with more pages resumes incrementally.
    """
    spark = pages.sparkSession
    log = TradeLog(spark, f"{base_dir}/log")
    store = candle_store(spark, f"{base_dir}/store")
    cursors = cursor_table(spark, f"{base_dir}/cursors", initial_cursors)

    publish_pages(
        pages, log, cursors, page_quarantine(spark, f"{base_dir}/quarantine"), symbols
    )
    sinks = CandleSinks(store, tail)
    run = Run(f"{base_dir}/checkpoint")
    start_candles(
        log.stream(), sinks, run, window_seconds, delay_seconds
    ).awaitTermination()
    rules = candle_rules(window_seconds)
    return export_candles(validate_candles(store.read()), f"{base_dir}/export", rules)
