"""Continuous ingestion: publish trades as pages arrive and aggregate them into candles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candleflow.defaults import DELAY_SECONDS, WINDOW_SECONDS
from candleflow.operators.cursors import advance_cursors, filter_after_page_cursors
from candleflow.operators.pages import screen_pages, filter_usable_elements
from candleflow.schemas import CURSOR, LONG, TRADE, record
from candleflow.sinks.connectors import KafkaLog
from candleflow.sinks.trade_log import TradeLog
from candleflow.streaming.candles import (
    CandleSinks,
    start_candles,
    start_distinct_candles,
)
from candleflow.streaming.runner import Append, MicroBatchState, Run
from candleflow.workspace import cached

# Schema for a log whose messages also include their source page id.
TRADE_WITH_PAGE_ID = record(TRADE, page_id=LONG)


def start_page_ingest(
    pages: DataFrame, log: TradeLog | KafkaLog, run: Run
) -> StreamingQuery:
    """Publish each page's trades with ids above the highest id on its symbol's earlier pages.

    A symbol's first page only initializes its cursor, so the log starts with live trades. Pages
    must arrive in ``page_id`` order across batches; order within a batch does not matter.
    """
    state = MicroBatchState(run, CURSOR)

    def write_batch(batch: DataFrame, batch_id: int, append: Append) -> None:
        cursors = state.before(batch.sparkSession, batch_id)
        with cached(batch):
            append(filter_after_page_cursors(batch, cursors))
            state.save(advance_cursors(cursors, batch), batch_id)

    return run.to_segments(
        filter_usable_elements(screen_pages(pages)), log, write_batch
    )


def start_live_pipeline(
    pages: DataFrame,
    log: TradeLog | KafkaLog,
    sinks: CandleSinks,
    run: Run,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> list[StreamingQuery]:
    """Start one query to publish trades to ``log`` and another to aggregate them into candles.

    Without a trigger interval, the ingest query finishes before this returns. If the log can
    contain duplicates after a failure, as a Kafka topic can, the candle query deduplicates trades.
    """
    ingest_query = start_page_ingest(pages, log, run.stage("ingest"))
    start_aggregation = (
        start_distinct_candles if log.repeats_messages else start_candles
    )
    try:
        if run.trigger_seconds is None:
            ingest_query.awaitTermination()
        candle_query = start_aggregation(
            log.stream(), sinks, run.stage("candles"), window_seconds, delay_seconds
        )
    except BaseException:
        ingest_query.stop()
        raise
    return [ingest_query, candle_query]
