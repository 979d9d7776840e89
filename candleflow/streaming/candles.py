"""Streaming aggregation of the trade log into candles, written to a store and a live tail."""

import logging
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.defaults import DELAY_SECONDS, WINDOW_SECONDS
from candleflow.functions.numbers import floor_to
from candleflow.functions.times import MILLIS_PER_SECOND
from candleflow.operators.candles import build_candles
from candleflow.operators.messages import decode_trades_with_id, decode_valid_messages
from candleflow.operators.trades import TRADE_KEY, with_event_time
from candleflow.schemas import DOUBLE, LOG_POSITION, LONG, STRING, record
from candleflow.sinks.json_lines import LiveTail
from candleflow.streaming.runner import MicroBatchState, Run
from candleflow.workspace import cached

_TRADE_COPY = record(
    LOG_POSITION,
    symbol=STRING,
    trade_id=LONG,
    price=DOUBLE,
    qty=DOUBLE,
    quote_qty=DOUBLE,
    trade_time=LONG,
)
_BUFFERED_TRADE = record(_TRADE_COPY, latest=LONG)

# Larger than the number of progress reports that Spark retains.
_MAX_TRACKED_BATCHES = 1_000

logger = logging.getLogger(__name__)


class CandleStore(Protocol):
    """A sink that upserts candles keyed by symbol and window start."""

    def upsert(self, candles: DataFrame, /) -> None:
        """Insert or replace ``candles``."""


@dataclass(frozen=True)
class CandleSinks:
    """Sinks for finalized candles. The store is the source of truth, written before the tail.

    ``written`` maps each recent batch id to its window count (``windows``) and its latest window
    end in epoch milliseconds (``newest``).
    """

    store: CandleStore
    tail: LiveTail | None = None
    written: dict[int, Row] = field(default_factory=dict, init=False)

    def write(self, candles: DataFrame, batch_id: int) -> None:
        """Compute a batch once and write it to each sink. An empty batch writes nothing."""
        with cached(candles):
            stat_exprs = (
                "count(*) AS windows",
                "max(unix_millis(window_end)) AS newest",
            )
            batch_stats = candles.selectExpr(*stat_exprs).first()
            if batch_stats.windows:
                self.store.upsert(candles)
                if self.tail:
                    self.tail.add(candles)
        self.written[batch_id] = batch_stats
        self.written.pop(batch_id - _MAX_TRACKED_BATCHES, None)
        logger.info("%d windows written in batch %d", batch_stats.windows, batch_id)


def windowed_candles(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Aggregate a stream of decoded messages into candles.

    A window is finalized once any symbol has traded ``delay_seconds`` past its end. Trades that
    arrive later are dropped; ``start_late_trades`` captures them.
    """
    watermarked = trades.withWatermark("event_time", f"{delay_seconds} seconds")
    return build_candles(watermarked, window_seconds, LOG_POSITION.names)


def start_candles(
    messages: DataFrame,
    sinks: CandleSinks,
    run: Run,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    strict: bool = False,
    provisional: bool = False,
) -> StreamingQuery:
    """Aggregate a stream of log messages into candles, without deduplication.

    Any message with a trade id and a plausible timestamp is included, even if other fields are
    malformed. With ``strict``, only fully valid messages are included.

    Each candle is written once, when it is finalized. With ``provisional``, it is written on its
    first trade and on every update, so readers do not have to wait for the watermark.
    """
    trades = (
        decode_valid_messages(messages) if strict else decode_trades_with_id(messages)
    )
    candles = windowed_candles(trades, window_seconds, delay_seconds)
    return run.for_each_batch(
        candles, sinks.write, "update" if provisional else "append"
    )


def start_distinct_candles(
    messages: DataFrame,
    sinks: CandleSinks,
    run: Run,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Aggregate valid messages into candles, deduplicating to each trade's first message.

    Spark's streaming deduplication keeps an arbitrary duplicate and drops trades behind the
    watermark even while their window is open. This query therefore buffers trades for open windows
    in its own state, and retains each for another ``delay_seconds`` after its window closes.
    """
    state = MicroBatchState(run, _BUFFERED_TRADE)
    delay_millis = delay_seconds * MILLIS_PER_SECOND
    window_millis = window_seconds * MILLIS_PER_SECOND

    def window_end(millis_col: str) -> Column:
        return floor_to(F.col(millis_col), window_millis) + window_millis

    def compute_watermark(trades: DataFrame) -> int:
        return (trades.agg(F.max("latest")).first()[0] or 0) - delay_millis

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        buffered = state.before(batch.sparkSession, batch_id)
        was_open = window_end("trade_time") > compute_watermark(buffered)
        # Deduplication priority: on-time rows in closed windows (0), then rows in open windows (1),
        # then late rows (2).
        existing = buffered.withColumn("rank", was_open.cast("int"))
        incoming = batch.select(
            *_TRADE_COPY.names, "trade_time", F.when(was_open, 1).otherwise(2)
        )
        with cached(_deduplicate_copies(existing.union(incoming))) as trades:
            watermark = compute_watermark(trades)
            finalized = trades.filter(
                was_open & (window_end("trade_time") <= watermark)
            )
            sinks.write(
                build_candles(with_event_time(finalized), window_seconds), batch_id
            )
            state.save(
                trades.filter(window_end("latest") > watermark - delay_millis), batch_id
            )

    trades = decode_valid_messages(messages).withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )
    return run.for_each_batch(trades.select(*_TRADE_COPY.names), write_batch)


def _deduplicate_copies(trades: DataFrame) -> DataFrame:
    """Keep each trade's first row by ``rank`` and log position, with its maximum ``latest``."""
    value_cols = [name for name in _TRADE_COPY.names if name not in TRADE_KEY]
    deduplicated = trades.groupBy(*TRADE_KEY).agg(
        F.min(F.struct("rank", *value_cols)).alias("first"),
        F.max("latest").alias("latest"),
    )
    return deduplicated.select(*TRADE_KEY, "first.*", "latest")
