"""Live tables for monitoring the market and the feed: ticker, price alerts and candle quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candleflow.functions.numbers import deviates_from_one
from candleflow.functions.times import utc_date
from candleflow.operators.candles import close_sort_key, trade_total_aggregates
from candleflow.operators.messages import decode_valid_messages
from candleflow.operators.quality import Rule, candle_rules, count_hourly_violations
from candleflow.operators.series import Series
from candleflow.schemas import (
    CANDLE_BATCH,
    CANDLE_BATCH_KEY,
    DOUBLE,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from candleflow.sinks.keyed_table import KeyedTable, utc_hour
from candleflow.sinks.segments import SegmentedTable
from candleflow.streaming.runner import Append, MicroBatchState, Run
from candleflow.workspace import cached

_TICK = record(LOG_POSITION, symbol=STRING, trade_id=LONG, price=DOUBLE)
PRICE_JUMP = record(
    _TICK, previous_trade_id=LONG, previous_price=DOUBLE, price_ratio=DOUBLE
)

_TICKER = record(
    symbol=STRING,
    last_trade_id=LONG,
    last_price=DOUBLE,
    last_trade_time=TIMESTAMP,
    trade_count=LONG,
    volume=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
)
_TICKER_BUCKETS = 4
# Ticker partitions are never finalized, so the query compacts them, by default every five minutes.
_TICKER_COMPACTION_BATCHES = 60

_RULE_COUNT = record(
    hour_start=TIMESTAMP, rule=STRING, checked=LONG, violations=LONG, undecided=LONG
)


def ticker_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_ticker`, with one row per symbol."""
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(_TICKER_BUCKETS))
    return KeyedTable(spark, path, _TICKER, ("symbol",), "bucket", bucket)


def start_ticker(messages: DataFrame, table: KeyedTable, run: Run) -> StreamingQuery:
    """Continuously upsert each symbol's last trade and running totals.

    The last trade is the one with the highest id, so a late-arriving older trade never replaces it.
    """
    last_trade = F.max_by(
        F.struct(
            F.col("trade_id").alias("last_trade_id"),
            F.col("price").alias("last_price"),
            F.col("event_time").alias("last_trade_time"),
        ),
        close_sort_key(LOG_POSITION.names),
    )
    totals = (
        decode_valid_messages(messages)
        .groupBy("symbol")
        .agg(last_trade.alias("last"), *trade_total_aggregates())
    )
    updates = totals.select("*", "last.*").select(*_TICKER.names)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)
        if (batch_id + 1) % _TICKER_COMPACTION_BATCHES == 0:
            table.compact()

    return run.for_each_batch(updates, write_batch, mode="update")


def detect_price_jumps(ticks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return ticks whose relative price change from the previous trade exceeds ``tolerance``.

    Ticks are ordered by offset within each log partition and symbol. Only ticks with a higher id
    than all preceding ones are considered, so duplicate and out-of-order trades raise no alert.
    """
    series = Series.by_counter(ticks, ("log_partition", "symbol"), "log_offset")
    previous = F.col("previous")
    return (
        series.max_before(_tick_rank(), "previous")
        .filter(F.col("trade_id") > previous["trade_id"])
        .select(
            *_TICK.names,
            previous["trade_id"].alias("previous_trade_id"),
            previous["price"].alias("previous_price"),
            (F.col("price") / previous["price"]).alias("price_ratio"),
        )
        .filter(deviates_from_one(F.col("price_ratio"), tolerance))
    )


def start_jump_alerts(
    messages: DataFrame, table: SegmentedTable, run: Run, tolerance: float = 0.01
) -> StreamingQuery:
    """Append alerts from :func:`detect_price_jumps`. Each log partition must be in offset order."""
    state = MicroBatchState(run, _TICK)

    def write_batch(batch: DataFrame, batch_id: int, append: Append) -> None:
        with cached(batch):
            ticks = batch.unionByName(state.before(batch.sparkSession, batch_id))
            append(detect_price_jumps(ticks, tolerance))
            last_ticks = ticks.groupBy("log_partition", "symbol").agg(
                F.max(_tick_rank()).alias("last")
            )
            state.save(last_ticks.select("*", "last.*"), batch_id)

    return run.to_segments(
        decode_valid_messages(messages).select(*_TICK.names), table, write_batch
    )


def rule_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_quality_monitor`, keyed by hour and rule."""
    key_cols = ("hour_start", "rule")
    return KeyedTable(spark, path, _RULE_COUNT, key_cols, "day", utc_date("hour_start"))


def start_quality_monitor(
    batches: DataFrame, table: KeyedTable, run: Run, rules: Sequence[Rule] | None = None
) -> StreamingQuery:
    """Maintain ``count_hourly_violations`` results for a stream of emitted candle batches.

    Replayed rows are deduplicated no matter how late they arrive. Spark's deduplication would need
    unbounded state, so seen keys are stored in an hour-partitioned table in the checkpoint instead.
    Each micro-batch validates only its new rows and adds their counts to the running totals.
    """

    def hourly_state_table(
        name: str, schema: StructType, key_cols: Sequence[str], time_col: str
    ) -> KeyedTable:
        path = f"{run.checkpoint}/{name}"
        state_schema = record(schema, micro_batch=LONG)
        return KeyedTable(
            batches.sparkSession,
            path,
            state_schema,
            key_cols,
            "hour",
            utc_hour(time_col),
        )

    key_schema = StructType([CANDLE_BATCH[name] for name in CANDLE_BATCH_KEY])
    seen_keys = hourly_state_table("seen", key_schema, CANDLE_BATCH_KEY, "window_start")
    batch_counts = hourly_state_table(
        "added", _RULE_COUNT, (*table.key, "micro_batch"), "hour_start"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in _RULE_COUNT.names if name not in table.key
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        with cached(batch.distinct()) as distinct_rows:
            hours = seen_keys.partitions_of(distinct_rows)
            previous_keys = seen_keys.versions(hours).filter(
                F.col("micro_batch") < batch_id
            )
            join_condition = [
                distinct_rows[name].eqNullSafe(previous_keys[name])
                for name in CANDLE_BATCH_KEY
            ]
            new_rows = distinct_rows.join(previous_keys, join_condition, "anti")
            counts = count_hourly_violations(new_rows, rules or candle_rules())
            batch_counts.upsert(counts.withColumn("micro_batch", batch_id_col))
            seen_keys.upsert(new_rows.withColumn("micro_batch", batch_id_col))
        table.upsert(batch_counts.read(hours).groupBy(*table.key).agg(*sum_exprs))

    return run.for_each_batch(batches, write_batch)


def _tick_rank() -> Column:
    """Build a sort key whose maximum is the highest trade id, breaking ties by lowest offset."""
    inverted_offset = F.bitwise_not("log_offset").alias("earliness")
    return F.struct("trade_id", inverted_offset, "log_offset", "price")
