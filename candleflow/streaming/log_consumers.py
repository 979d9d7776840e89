"""Trade log consumers: full archiving, resuming from saved offsets, and late trade capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow import files
from candleflow.defaults import DELAY_SECONDS, WINDOW_SECONDS
from candleflow.functions.times import (
    MILLIS_PER_SECOND,
    add_seconds,
    period_start,
    utc_date,
)
from candleflow.jobs.quarantine import Split, validate_messages
from candleflow.operators.messages import decode_valid_messages
from candleflow.schemas import LOG_POSITION, LONG, MESSAGE, TIMESTAMP, TRADE, record
from candleflow.session import empty_dataframe
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.streaming.runner import Append, MicroBatchState, Run
from candleflow.workspace import cached

LATE_TRADE = record(LOG_POSITION, TRADE, window_start=TIMESTAMP, watermark=TIMESTAMP)


def start_archive(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Archive every message exactly once, partitioned by verdict and date.

    Valid messages are stored as typed trades under their trade date. Invalid messages keep their
    raw bytes and are stored under their publish date.
    """
    return run.to_parquet(_to_archive_rows(messages), path, "verdict", "trade_date")


def read_archive(spark: SparkSession, path: str) -> Split:
    """Read the trades and rejected messages committed by :func:`start_archive`."""
    empty_df = _to_archive_rows(empty_dataframe(spark, MESSAGE))
    path_exists = files.exists(spark, path)
    return Split.of(
        spark.read.schema(empty_df.schema).parquet(path) if path_exists else empty_df
    )


def summarize_archive(archived: DataFrame) -> DataFrame:
    """Compute message count, distinct trade count, volume and id range per date and symbol."""
    return archived.groupBy("trade_date", "symbol").agg(
        F.count("*").alias("messages"),
        F.count_distinct("trade_id").alias("distinct_trades"),
        F.sum("qty").alias("volume"),
        F.min("trade_id").alias("first_trade_id"),
        F.max("trade_id").alias("last_trade_id"),
    )


def consume_log(
    messages: DataFrame, table: SegmentedTable, offset_store: Snapshots, checkpoint: str
) -> DataFrame:
    """Copy available messages starting at the saved offsets, then commit the new offsets.

    A partition with no saved offset starts at its earliest message. Missing offsets do not raise
    an error; the returned report counts them per partition as ``lost_offsets``. That count assumes
    consecutive offsets, as in a broker's log.
    """
    saved_offsets, version = offset_store.latest()
    start_offsets = saved_offsets.selectExpr("log_partition", "next_offset AS start")
    # There is only one offset per log partition. Inline them as literals for predicate pushdown.
    predicates = [
        f"(log_partition != {p} OR log_offset >= {n})"
        for p, n in start_offsets.dropna().collect()
    ]
    unread = messages.filter(" AND ".join(["true", *predicates]))
    Run(checkpoint).to_segments(
        unread, table, lambda df, _, append: append(df)
    ).awaitTermination()

    batch_ids = table.numbers(above=version)
    partition_stats = (
        table.read(batch_ids)
        .groupBy("log_partition")
        .agg(
            F.count("*").alias("consumed"),
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("end"),
        )
    )
    report = partition_stats.join(start_offsets, "log_partition", "full").selectExpr(
        "log_partition",
        "coalesce(consumed, 0) AS consumed",
        "first_offset",
        "coalesce(end, start) AS next_offset",
        "coalesce(end - coalesce(start, first_offset) - consumed, 0) AS lost_offsets",
    )
    if batch_ids:
        offset_store.save(report, batch_ids[-1])
    return report


def start_late_trades(
    messages: DataFrame,
    table: SegmentedTable,
    run: Run,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Capture valid trades whose window was already closed by an earlier batch.

    Spark drops late rows without exposing them, so this query tracks the same watermark itself.
    """
    state = MicroBatchState(run, record(trade_time=LONG))

    def write_batch(batch: DataFrame, batch_id: int, append: Append) -> None:
        previous_state = state.before(batch.sparkSession, batch_id)
        max_trade_time = F.lit((previous_state.first() or [None])[0]).cast("long")
        time_cols = {
            "window_start": period_start(
                F.timestamp_millis("trade_time"), window_seconds
            ),
            "watermark": F.timestamp_millis(
                max_trade_time - delay_seconds * MILLIS_PER_SECOND
            ),
        }
        is_late = add_seconds("window_start", window_seconds) <= F.col("watermark")
        with cached(batch):
            append(batch.withColumns(time_cols).filter(is_late))
            trade_times = previous_state.unionByName(batch.select("trade_time"))
            state.save(
                trade_times.agg(F.max("trade_time").alias("trade_time")), batch_id
            )

    trades = decode_valid_messages(messages).select(*LOG_POSITION.names, *TRADE.names)
    return run.to_segments(trades, table, write_batch)


def _to_archive_rows(messages: DataFrame) -> DataFrame:
    valid_trade_time = F.when(
        F.col("reason").isNull(), F.timestamp_millis("trade_time")
    )
    partition_date = utc_date(F.coalesce(valid_trade_time, "log_time"))
    return validate_messages(messages).withColumn("trade_date", partition_date)
