"""Queries that build candles and write them to stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.times import utc_date
from candleflow.jobs import store as jobs
from candleflow.jobs.ingest import cursor_table
from candleflow.operators.candles import build_candles, with_price_change
from candleflow.operators.documents import describe_documents
from candleflow.operators.trades import clean_trades
from candleflow.sinks.json_lines import BatchFeed, LiveTail
from candleflow.sinks.keyed_table import candle_store
from candleflow.sizing import parallelism
from candleflow.sources.tables import read_table
from candleflow.workspace import new_folder


def candles_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-second candles with VWAP and price change from the cleaned trade archive."""
    return with_price_change(
        build_candles(clean_trades(read_table(spark, data_dir, "trades")))
    )


def backfill_candle_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a store, backfill it from the trade archive, and return its rows."""
    store = candle_store(spark, new_folder(spark, "store"))
    store.upsert(read_table(spark, data_dir, "candle_history"))
    jobs.backfill(read_table(spark, data_dir, "trades"), store)
    return store.read()


def refresh_candles_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store only the candles affected by trades after the ingest cursors."""
    folder = new_folder(spark, "refresh")
    return jobs.refresh(
        read_table(spark, data_dir, "trades"),
        candle_store(spark, f"{folder}/store"),
        cursor_table(
            spark, f"{folder}/cursors", read_table(spark, data_dir, "ingest_cursors")
        ),
    )


def upsert_candle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the emitted batches into the stored history, replay them, and return the result."""
    store = jobs.batched_store(spark, new_folder(spark, "store"))
    batches = read_table(spark, data_dir, "candle_batches")
    jobs.load_history(read_table(spark, data_dir, "candle_history"), store)
    jobs.apply_batches(batches, store)
    jobs.apply_batches(batches, store)
    return store.read().drop("first_batch_id")


def compact_candle_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batches as many files, compact closed date partitions, and return daily stats."""
    store = jobs.batched_store(spark, new_folder(spark, "store"))
    batches = read_table(spark, data_dir, "candle_batches")
    jobs.apply_batches(batches.repartition(parallelism(spark), "batch_id"), store)
    # The stats are evaluated lazily, but read the layers that were active at the time of the call.
    stats_before = jobs.get_store_stats(store).alias("before")
    compacted_dates = jobs.compact_closed_partitions(store)
    stats_after = jobs.get_store_stats(store).alias("after")

    by_date = store.read().groupBy(utc_date("window_start").alias("candle_date"))
    daily_totals = by_date.agg(
        F.count("*").alias("candles"), F.sum("trade_count").alias("trades")
    )
    return (
        daily_totals.join(stats_before, "candle_date")
        .join(stats_after, "candle_date")
        .select(
            "candle_date",
            F.col("candle_date")
            .cast("string")
            .isin(compacted_dates)
            .alias("compacted"),
            F.col("before.rows").alias("rows_before"),
            F.col("after.rows").alias("rows_after"),
            "candles",
            "trades",
            F.col("before.files").alias("files_before"),
            F.col("after.files").alias("files_after"),
        )
    )


def upsert_candle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the emitted batches into the document store, preserving fields they do not set."""
    folder = new_folder(spark, "documents")
    store = jobs.document_store(spark, f"{folder}/store")
    batches = read_table(spark, data_dir, "candle_batches")
    jobs.load_documents(read_table(spark, data_dir, "candle_docs"), store)
    jobs.merge_documents(batches, store, f"{folder}/quarantine")
    summary = describe_documents(store.read())
    return summary.select(
        "doc_id", "action", "trade_count", "vwap", "extra_fields", "doc_json"
    )


def fan_out_candle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emitted batches to a store and a JSON Lines feed, and return per-batch stats."""
    folder = new_folder(spark, "fan-out")
    return jobs.deliver_batches(
        read_table(spark, data_dir, "candle_batches"),
        jobs.batched_store(spark, f"{folder}/store"),
        BatchFeed(spark, f"{folder}/feed"),
    )


def live_tail_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest 10,000 candles as JSON Lines and read them back."""
    tail = LiveTail(spark, new_folder(spark, "tail"))
    tail.replace(read_table(spark, data_dir, "candle_history"))
    return tail.read()
