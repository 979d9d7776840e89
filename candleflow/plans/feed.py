"""Queries that audit the trade feed."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.analytics import feed_health, polling
from candleflow.plans.inputs import read_clean_trades
from candleflow.sources.tables import read_table


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trade ids to backfill."""
    return feed_health.find_id_gaps(read_table(spark, data_dir, "trades"))


def trade_time_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose timestamps are out of order relative to their ids."""
    return feed_health.find_out_of_order_trades(read_clean_trades(spark, data_dir))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest latency percentiles per symbol and day."""
    return feed_health.latency_percentiles(read_clean_trades(spark, data_dir))


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and candles that each of six watermark delays would have dropped."""
    return feed_health.simulate_watermark_drops(read_clean_trades(spark, data_dir))


def log_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's log messages are correctly keyed, in one partition and in order."""
    return feed_health.audit_log_order(read_table(spark, data_dir, "trade_messages"))


def reconcile_store_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where the candle history does not match the trade archive."""
    history = read_table(spark, data_dir, "candle_history")
    return feed_health.reconcile_candles(history, read_table(spark, data_dir, "trades"))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's inactive periods of over a minute and flag feed-wide outages."""
    return feed_health.find_inactive_periods(
        read_table(spark, data_dir, "candle_history")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates by over one percent from the centered rolling median."""
    return feed_health.find_price_outliers(read_clean_trades(spark, data_dir))


def poll_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare poll requests per minute with the exchange's rate limit."""
    return polling.request_load(read_table(spark, data_dir, "trade_pages"))


def poll_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a symbol had no successful poll for longer than the watermark delay."""
    return polling.find_stalls(read_table(spark, data_dir, "trade_pages"))


def log_reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag at the saved offsets, in messages and in time."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return feed_health.consumer_lag(
        read_table(spark, data_dir, "trade_messages"), saved_offsets
    )
