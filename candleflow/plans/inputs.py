"""Cleaned trade and candle inputs shared by most analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators.candles import filter_usable_candles
from candleflow.operators.trades import clean_trades
from candleflow.sources.tables import read_table


def read_clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated trades from the archive."""
    return clean_trades(read_table(spark, data_dir, "trades"))


def read_usable_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candles with finite, positive prices and volumes from the history."""
    return filter_usable_candles(read_table(spark, data_dir, "candle_history"))
