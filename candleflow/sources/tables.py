"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candleflow import schemas

TABLES = {
    "trade_pages": schemas.PAGE,
    "trade_messages": schemas.MESSAGE,
    "trades": schemas.TRADE,
    "candle_history": schemas.CANDLE,
    "candle_batches": schemas.CANDLE_BATCH,
    "candle_docs": schemas.DOCUMENT,
    "markets": schemas.MARKET,
    "watchlists": schemas.WATCHLIST,
    "ingest_cursors": schemas.CURSOR,
    "saved_offsets": schemas.READER_POSITION,
}

# Optional session config: the number of partitions to shuffle raw JSON tables into before parsing.
PARSE_TASKS = "spark.candleflow.parseTasks"
_JSON_TABLES = ("trade_pages", "trade_messages", "candle_docs")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return _repartition_for_parsing(
        spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet"), name
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the named table: existing files in one batch, then new files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return _repartition_for_parsing(
        stream_files(spark, f"{escaped_dir}/{{{name}.parquet}}", TABLES[name]), name
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_size: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first, up to ``batch_size`` files per batch."""
    options = {"maxFilesPerTrigger": batch_size} if batch_size else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _repartition_for_parsing(df: DataFrame, name: str) -> DataFrame:
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS, None)
    return (
        df.repartition(int(num_partitions))
        if num_partitions and name in _JSON_TABLES
        else df
    )
