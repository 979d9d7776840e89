"""JSON Lines sinks for monitoring: a bounded live tail and a feed of complete batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow import files
from candleflow.defaults import TAIL_CANDLES
from candleflow.functions.json_values import to_json_text
from candleflow.functions.numbers import floor_to
from candleflow.functions.times import utc_text
from candleflow.operators.joins import upsert_by_key
from candleflow.operators.reports import newest, get_latest_history_candles
from candleflow.schemas import CANDLE, CANDLE_BATCH, CANDLE_BATCH_KEY, CANDLE_KEY
from candleflow.session import empty_dataframe
from candleflow.sinks.exports import TIMESTAMP_OPTIONS
from candleflow.sinks.keyed_table import KeyedTable

# An hour of five-second batches.
_FEED_BATCHES_PER_FOLDER = 720


@dataclass(frozen=True)
class LiveTail:
    """A single JSON Lines file under ``path`` with the latest ``size`` candles, oldest first."""

    spark: SparkSession
    path: str
    size: int = TAIL_CANDLES

    def read(self) -> DataFrame:
        """Read the candles in the tail. Timestamps are truncated to seconds."""
        tail_dir = f"{self.path}/tail=newest"
        if not files.exists(self.spark, tail_dir):
            return empty_dataframe(self.spark, CANDLE)
        return (
            self.spark.read.schema(CANDLE).options(**TIMESTAMP_OPTIONS).json(tail_dir)
        )

    def replace(self, history: DataFrame) -> None:
        """Overwrite the tail with the latest candles in ``history``."""
        with files.staged(self.spark, f"{self.path}/tail=newest") as staging:
            _to_json_lines(get_latest_history_candles(history, self.size)).write.text(
                staging
            )

    def add(self, candles: DataFrame) -> None:
        """Upsert ``candles`` by symbol and window start, retaining only the latest ``size``."""
        merged = upsert_by_key(
            self.read(), get_latest_history_candles(candles, self.size), CANDLE_KEY
        )
        # Dynamic partition overwrite keeps the old tail readable until the new one is written.
        lines = _to_json_lines(newest(merged, self.size)).withColumn(
            "tail", F.lit("newest")
        )
        writer = lines.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "tail"
        )
        writer.mode("overwrite").text(self.path)


class BatchFeed:
    """A JSON Lines feed of every delivered candle with its ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            CANDLE_BATCH,
            CANDLE_BATCH_KEY,
            partition_name="from_batch",
            partition=floor_to(F.col("batch_id"), _FEED_BATCHES_PER_FOLDER),
            file_format="json",
            options={**TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
        )

    def read(self) -> DataFrame:
        """Read the entire feed. Timestamps are truncated to seconds."""
        return self._table.versions().select(*CANDLE_BATCH.names)

    def add(self, batches: DataFrame) -> None:
        """Append complete batches. Each commits atomically, so existing batch ids are skipped."""
        existing = self._table.versions(self._table.partitions_of(batches))
        self._table.upsert(
            batches.join(existing.select("batch_id").distinct(), "batch_id", "anti")
        )


def _to_json_lines(candles: DataFrame) -> DataFrame:
    sorted_df = candles.coalesce(1).sortWithinPartitions("window_start", "symbol")
    return sorted_df.select(to_json_text(CANDLE, utc_text).alias("line"))
