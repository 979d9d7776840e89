"""Kafka and MongoDB sinks. Each requires its Spark connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators.documents import document_id
from candleflow.operators.messages import encode_messages
from candleflow.schemas import CANDLE
from candleflow.sources.connectors import stream_kafka_log


def to_kafka_records(trades: DataFrame) -> DataFrame:
    """Encode trades as ``key`` and ``value`` for the Kafka sink, ordered by trade id per symbol.

    Kafka preserves order only per producer, so each symbol is sent by a single task to a single
    topic partition. Process a large backlog in poll cycles to limit the load on that task.
    """
    sorted_df = trades.repartition("symbol").sortWithinPartitions("symbol", "trade_id")
    return encode_messages(sorted_df).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaLog:
    """Kafka alternative to the file-based trade log. Kafka assigns partitions and offsets."""

    spark: SparkSession
    brokers: str
    topic: str

    # At-least-once delivery: a retried task or batch resends its trades.
    repeats_messages = True

    def send(self, trades: DataFrame) -> None:
        """Publish ``trades`` keyed by symbol, in trade id order within each symbol."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.enable.idempotence": "true",
            "topic": self.topic,
        }
        to_kafka_records(trades).write.format("kafka").options(**options).save()

    def numbers(self) -> list[int]:
        """Return an empty list, since a topic does not track which batches it contains."""
        return []

    def append(self, trades: DataFrame, number: int, writer_id: str) -> None:
        """Publish a micro-batch. ``number`` and ``writer_id`` are ignored."""
        self.send(trades)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream existing and new messages, at most ``batch_size`` per micro-batch."""
        return stream_kafka_log(self.spark, self.brokers, self.topic, batch_size)


def to_mongo_documents(candles: DataFrame) -> DataFrame:
    """Convert candles to documents with a composite ``_id`` as the upsert key."""
    keyed_df = candles.withColumn("candle", F.struct(*CANDLE.names)).fillna(
        {"symbol": ""}
    )
    return keyed_df.select(document_id().alias("_id"), "candle.*")


@dataclass(frozen=True)
class MongoCandleStore:
    """MongoDB alternative to the Parquet candle store, for use as a streaming sink."""

    uri: str
    database: str
    collection: str

    def upsert(self, candles: DataFrame) -> None:
        """Upsert candles from the executors, preserving any other fields in each document."""
        options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            "operationType": "update",
            "upsertDocument": "true",
            "ordered": "false",
        }
        to_mongo_documents(candles).write.format("mongodb").options(**options).save(
            mode="append"
        )
