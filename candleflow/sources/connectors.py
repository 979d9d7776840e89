"""Kafka and MongoDB sources. Each requires its Spark connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.schemas import CANDLE
from candleflow.sizing import parallelism


def stream_kafka_log(
    spark: SparkSession, brokers: str, topic: str, batch_size: int | None = None
) -> DataFrame:
    """Stream a topic as trade log messages, from the checkpoint or else the earliest offsets.

    Offsets removed by retention are skipped instead of permanently failing the query. Offset
    ranges are split, so decoding is not limited to one task per topic partition. Each micro-batch
    reads at most ``batch_size`` messages.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": parallelism(spark),
        **({"maxOffsetsPerTrigger": batch_size} if batch_size else {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the trade log message schema."""
    return records.select(
        F.col("partition").cast("long").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_mongo_candles(
    spark: SparkSession, uri: str, database: str, collection: str
) -> DataFrame:
    """Scan a collection in parallel. Unknown fields are dropped and missing fields are null."""
    options = {"connection.uri": uri, "database": database, "collection": collection}
    return spark.read.format("mongodb").options(**options).schema(CANDLE).load()
