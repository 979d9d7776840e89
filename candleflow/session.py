"""SparkSession creation and related helpers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def build_session(
    name: str = "candleflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in the UTC time zone. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # A 1 MB partition can produce hundreds of files, so allow more write parallelism.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            # Recording the call site of every column slows down plans built per micro-batch.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Micro-batches repeat the same plans; these two settings let them reuse generated code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)
