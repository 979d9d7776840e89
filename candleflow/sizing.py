"""Helpers for job parallelism and DataFrame size estimation."""

from pyspark.sql import DataFrame, SparkSession

MIB = 1 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to the core count in local mode.

    A cluster's core count is never used: it varies, while a checkpoint's partition count is fixed.
    """
    sc = spark.sparkContext
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and sc.master.startswith(
        "local["
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: total file size for a table, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
