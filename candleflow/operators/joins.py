"""Join and upsert helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.reuse import shared
from candleflow.sizing import MIB, estimated_bytes

BROADCAST_BYTES = 16 * MIB
NUM_SALT_BUCKETS = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a batch or streaming ``df`` to a much smaller ``lookup`` table.

    The lookup is broadcast only if its size is known to be within ``broadcast_bytes``. Otherwise
    the join is salted to spread each key across many tasks. ``how`` must be ``inner``,
    ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    if estimated_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), on, how)
    salted = df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning so that AQE can apply skew join optimization.

    Spark splits skewed partitions only if both join sides come directly from a shuffle, and would
    otherwise reuse the aggregate's partitioning. The cost is shuffling one row per key.
    """
    return shared(aggregated)


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per key. Key matching is null-safe.

    Unlike an anti-join plus union, this reads ``incoming`` only once. Spark recomputes a sorted
    micro-batch that is referenced twice in a plan, even when it is cached.
    """
    combined = stored.withColumn("_new", F.lit(False)).unionByName(
        incoming.select(*stored.columns, F.lit(True).alias("_new"))
    )
    value_cols = [name for name in stored.columns if name not in key_cols]
    latest_values = [
        F.expr(f"max_by(`{name}`, _new) AS `{name}`") for name in value_cols
    ]
    return combined.groupBy(*key_cols).agg(*latest_values).select(*stored.columns)
