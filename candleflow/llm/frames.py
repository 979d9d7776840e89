"""DataFrame helpers shared across operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.sizing import MIB, estimated_bytes

BROADCAST_BYTES = 8 * MIB
# Number of buckets that a group's rows are spread across in a salted join.
NUM_SALT_BUCKETS = 4096


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with internal columns."""
    return docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )


def wrap_columns(df: DataFrame, **internal_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add internal columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(c.alias(name) for name, c in internal_columns.items())
    )


def unwrap_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``wrap_columns`` and append ``result_columns``, replacing same-named input columns."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def deduplicate_by_id(df: DataFrame, order_by: Column) -> DataFrame:
    """Return the first row for each non-null ``id``, ordered by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(order_by))
    return (
        df.filter("id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its files are small; otherwise it is shuffled."""
    return F.broadcast(df) if estimated_bytes(df) <= BROADCAST_BYTES else df


def group_salts() -> Column:
    """Return an aggregate that collects the distinct salts of a group's ids as ``salts``."""
    return F.collect_set(_salt()).alias("salts")


def salted_join(df: DataFrame, groups: DataFrame, *join_keys: str) -> DataFrame:
    """Left join ``df`` to ``groups`` on salted keys. ``groups`` must include ``group_salts``.

    Each group is replicated only to the salt buckets that contain its rows, so a skewed key is
    spread across many tasks while a single-row group adds no overhead.
    """
    salted_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt())
        .join(salted_groups, [*join_keys, "salt"], "left")
        .drop("salt")
    )


def _salt() -> Column:
    return F.pmod(F.xxhash64("id"), NUM_SALT_BUCKETS).cast("int")
