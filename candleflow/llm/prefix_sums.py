"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    value_column: str,
    group_column: str | None,
    block_columns: Sequence[str],
    order_by: Sequence[str],
    block_totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_column``, per ``group_column`` if given.

    Rows are sorted by ``block_columns``, then ``order_by``. A task processes one block of a group at
    a time. Block offsets are computed recursively from the block totals and prepended to each block
    as a synthetic row, so ``df`` is shuffled only once and null keys are supported.
    Pass ``block_totals`` to reuse precomputed sums of ``value_column`` by group and block.
    """
    keys = [group_column, *block_columns] if group_column else list(block_columns)
    value_type = df.schema[value_column].dataType

    def sum_preceding(*sort_columns: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*sort_columns)
        total = F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(total, F.lit(0)).cast(value_type)

    if not block_columns:
        return df.withColumn("before", sum_preceding(*order_by))
    if block_totals is None:
        block_totals = df.groupBy(*keys).agg(
            F.sum(value_column).cast(value_type).alias(value_column)
        )
    offsets = prefix_sums(
        block_totals, value_column, group_column, block_columns[:-1], block_columns[-1:]
    )
    offsets = offsets.select(
        *keys, F.col("before").alias(value_column), F.lit(False).alias("real")
    )
    combined = df.withColumn("real", F.lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    return (
        combined.withColumn("before", sum_preceding("real", *order_by))
        .filter("real")
        .drop("real")
    )
