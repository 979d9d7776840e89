"""Optimizer barriers that prevent expensive recomputation.

Column pruning and predicate pushdown usually help, but they duplicate expressions and make
otherwise identical plan branches differ. A generator acts as a barrier to both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(*columns: Column | str) -> Column:
    """Evaluate ``columns`` once per row, however many downstream predicates reference them."""
    return F.inline_outer(F.array(F.struct(*columns)))


def shared(df: DataFrame, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Add a barrier so that all uses of ``df`` in a query reuse the same scans and shuffles.

    This disables column pruning, so select the required columns first. Spark still recognizes
    the existing partitioning on ``partition_columns``.
    """
    other_columns = [name for name in df.columns if name not in partition_columns]
    return df.select(*partition_columns, evaluate_once(*other_columns))
