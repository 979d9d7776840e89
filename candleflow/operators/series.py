"""Ordered window computations that avoid processing a whole symbol in one task.

``Window.partitionBy("symbol")`` sorts the busiest symbol on a single core. To avoid this skew, a
:class:`Series` splits each key's rows into consecutive blocks. Window functions run within the
blocks in parallel, and only a few values per block are shuffled by key to combine the results.
The output matches that of a plain window, regardless of block size.
"""

import math
import operator
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from candleflow.functions.numbers import floor_to
from candleflow.functions.reuse import shared
from candleflow.functions.times import DAY, MICROS_PER_SECOND
from candleflow.sizing import parallelism

BLOCK_COLUMN = "_block"
RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Rows per closed-form evaluation: small enough to keep decay ** -rows well below overflow.
_RUN_ROWS = 256
_MIN_DECAY = 0.3
# Each tier merges up to 2 ** _TIER_BITS blocks. Two tiers reduce a 64-bit id to at most 22 bits.
_TIER_BITS, _COUNTER_TIERS = 16, 2
# Folds shuffle only one narrow row per block, so one tier of 2 ** _FOLD_BITS blocks is enough.
_FOLD_BITS = 21

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


class Fold(NamedTuple):
    """An aggregate function, a merge function for partial results, and an identity value."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None


SUM = Fold(F.sum, operator.add, 0)
MAX = Fold(F.max, F.greatest, None)


def block_bits(spark: SparkSession) -> int:
    """Return the base-2 logarithm of the number of consecutive ids per block.

    Combining a key's blocks is serial work, so the block size scales with the cluster to keep that
    overhead negligible: about a thousand ids per core, capped at four million.
    """
    return min(22, 10 + math.ceil(math.log2(parallelism(spark))))


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, with a non-decreasing ``block`` number.

    The key and order columns must be non-null, and the order must be unique within a key. All
    columns of ``rows`` are shuffled, so prune unused ones first. If there may be nearly as many
    blocks as rows, ``tiers`` merges them into progressively larger blocks before the final
    per-key merge.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: str
    block: Column
    tiers: int = 0

    @classmethod
    def by_counter(
        cls, df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trade_id"
    ) -> "Series":
        """Create a series ordered by an integer column, such as a trade id or log offset."""
        block = F.shiftright(order, block_bits(df.sparkSession))
        return cls(df, keys, order, block, _COUNTER_TIERS)

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: str = "window_start",
    ) -> "Series":
        """Create a series ordered by a timestamp, in daily blocks (17,280 five-second candles)."""
        return cls(df, keys, order, floor_to(F.unix_seconds(order), DAY))

    @property
    def blocked(self) -> DataFrame:
        """The rows with their block number."""
        # A nullable join key would add a separate filter to each branch, preventing shuffle reuse.
        return self.rows.withColumn(BLOCK_COLUMN, F.coalesce(self.block, F.lit(0)))

    @property
    def in_block(self) -> WindowSpec:
        """The ordered window partitioned by key and block."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.order)

    def continued(self, df: DataFrame) -> "Series":
        """Return a series over ``df``, reusing its block column to avoid another shuffle."""
        return replace(self, rows=df, block=F.col(BLOCK_COLUMN))

    def with_carry(
        self, aggregates: Mapping[str, Column], carry_fn: WindowColumns
    ) -> DataFrame:
        """Add values carried over from other blocks of the same key to each row.

        ``aggregates`` reduces each block to one summary row. ``carry_fn`` takes the ordered window
        over those summaries and returns the columns to join back to each block's rows.
        """
        blocked, summaries = self._summarized(aggregates)
        carry_columns = dict(
            carry_fn(Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN))
        )
        summaries = summaries.withColumns(carry_columns).select(
            *self.keys, BLOCK_COLUMN, *carry_columns
        )
        return self._join_blocks(blocked, summaries)

    def with_other_blocks(self, fold: Fold, values: Mapping[str, Column]) -> DataFrame:
        """Aggregate each value over the preceding and following blocks of the same key.

        The results are added as ``NAME_earlier`` and ``NAME_later``. If ``tiers`` is set, the block
        summaries form a nested series, so sparse ids are also processed in parallel.
        """
        blocked, summaries = self._summarized(
            {n: fold.aggregate(v) for n, v in values.items()}
        )
        summaries = summaries.withColumnRenamed(BLOCK_COLUMN, "_part")
        window = Window.partitionBy(*self.keys)
        if self.tiers:
            next_tier = Series(
                summaries, self.keys, "_part", F.shiftright("_part", _FOLD_BITS)
            )
            summaries = next_tier.with_other_blocks(
                fold, {name: F.col(name) for name in values}
            )
            window = next_tier.in_block
        carry_columns = {}
        for suffix, order in {
            "earlier": F.asc("_part"),
            "later": F.desc("_part"),
        }.items():
            carry_window = window.orderBy(order).rowsBetween(*PRECEDING_FRAME)
            for name in values:
                output_col = f"{name}_{suffix}"
                folded = F.coalesce(
                    fold.aggregate(name).over(carry_window), F.lit(fold.empty)
                )
                carry_columns[output_col] = (
                    fold.merge(F.col(output_col), folded) if self.tiers else folded
                )
        summaries = summaries.withColumns(carry_columns).withColumn(
            BLOCK_COLUMN, F.col("_part")
        )
        return self._join_blocks(
            blocked, summaries.select(*self.keys, BLOCK_COLUMN, *carry_columns)
        )

    def running_sum(
        self, value: Column, output_col: str, total_col: str | None = None
    ) -> DataFrame:
        """Add the inclusive running sum of ``value`` and, optionally, the total per key."""

        def sum_through(frame: tuple[int, int]) -> Column:
            return F.col("_sum_earlier") + F.sum(value).over(
                self.in_block.rowsBetween(*frame)
            )

        sums = {output_col: sum_through(RUNNING_FRAME)}
        if total_col:
            sums[total_col] = sum_through(UNBOUNDED_FRAME) + F.col("_sum_later")
        with_block_sums = self.with_other_blocks(SUM, {"_sum": value})
        return with_block_sums.withColumns(sums).drop(
            BLOCK_COLUMN, "_sum_earlier", "_sum_later"
        )

    def max_before(self, value: Column, output_col: str) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows, or null for a key's first row."""
        preceding_max = F.greatest(
            "_max_earlier",
            F.max(value).over(self.in_block.rowsBetween(*PRECEDING_FRAME)),
        )
        with_block_max = self.with_other_blocks(MAX, {"_max": value})
        return with_block_max.withColumn(output_col, preceding_max).drop(
            BLOCK_COLUMN, "_max_earlier", "_max_later"
        )

    def with_neighbours(
        self, columns_fn: WindowColumns, before: int, after: int = 0
    ) -> DataFrame:
        """Add window columns that use at most ``before`` preceding and ``after`` following rows.

        Most window frames fit within one block. Rows near a block boundary are computed from the
        concatenated first and last few rows of every block. Each tier repeats this process on the
        boundary rows of the previous one.
        """
        row_number = F.row_number().over(self.in_block)
        block_size = F.count("*").over(self.in_block.rowsBetween(*UNBOUNDED_FRAME))
        frame_in_block = (F.col("_above") >= before) & (F.col("_below") >= after)
        next_tier_columns = {
            BLOCK_COLUMN: F.shiftright(BLOCK_COLUMN, _TIER_BITS),
            "_open": F.col("_open") & ~frame_in_block,
        }
        tier_rows = self.blocked.withColumn("_open", F.lit(True))
        results = []
        for _ in range(1 + self.tiers):
            indexed = tier_rows.withColumns(
                {"_above": row_number - 1, "_below": block_size - row_number}
            )
            computed = indexed.withColumns(dict(columns_fn(self.in_block)))
            results.append(computed.filter(F.col("_open") & frame_in_block))
            tier_rows = indexed.filter(
                F.least("_above", "_below") < before + after
            ).withColumns(next_tier_columns)
        key_window = Window.partitionBy(*self.keys).orderBy(self.order)
        remaining = tier_rows.withColumns(dict(columns_fn(key_window))).filter("_open")
        combined = reduce(lambda acc, df: acc.unionByName(df), [*results, remaining])
        return combined.drop(BLOCK_COLUMN, "_above", "_below", "_open")

    def decayed_sums(self, decays: Mapping[str, float]) -> DataFrame:
        """Replace each named column ``u`` with ``s``, where ``s[t] = decay * s[t - 1] + u[t]``.

        Within a short run of rows, the recurrence reduces to a running sum of ``u / decay ** step``.
        The state carried over from earlier runs is then decayed and added.
        """
        if not all(_MIN_DECAY <= decay < 1 for decay in decays.values()):
            raise ValueError(f"a decay must be at least {_MIN_DECAY} and below 1")
        run_keys = [*self.keys, BLOCK_COLUMN, "_run"]
        run_window = f"(PARTITION BY {', '.join(run_keys)} ORDER BY _step ROWS UNBOUNDED PRECEDING)"
        weights = {name: f"pow({decay!r}D, _step)" for name, decay in decays.items()}
        partial_sums = {
            name: F.expr(
                f"{weights[name]} * sum({name} / {weights[name]}) OVER {run_window}"
            )
            for name in decays
        }
        with_partial_sums = (
            self.blocked.withColumn("_index", F.row_number().over(self.in_block) - 1)
            .selectExpr(
                "*", f"_index div {_RUN_ROWS} AS _run", f"_index % {_RUN_ROWS} AS _step"
            )
            .withColumns(partial_sums)
        )

        end_states = with_partial_sums.groupBy(*run_keys).agg(
            F.count("*").alias("steps"),
            *[F.max_by(name, "_step").alias(name) for name in decays],
        )
        start_states = (
            compute_decayed_carry(end_states, self.keys, [BLOCK_COLUMN, "_run"], decays)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(
                F.sort_array(F.collect_list(F.struct("_run", *decays))).alias("_starts")
            )
        )
        final_sums = {
            name: F.expr(
                f"{name} + _starts[_run].{name} * {decay!r}D * {weights[name]}"
            )
            for name, decay in decays.items()
        }
        return (
            self._join_blocks(with_partial_sums, start_states)
            .withColumns(final_sums)
            .select(*self.rows.columns)
        )

    def _summarized(
        self, aggregates: Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows partitioned by block and the per-block aggregates, using one shuffle."""
        partition_keys = [*self.keys, BLOCK_COLUMN]
        blocked = shared(self.blocked.repartition(*partition_keys), partition_keys)
        agg_columns = [value.alias(name) for name, value in aggregates.items()]
        return blocked, blocked.groupBy(*partition_keys).agg(*agg_columns)

    def _join_blocks(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Join one summary row per block to ``df``, reusing its partitioning without a broadcast."""
        return df.join(summaries.hint("shuffle_hash"), [*self.keys, BLOCK_COLUMN])


def compute_decayed_carry(
    chunks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    decays: Mapping[str, float],
) -> DataFrame:
    """Compute each chunk's initial state for the recurrence ``s[t] = decay * s[t - 1] + u[t]``.

    Each row of ``chunks`` holds the chunk's number of ``steps`` and, for each column in ``decays``,
    its final state assuming an initial state of zero. That column is replaced with the chunk's
    actual initial state. Chunks far enough back that their weight underflows are skipped.
    """
    lookback_steps = math.ceil(
        math.log(sys.float_info.min) / math.log(max(decays.values()))
    )
    key_window = Window.partitionBy(*keys).orderBy(*order)
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy("_end")
        .rangeBetween(-lookback_steps, Window.currentRow)
    )

    def compute_end_state(name: str, decay: float) -> Column:
        weighted = f"piece.`{name}` * pow({decay!r}D, _end - piece._end)"
        return F.expr(f"aggregate(_recent, 0D, (total, piece) -> total + {weighted})")

    return (
        chunks.withColumn(
            "_end", F.sum("steps").over(key_window.rowsBetween(*RUNNING_FRAME))
        )
        .withColumn(
            "_recent", F.collect_list(F.struct("_end", *decays)).over(lookback_window)
        )
        .withColumns(
            {name: compute_end_state(name, decay) for name, decay in decays.items()}
        )
        .withColumns(
            {name: F.lag(name, default=0.0).over(key_window) for name in decays}
        )
        .drop("_end", "_recent")
    )


def with_bounded_window_columns(
    df: DataFrame,
    columns_fn: WindowColumns,
    lookback_seconds: int = 0,
    *,
    ahead_seconds: int = 0,
    time: str = "window_start",
    block_seconds: int = DAY,
) -> DataFrame:
    """Add per-symbol window columns with a bounded lookback and lookahead, using one shuffle.

    The window is ordered by ``time`` in epoch microseconds. Rows near a block boundary are
    replicated to the adjacent block as context only. ``columns_fn`` must ignore rows outside the
    declared time bounds, since only some of them are present in the window.
    """
    micros = F.unix_micros(time)
    block_micros = block_seconds * MICROS_PER_SECOND
    target_blocks = F.sequence(
        floor_to(micros - ahead_seconds * MICROS_PER_SECOND, block_micros),
        floor_to(micros + lookback_seconds * MICROS_PER_SECOND, block_micros),
        F.lit(block_micros),
    )
    block_window = Window.partitionBy("symbol", BLOCK_COLUMN).orderBy("_micros")
    return (
        df.select(
            "*", micros.alias("_micros"), F.explode(target_blocks).alias(BLOCK_COLUMN)
        )
        .withColumns(dict(columns_fn(block_window)))
        .filter(F.col(BLOCK_COLUMN) == floor_to(F.col("_micros"), block_micros))
        .drop(BLOCK_COLUMN, "_micros")
    )


def lag_by_time(value: Column | str, window: WindowSpec, seconds: int) -> Column:
    """Return ``value`` from the row exactly ``seconds`` earlier, or null if there is none.

    Use with the window provided by :func:`with_bounded_window_columns`.
    """
    return F.first(value).over(
        window.rangeBetween(-seconds * MICROS_PER_SECOND, -seconds * MICROS_PER_SECOND)
    )
