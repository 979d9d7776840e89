"""Stable sharding by jump consistent hashing, using only Spark's built-in functions.

The hash is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
It needs no hash ring, and going from n to m shards moves only (m - n) / m of the keys, all of
them into the new shards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.frames import unwrap_columns, wrap_columns
from candleflow.llm.prefix_sums import prefix_sums

# Slots are assigned in this many blocks per shard, so that no task holds a whole shard.
SLOT_BLOCKS = 4096

# The multiplier of the paper's 64-bit generator, and its 32-bit halves. The low half is signed,
# which keeps every partial product within a long: Spark raises on overflow instead of wrapping.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_MASK = 0xFFFFFFFF
_STEPS_PER_LOOP = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit ``key`` to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(
        upper: Column, lower: Column, shard: Column, target: Column
    ) -> Column:
        fields = {"upper": upper, "lower": lower, "shard": shard, "target": target}
        return F.struct(
            *(field.cast("long").alias(name) for name, field in fields.items())
        )

    def mask32(value: Column) -> Column:
        return value.bitwiseAND(_LOW_32_MASK)

    def jump(state: Column) -> Column:
        lower = state["lower"] * _MULTIPLIER_LOW + 1
        carry = F.shiftright(lower, 32)
        upper = mask32(
            mask32(state["upper"] * _MULTIPLIER_LOW)
            + mask32(state["lower"] * _MULTIPLIER_HIGH)
            + carry
        )
        jump_factor = F.lit(float(2**31)) / (F.shiftright(upper, 1) + 1)
        return make_state(
            upper, mask32(lower), state["target"], (state["target"] + 1) * jump_factor
        )

    initial = make_state(
        F.shiftrightunsigned(key, 32), mask32(key), F.lit(-1), F.lit(0)
    )
    return _bounded_while(
        initial, jump, lambda state: state["target"] < num_shards, num_shards
    )["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Map a key of any type to a shard by its string form, so widening the type moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    key_column: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index in deterministic shuffled order.

    The shard key, which defaults to the id, determines the shard. The id determines the slot, so
    slot assignment is spread across many tasks even for a heavily skewed key.

    Every row is kept. Null keys share one shard, and rows with the same id get adjacent slots.
    No other column is read, so texts may be null or of any length. Input columns named ``shard``
    or ``slot`` are replaced. Empty input gives an empty result.
    """
    sort_key = F.xxhash64(F.lit("slot"), id_column)
    sharded_df = wrap_columns(
        df,
        shard=shard_for_key(F.col(key_column or id_column), num_shards),
        block=F.pmod(sort_key, SLOT_BLOCKS),
        shuffled=sort_key,
        id=F.col(id_column),
        one=F.lit(1).cast("long"),
    )
    numbered_df = prefix_sums(sharded_df, "one", "shard", ["block"], ["shuffled", "id"])
    return unwrap_columns(
        numbered_df.withColumnRenamed("before", "slot"), "shard", "slot"
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    key = F.col(key_column)
    sharded_df = wrap_columns(
        df,
        shard=shard_for_key(key, num_shards),
        new_shard=shard_for_key(key, new_num_shards),
    )
    return unwrap_columns(sharded_df.filter("shard != new_shard"), "shard", "new_shard")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _bounded_while(
    state: Column,
    step: Callable[[Column], Column],
    condition: Callable[[Column], Column],
    max_steps: int,
) -> Column:
    """Emulate a while loop of up to ``max_steps``. Nested short loops make an early exit cheap."""
    if max_steps <= 1:
        return step(state)

    def iterate(acc: Column, _: Column) -> Column:
        return F.when(
            condition(acc),
            _bounded_while(acc, step, condition, -(-max_steps // _STEPS_PER_LOOP)),
        ).otherwise(acc)

    return F.aggregate(F.array_repeat(F.lit(0), _STEPS_PER_LOOP), state, iterate)
