"""Mix sources to target weights using systematic sampling.

Each document spans an interval of its source's cumulative sum of expected copies. The intervals
are shifted by one random offset, and a document is emitted once per integer in its interval, so
its expected count is rounded up or down. Sorting documents by size makes the rounding errors
cancel: each source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.frames import unwrap_columns, wrap_columns
from candleflow.llm.prefix_sums import prefix_sums
from candleflow.operators.joins import join_lookup
from candleflow.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Number of hash buckets for the prefix sum over documents with the same source and size.
NUM_BLOCKS = 256

# Expected copies are decimals so that their sums are exact regardless of summation order.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(28, {_DECIMAL_SCALE})"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    The total budget, ``total_ratio`` times the input size, is allocated to sources by weight. Each
    source is capped at ``max_epochs`` times its size, and any excess is redistributed to the rest.
    """

    weighting: Weighting
    total_ratio: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_ratio < 0 or self.max_epochs <= 0:
            raise ValueError(
                "total_ratio must not be negative, and max_epochs must be positive"
            )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. ``None`` matches the null source; unlisted sources get 0."""
    _validate_weights(*weights.values())
    names = [name for name in weights if name is not None]

    def add_weights(sources: DataFrame) -> DataFrame:
        values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
        weight_map = F.map_from_arrays(F.lit(names).cast("array<string>"), values)
        fallback = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], fallback)
        )

    return add_weights


def cycled_weights(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(*weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranges = sources.repartitionByRange(F.col("source").asc_nulls_last())
        ranges = materialize(
            ranges.withColumn("range", F.spark_partition_id()), "source-ranges"
        )
        rank_input = ranges.withColumns(
            {"one": F.lit(1), "last": F.col("source").isNull()}
        )
        ranked = prefix_sums(rank_input, "one", None, ["range"], ["last", "source"])
        weight = F.lit(list(map(float, weights)))[F.col("before") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies`` to sample.

    ``size`` defaults to the word count of the full ``text``. The result depends only on the rows
    and the seed, not on the partitioning.

    Null sizes count as 0, and null sources are treated as one source. A source of size 0 gets no
    copies. Every row counts as a document, including duplicates and rows with a null id; copies
    are assigned in arbitrary order among rows that tie on source, size and id. Empty input returns
    an empty DataFrame. Existing columns with the same names as the added ones are overwritten.
    """
    size = word_count(F.col("text")) if size is None else size
    id_hash = F.xxhash64(F.lit(config.seed), id_column)
    rows = wrap_columns(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        origin=F.struct(F.col(source_column).alias("source")),
        size=F.coalesce(size.cast("long"), F.lit(0)),
        block=F.pmod(id_hash, NUM_BLOCKS),
        shuffled=id_hash,
    )
    counts = materialize(rows.groupBy("origin", "size", "block").count(), "size-counts")
    rates = materialize(_source_rates(counts, config), "source-rates")
    expected_copies = (F.col("count").cast("decimal(14, 0)") * F.col("rate")).cast(
        _COPIES_TYPE
    )
    block_totals = join_lookup(counts, rates, "origin").withColumn(
        "expected", expected_copies
    )
    with_rates = join_lookup(rows, rates, "origin").withColumn(
        "expected", F.col("rate").cast(_COPIES_TYPE)
    )
    cumulative = prefix_sums(
        with_rates, "expected", "origin", ["size", "block"], ["shuffled"], block_totals
    )

    random_offset = F.pmod(F.xxhash64(F.lit(config.seed), "origin"), 10**_DECIMAL_SCALE)
    start = F.col("before") + (random_offset / 10**_DECIMAL_SCALE).cast(_COPIES_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    return unwrap_columns(
        cumulative.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by ``plan_mix``."""
    size = word_count(F.col("text")) if size is None else size
    rows = wrap_columns(
        docs, doc_id=F.col(id_column), source=F.col(source_column), measure=size
    )
    mix_plan = plan_mix(rows, config, F.col("measure"))
    return unwrap_columns(
        mix_plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _source_rates(counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target and sampling ``rate`` (expected copies per document)."""
    sources = counts.groupBy("origin").agg(F.expr("sum(size * count) AS source_size"))
    sources = sources.withColumn("source", F.col("origin.source"))
    sources = materialize(config.weighting(sources), "source-weights")
    max_size = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        max_size, F.col("weight") * _size_per_weight(sources, max_size, config)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0))
    rate = rate.cast(f"decimal(22, {_DECIMAL_SCALE})")
    return sources.select(
        "origin", "source_size", target.alias("target"), rate.alias("rate")
    )


def _size_per_weight(sources: DataFrame, max_size: Column, config: MixConfig) -> float:
    """Compute the size per unit of weight after redistributing the excess from capped sources."""
    scale = 0.0
    while True:
        is_capped = max_size <= F.col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (total_size * config.total_ratio - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _validate_weights(*weights: float) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "give at least one weight, and none that is negative or not finite"
        )
