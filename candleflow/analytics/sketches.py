"""Approximate aggregations using fixed-size sketches, which each task builds before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.numbers import all_positive
from candleflow.functions.times import is_plausible_millis, utc_date
from candleflow.operators.trades import TRADE_KEY


def value_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``quote_qty`` percentiles per symbol, within a relative rank error of ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("quote_qty", fractions, math.ceil(2 / rank_error))
    return (
        trades.filter(all_positive("quote_qty"))
        .groupBy("symbol")
        .agg(F.count("*").alias("trade_rows"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "quote_qty"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("index")])
        .select("symbol", "pct", "trade_rows", "quote_qty")
    )


def daily_trade_sketches(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct trades per symbol and day, with the row count.

    By default, a sketch takes at most 16 kB and has a standard error below one percent.
    """
    trade_date = utc_date(F.timestamp_millis("trade_time")).alias("trade_date")
    sketch = F.hll_sketch_agg(F.xxhash64(*TRADE_KEY), lg_config_k)
    return (
        trades.filter(is_plausible_millis("trade_time"))
        .groupBy("symbol", trade_date)
        .agg(F.count("*").alias("trade_rows"), sketch.alias("sketch"))
    )


def distinct_trade_totals(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates, cubed by symbol and day. Null means "all"."""
    return sketches.cube("symbol", "trade_date").agg(
        F.sum("trade_rows").alias("trade_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trades"),
    )


def frequent_trade_sizes(trades: DataFrame, support: float = 0.01) -> DataFrame:
    """Find all quantities in more than ``support`` of a symbol's rows, and none below half of that.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of the row count.
    With ``16 / support`` counters the error is under a quarter of ``support``, so a threshold of
    ``0.75 * support`` satisfies both guarantees.
    """
    top_k = F.expr(
        f"approx_top_k(qty, {math.ceil(2 / support)}, {math.ceil(16 / support)})"
    )
    return (
        trades.filter(all_positive("qty"))
        .groupBy("symbol")
        .agg(F.count("*").alias("symbol_rows"), top_k.alias("top"))
        .select("symbol", "symbol_rows", F.inline("top").alias("qty", "estimated_rows"))
        .filter(F.col("estimated_rows") > 0.75 * support * F.col("symbol_rows"))
        .select("symbol", "qty", "symbol_rows", "estimated_rows")
    )
