"""Pairwise correlation of one-minute returns, and clustering of correlated symbols."""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.analytics.candle_series import with_log_returns
from candleflow.functions.numbers import floor_to
from candleflow.functions.times import DAY, MINUTE
from candleflow.operators.candles import resample
from candleflow.operators.graph import connected_components
from candleflow.schemas import DOUBLE, LONG, STRING, record
from candleflow.workspace import materialize

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS = ("mean_a", "mean_b", "spread_a", "spread_b", "spread_ab")
# A spread (sum of squared deviations) below this fraction of the sum of squares it was derived
# from indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5


def minute_correlations(
    candles: DataFrame,
    min_common_minutes: int = 3,
    tile_symbols: int = 256,
    slab_seconds: int = 4 * DAY,
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over the minutes where both have a return.

    A self-join would emit every pair once per minute. Instead, the returns are partitioned into
    tiles of about ``tile_symbols`` symbols by ``slab_seconds``, and each task computes the pairwise
    moments of two tiles by matrix multiplication. Only those moments are shuffled again.
    """
    num_symbols = candles.agg(F.approx_count_distinct("symbol")).first()[0]
    num_tiles = max(1, math.ceil(num_symbols / tile_symbols))
    returns = with_log_returns(resample(candles, MINUTE), MINUTE).dropna(
        subset=["log_return"]
    )
    tiled_returns = returns.select(
        "symbol",
        F.unix_seconds("window_start").alias("time"),
        "log_return",
        F.pmod(F.hash("symbol"), F.lit(num_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("partner"),
    )
    moments_schema = record(
        symbol_a=STRING,
        symbol_b=STRING,
        minutes=LONG,
        **dict.fromkeys(_MOMENTS, DOUBLE)
    )
    moments = tiled_returns.groupBy(
        floor_to(F.col("time"), slab_seconds),
        F.least("tile", "partner"),
        F.greatest("tile", "partner"),
    ).applyInArrow(_tile_moments, moments_schema)
    return _merge_partial_moments(moments).filter(
        F.col("common_minutes") >= min_common_minutes
    )


def correlated_groups(
    candles: DataFrame, min_correlation: float = 0.7, min_common_minutes: int = 10
) -> DataFrame:
    """Group symbols into the connected components of the graph of strongly correlated pairs.

    Each group is labelled with its smallest symbol.
    """
    correlated_pairs = minute_correlations(candles, min_common_minutes).filter(
        F.col("correlation") >= min_correlation
    )
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"), "symbol-links")
    endpoints = edges.select(F.explode(F.array(*edges.columns)).alias("symbol"))
    members = (
        candles.select("symbol")
        .distinct()
        .join(connected_components(edges).toDF("symbol", "root"), "symbol", "left")
        .join(endpoints.groupBy("symbol").count(), "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").selectExpr(
        "symbol", "group_symbol", "group_size", "coalesce(count, 0) AS links"
    )


def _merge_partial_moments(moments: DataFrame) -> DataFrame:
    """Merge each pair's partial moments across time buckets and compute its correlation.

    Means are shifted by their minimum, so constant returns give a variance of exactly zero.
    """
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    minutes = F.col("minutes")
    shifted = moments.withColumns(
        {
            name: F.col(name) - F.min(name).over(pair_window)
            for name in ("mean_a", "mean_b")
        }
    )

    def pooled_moment(moment_col: str, mean_x_col: str, mean_y_col: str) -> Column:
        x, y = F.col(mean_x_col), F.col(mean_y_col)
        between_groups = F.sum(minutes * x * y) - F.sum(minutes * x) * F.sum(
            minutes * y
        ) / F.sum(minutes)
        return F.sum(moment_col) + between_groups

    scale = F.sqrt(
        pooled_moment("spread_a", "mean_a", "mean_a")
        * pooled_moment("spread_b", "mean_b", "mean_b")
    )
    unclamped = F.col("correlation")
    return (
        shifted.groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(minutes).alias("common_minutes"),
            F.try_divide(pooled_moment("spread_ab", "mean_a", "mean_b"), scale).alias(
                "correlation"
            ),
        )
        .withColumn(
            "correlation",
            F.when(F.abs(unclamped) > 1, F.signum(unclamped)).otherwise(unclamped),
        )
    )


class _Tile(NamedTuple):
    """A matrix of returns with one row per symbol and one column per minute; NaN where missing."""

    symbols: np.ndarray
    returns: np.ndarray


def _tile_moments(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute pairwise moments across the two tiles in ``key``, or within one if they are equal."""
    _, left_id, right_id = (part.as_py() for part in key)
    minutes, minute_idx = np.unique(rows["time"].to_numpy(), return_inverse=True)

    def build_tile(tile_id: int) -> _Tile:
        mask = rows["tile"].to_numpy() == tile_id
        symbols = pc.dictionary_encode(rows["symbol"].filter(mask).combine_chunks())
        returns = np.full((len(symbols.dictionary), len(minutes)), np.nan)
        returns[symbols.indices.to_numpy(), minute_idx[mask]] = rows[
            "log_return"
        ].to_numpy()[mask]
        return _Tile(symbols.dictionary.to_numpy(zero_copy_only=False), returns)

    left = build_tile(left_id)
    right = left if left_id == right_id else build_tile(right_id)
    common_minutes, moments = _matrix_moments(left.returns, right.returns)
    left_idx, right_idx = np.nonzero(
        np.triu(common_minutes, 1) if right is left else common_minutes
    )

    pairs = np.stack([left.symbols[left_idx], right.symbols[right_idx]])
    moments = moments[:, left_idx, right_idx]
    swap = pairs[0] > pairs[1]
    pairs[:, swap], moments[:, swap] = (
        pairs[::-1, swap],
        moments[[1, 0, 3, 2, 4]][:, swap],
    )
    return pa.table(
        {
            "symbol_a": pa.array(pairs[0], pa.string()),
            "symbol_b": pa.array(pairs[1], pa.string()),
            "minutes": common_minutes[left_idx, right_idx].astype(np.int64),
            **dict(zip(_MOMENTS, moments)),
        }
    )


def _matrix_moments(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common minute count and ``_MOMENTS`` for each pair of ``left`` and ``right`` rows."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    median_x = np.nanmedian(left, axis=1)[:, None]
    median_y = np.nanmedian(right, axis=1)[None, :]
    x = np.nan_to_num(left - median_x)
    y = np.nan_to_num(right.T - median_y)

    common_minutes = has_x @ has_y
    count = np.maximum(common_minutes, 1)
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    m2_x = sum_sq_x - sum_x**2 / count
    m2_y = sum_sq_y - sum_y**2 / count
    means = median_x + sum_x / count, median_y + sum_y / count
    moments = np.stack([*means, m2_x, m2_y, x @ y - sum_x * sum_y / count])

    unstable = (m2_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        m2_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        minute_mask = ~np.isnan(left[row]) & has_y[:, unstable[row]].any(axis=1)
        right_rows = right[unstable[row]][:, minute_mask]
        moments[:, row, unstable[row]] = _stable_moments(
            left[row, minute_mask], right_rows
        )
    return common_minutes, moments


def _stable_moments(left_row: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` of ``left_row`` with each of ``right_rows``, avoiding cancellation."""
    pairs = np.stack([np.where(np.isnan(right_rows), np.nan, left_row), right_rows])
    minimum = np.nanmin(pairs, axis=2, keepdims=True)
    offset = np.nanmean(pairs - minimum, axis=2, keepdims=True)
    x, y = pairs - minimum - offset
    return np.concatenate(
        [(minimum + offset)[:, :, 0], np.nansum([x * x, y * y, x * y], axis=2)]
    )
