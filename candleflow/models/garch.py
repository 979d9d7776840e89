"""A per-symbol GARCH(1, 1) volatility model with variance targeting (fixed long-run variance)."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.analytics.candle_series import with_log_returns
from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.times import utc_date
from candleflow.operators.series import compute_decayed_carry

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PASSTHROUGH_COLUMNS = ["symbol", "day", "steps", "mean_square"]
# Returns per batch, sized so that scoring the full parameter grid fits in the CPU cache.
_SCORING_BATCH_SIZE = 256


def fit_garch(
    candles: DataFrame,
    grid: int = 20,
    min_returns: int = 10,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` for each symbol by grid search over multiples of ``1 / grid``.

    With ``v`` the mean squared return, the conditional variance is ``v * (1 + alpha * g)``, where
    ``g`` sums the past ``r ** 2 / v - 1`` terms, each decayed by ``beta`` per step. The recurrence
    is linear, so each day's initial state can be derived from one summary row per day. A symbol's
    days are then scored in parallel, vectorized over the full grid.
    """
    betas = {f"g{index}": index / grid for index in range(grid - 1)}
    # When alpha is zero the variance is constant, so only one beta needs to be evaluated.
    pairs = [(0, 0)] + [(a, b) for a in range(1, grid) for b in range(grid - a)]

    sorted_by_time = F.sort_array(F.collect_list(F.struct("window_start", "square")))
    returns_by_day = (
        with_log_returns(candles, window_seconds)
        .withColumn("square", F.col("log_return") * F.col("log_return"))
        .dropna(subset=["square"])
        .groupBy("symbol", utc_date("window_start").alias("day"))
        .agg(sorted_by_time["square"].alias("squares"))
    )
    initial_states = _daily_initial_states(returns_by_day, betas, min_returns)
    daily_scores = returns_by_day.join(initial_states, ["symbol", "day"]).mapInArrow(
        partial(_score_days, pairs=np.array(pairs), grid=grid),
        """symbol string, day date, steps long, mean_square double,
           losses array<double>, next_ratios array<double>""",
    )
    grid_scores = (
        daily_scores.select(
            *_PASSTHROUGH_COLUMNS, F.posexplode(F.arrays_zip("losses", "next_ratios"))
        )
        .groupBy("symbol", "pos")
        .agg(
            F.sum("steps").alias("return_count"),
            F.max("mean_square").alias("mean_square"),
            (F.sum("col.losses") / F.sum("steps")).alias("relative_loss"),
            F.max_by("col.next_ratios", "day").alias("next_ratio"),
        )
    )
    best_fit = F.min(
        F.struct("relative_loss", "pos", "return_count", "mean_square", "next_ratio")
    )
    alpha_steps, beta_steps = zip(*pairs)
    return (
        grid_scores.groupBy("symbol")
        .agg(best_fit.alias("best"))
        .select("symbol", "best.*")
        .selectExpr(
            "symbol",
            "return_count",
            "mean_square",
            f"array{alpha_steps}[pos] / {grid:d} AS alpha",
            f"array{beta_steps}[pos] / {grid:d} AS beta",
            "ln(mean_square) + relative_loss AS loss",
            "sqrt(mean_square * next_ratio) AS next_volatility",
        )
    )


def _daily_initial_states(
    returns_by_day: DataFrame, betas: dict[str, float], min_returns: int
) -> DataFrame:
    """Compute ``g`` at the start of each day for every beta.

    Symbols with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """

    def decayed_sum_sql(beta: float) -> str:
        return f"aggregate(squares, 0D, (total, square) -> total * {beta}D + square)"

    symbol_window = Window.partitionBy("symbol")
    daily_summaries = (
        returns_by_day.selectExpr(
            "symbol",
            "day",
            "bigint(size(squares)) AS steps",
            f"{decayed_sum_sql(1.0)} AS total",
            *[f"{decayed_sum_sql(beta)} AS {name}" for name, beta in betas.items()],
        )
        .withColumn("returns", F.sum("steps").over(symbol_window))
        .withColumn(
            "mean_square", F.sum("total").over(symbol_window) / F.col("returns")
        )
        .filter((F.col("returns") >= min_returns) & (F.col("mean_square") > 0))
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            *[
                f"{name} / mean_square - (1 - pow({beta}D, steps)) / (1 - {beta}D) AS {name}"
                for name, beta in betas.items()
            ],
        )
    )
    initial_states = compute_decayed_carry(daily_summaries, ["symbol"], ["day"], betas)
    return initial_states.select(*_PASSTHROUGH_COLUMNS, F.array(*betas).alias("start"))


def _score_days(
    batches: Iterator[pa.RecordBatch], *, pairs: np.ndarray, grid: int
) -> Iterator[pa.RecordBatch]:
    """Compute total loss and next-step variance, both relative to ``v``, per day and parameter pair."""
    double_list_type = pa.list_(pa.float64())
    for batch in batches:
        days = zip(batch["squares"], batch["mean_square"].to_numpy(), batch["start"])
        scores = [
            _score_day(
                squares.values.to_numpy() / mean,
                initial_state.values.to_numpy(),
                pairs,
                grid,
            )
            for squares, mean, initial_state in days
        ]
        yield (
            batch.select(_PASSTHROUGH_COLUMNS)
            .append_column(
                "losses", pa.array([loss for loss, _ in scores], double_list_type)
            )
            .append_column(
                "next_ratios",
                pa.array([ratio for _, ratio in scores], double_list_type),
            )
        )


def _score_day(
    squared_returns: np.ndarray, initial_state: np.ndarray, pairs: np.ndarray, grid: int
) -> tuple[np.ndarray, np.ndarray]:
    betas = np.arange(len(initial_state))[:, None] / grid
    states = np.column_stack(
        [initial_state, np.tile(squared_returns - 1, (len(initial_state), 1))]
    )
    # Prefix scan: each pass doubles the number of past terms included in every decayed sum.
    lag = 1
    while lag <= len(squared_returns):
        states[:, lag:] += betas**lag * states[:, :-lag]
        lag *= 2
    alphas = pairs[:, 0] / grid
    beta_indices = pairs[:, 1]
    losses = np.zeros(len(pairs))
    for offset in range(0, len(squared_returns), _SCORING_BATCH_SIZE):
        batch_slice = slice(
            offset, min(offset + _SCORING_BATCH_SIZE, len(squared_returns))
        )
        variance_ratios = 1 + alphas[:, None] * states[beta_indices, batch_slice]
        losses += (
            np.log(variance_ratios) + squared_returns[batch_slice] / variance_ratios
        ).sum(axis=1)
    return losses, 1 + alphas * states[beta_indices, -1]
