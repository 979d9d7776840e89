"""Technical indicators over each symbol's full history of usable candles.

Periods are measured in candles rather than time, so gaps and day boundaries cause no reset or decay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.series import PRECEDING_FRAME, Series
from candleflow.schemas import CANDLE_KEY


def bollinger_bands(
    candles: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``length`` closes, with bands at ``num_std`` standard deviations."""
    frame = (1 - length, 0)
    rolling_stats = Series.by_time(
        candles.select(*CANDLE_KEY, "last_price")
    ).with_neighbours(
        lambda window: {
            "closes": F.count("*").over(window.rowsBetween(*frame)),
            "moving_average": F.avg("last_price").over(window.rowsBetween(*frame)),
            "deviation": F.stddev_pop("last_price").over(window.rowsBetween(*frame)),
        },
        before=length - 1,
    )
    mean = F.col("moving_average")
    band_offset = num_std * F.col("deviation")
    return rolling_stats.filter(F.col("closes") == length).select(
        *CANDLE_KEY,
        "last_price",
        mean,
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band"),
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    Smoothing an EMA of span ``n`` again with span ``s`` gives
    ``((n - 1) * ema_n - (s - 1) * ema_s) / (n - s)``. The signal line can therefore be derived from
    a third EMA of the close, and all three are computed in one pass.
    """
    spans = (fast, slow, signal)
    if len(set(spans)) < len(spans):
        raise ValueError("the three spans must differ")
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    input_exprs = [
        f"last_price * if(position = 0, 1, {alpha!r}D) AS {name}"
        for name, alpha in alphas.items()
    ]
    series = Series.by_time(candles.select(*CANDLE_KEY, "last_price"))
    weighted = series.continued(
        _with_position_and_previous_close(series).selectExpr("*", *input_exprs)
    )
    emas = weighted.decayed_sums({name: 1 - alpha for name, alpha in alphas.items()})

    def signal_term(span: int) -> str:
        return f"(ema_{span} - ema_{signal}) * {span - 1} / {span - signal}"

    return emas.selectExpr(
        *CANDLE_KEY,
        f"ema_{fast}",
        f"ema_{slow}",
        f"ema_{fast} - ema_{slow} AS macd",
        f"{signal_term(fast)} - {signal_term(slow)} AS signal_line",
    )


def rsi_and_atr(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range from candle ``length + 1`` on."""
    decay = (length - 1) / length
    change_exprs = {
        "gain": "greatest(last_price - previous_close, 0)",
        "loss": "greatest(previous_close - last_price, 0)",
        "atr": "greatest(high, previous_close) - least(low, previous_close)",
    }
    # Scale up the initial values to offset their decay, which seeds the average with a simple mean.
    weight_expr = f"pow({decay!r}D, least(position - {length:d}, 0)) / {length:d}"
    input_exprs = [
        f"({expr}) * {weight_expr} AS {name}" for name, expr in change_exprs.items()
    ]
    series = Series.by_time(candles.select(*CANDLE_KEY, "high", "low", "last_price"))
    weighted = series.continued(
        _with_position_and_previous_close(series)
        .filter("position > 0")
        .selectExpr("*", *input_exprs)
    )
    return (
        weighted.decayed_sums(dict.fromkeys(change_exprs, decay))
        .filter(F.col("position") >= length)
        .selectExpr(
            *CANDLE_KEY,
            "coalesce(100 * try_divide(gain, gain + loss), 50D) AS rsi",
            "atr",
        )
    )


def _with_position_and_previous_close(series: Series) -> DataFrame:
    """Add each candle's zero-based ``position`` in its symbol's history and its ``previous_close``."""
    with_block_state = series.with_carry(
        {"size": F.count("*"), "close": F.max_by("last_price", "window_start")},
        lambda block_window: {
            "offset": F.coalesce(
                F.sum("size").over(block_window.rowsBetween(*PRECEDING_FRAME)), F.lit(0)
            ),
            "carried_close": F.lag("close").over(block_window),
        },
    )
    position = F.col("offset") + F.row_number().over(series.in_block) - 1
    previous_close = F.coalesce(
        F.lag("last_price").over(series.in_block), "carried_close"
    )
    return with_block_state.withColumns(
        {"position": position, "previous_close": previous_close}
    )
