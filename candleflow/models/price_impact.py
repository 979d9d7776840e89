"""A linear model of the price impact of order imbalance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.analytics.candle_series import with_log_returns
from candleflow.defaults import WINDOW_SECONDS
from candleflow.operators.candles import build_candles

# Minimum imbalance variance. Below this, the slope would be dominated by rounding error.
_MIN_VARIANCE = 1e-12


def fit_impact(
    clean_trades: DataFrame, window_seconds: int = WINDOW_SECONDS, min_examples: int = 3
) -> DataFrame:
    """Fit a least-squares regression of candle returns on order imbalance for each symbol.

    Returns are in basis points from the immediately preceding candle's close. Imbalance is taker
    buy volume minus taker sell volume, divided by total volume.
    """

    def taker_volume(is_buyer_maker: bool) -> Column:
        return F.sum(
            F.when(F.col("is_buyer_maker") == is_buyer_maker, F.col("qty")).otherwise(
                0.0
            )
        )

    imbalance = ((taker_volume(False) - taker_volume(True)) / F.sum("qty")).alias(
        "imbalance"
    )
    candles = build_candles(clean_trades, window_seconds, extra=[imbalance])
    returns = with_log_returns(candles, window_seconds)
    x = F.col("imbalance")
    y = F.col("log_return") * 10_000
    moments = (
        returns.filter(y.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(x).alias("var_x"),
            F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("var_y"),
            F.covar_pop(x, y).alias("covariance"),
        )
    )
    can_fit = (F.col("examples") >= min_examples) & (F.col("var_x") > _MIN_VARIANCE)
    return moments.filter(can_fit).selectExpr(
        "symbol",
        "examples",
        "covariance / var_x AS slope",
        "mean_y - covariance / var_x * mean_x AS intercept",
        "try_divide(covariance * covariance, var_x * var_y) AS r_squared",
    )
