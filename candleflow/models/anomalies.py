"""Per-symbol anomaly detection for candles."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.models.features import activity, swing
from candleflow.operators.joins import join_lookup
from candleflow.schemas import CANDLE_KEY
from candleflow.workspace import materialize

_FEATURE_AXES = "xyz"


def score_anomalies(
    candles: DataFrame, threshold: float = 16.0, ridge: float = 1e-6
) -> DataFrame:
    """Score each valid candle by its squared Mahalanobis distance from its symbol's mean.

    The features are log volume (x), activity (y) and swing (z). ``ridge`` is added to their
    variances so that a constant feature does not make the covariance matrix singular.
    """
    features = candles.select(
        *CANDLE_KEY,
        F.ln("volume").alias("x"),
        activity(F.col("trade_count")).alias("y"),
        swing(F.col("high"), F.col("low")).alias("z"),
    )
    covariances = [
        (F.covar_pop(col_a, col_b) + (ridge if col_a == col_b else 0)).alias(
            col_a + col_b
        )
        for col_a, col_b in combinations_with_replacement(_FEATURE_AXES, 2)
    ]
    means = [F.avg(axis).alias(f"mean_{axis}") for axis in _FEATURE_AXES]
    # Decorrelate the features by regressing each on the earlier ones and keeping the residual.
    symbol_stats = (
        features.groupBy("symbol")
        .agg(*means, *covariances)
        .selectExpr(
            "*", "xy / xx AS y_on_x", "xz / xx AS z_on_x", "yy - xy * xy / xx AS y_left"
        )
        .selectExpr("*", "(yz - y_on_x * xz) / y_left AS z_on_y")
        .selectExpr("*", "zz - z_on_x * xz - z_on_y * z_on_y * y_left AS z_left")
    )
    return (
        join_lookup(features, materialize(symbol_stats, "symbol-shapes"), "symbol")
        .withColumn("x", F.expr("x - mean_x"))
        .withColumn("y", F.expr("y - mean_y - y_on_x * x"))
        .withColumn("z", F.expr("z - mean_z - z_on_x * x - z_on_y * y"))
        .selectExpr(
            *CANDLE_KEY, "x * x / xx + y * y / y_left + z * z / z_left AS score"
        )
        .withColumn("anomalous", F.col("score") > threshold)
    )
