"""Model training queries. Those that persist a model write it to ``save_to``, if given."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.models.activity import forecast_activity
from candleflow.models.anomalies import score_anomalies
from candleflow.models.direction import predict_direction
from candleflow.models.garch import fit_garch
from candleflow.models.price_impact import fit_impact
from candleflow.models.regimes import cluster_regimes
from candleflow.plans.inputs import read_clean_trades, read_usable_candles
from candleflow.workspace import new_folder


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price impact from order flow imbalance within a candle."""
    return fit_impact(read_clean_trades(spark, data_dir))


def forecast_minute_activity(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Forecast per-minute activity for the last day, training on the preceding days."""
    model_dir = save_to or new_folder(spark, "activity")
    return forecast_activity(read_usable_candles(spark, data_dir), model_dir)


def predict_next_candle_direction(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Predict the probability of a higher close for each candle of the last day.

    The model is trained on the preceding days.
    """
    model_dir = save_to or new_folder(spark, "direction")
    return predict_direction(read_usable_candles(spark, data_dir), model_dir)


def cluster_market_regimes(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Cluster each symbol's minutes into four regimes, from least to most volatile."""
    model_dir = save_to or new_folder(spark, "regimes")
    return cluster_regimes(read_usable_candles(spark, data_dir), model_dir)


def score_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candle's deviation from its symbol's typical volume, trade count and range."""
    return score_anomalies(read_usable_candles(spark, data_dir))


def fit_garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast the next candle's volatility."""
    return fit_garch(read_usable_candles(spark, data_dir))
