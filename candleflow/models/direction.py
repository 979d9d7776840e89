"""A classifier that predicts whether a symbol's next candle closes higher."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.times import add_seconds
from candleflow.models.features import fit_linear, last_day_start
from candleflow.operators.series import lag_by_time, with_bounded_window_columns
from candleflow.schemas import CANDLE_KEY
from candleflow.workspace import cached

_FEATURES = ["went_up", "went_down", "move"]
# Laplace smoothing: one example per class and direction keeps probabilities away from 0 and 1.
_PRIOR = """
    SELECT went_up, went_down, 0D AS move, explode(array(true, false)) AS rose, 1L AS weight
    FROM VALUES (true, false), (false, true), (false, false) AS moves(went_up, went_down)
"""
_MOST_LOG_ODDS = 12.0


def direction_examples(
    candles: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build the ``rose`` label and lag features for each candle that directly follows two others.

    ``move`` is the previous return in basis points on a signed log scale, rounded to one decimal.
    """
    lagged = with_bounded_window_columns(
        candles.select(*CANDLE_KEY, "last_price"),
        lambda window: {
            "previous": lag_by_time("last_price", window, window_seconds),
            "earlier": lag_by_time("last_price", window, 2 * window_seconds),
        },
        2 * window_seconds,
    )
    return lagged.dropna(subset=["previous", "earlier"]).selectExpr(
        *CANDLE_KEY,
        "last_price > previous AS rose",
        "previous > earlier AS went_up",
        "previous < earlier AS went_down",
        "rint(10 * asinh(10000 * (ln(previous) - ln(earlier)))) / 10 AS move",
    )


def predict_direction(
    candles: DataFrame, folder: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Train on all days but the last, save the model under ``folder`` and score the last day.

    The features have only a few hundred distinct values, so a single pass aggregates any amount of
    history into weighted examples. The logistic regression then iterates over only those rows.
    """
    window_start = F.col("window_start")
    split_time = last_day_start(candles)
    history = direction_examples(
        candles.filter(window_start < split_time), window_seconds
    )
    counts = history.groupBy(*_FEATURES, "rose").agg(F.count("*").alias("weight"))
    weighted = counts.unionByName(candles.sparkSession.sql(_PRIOR))
    labelled = weighted.withColumn("label", F.col("rose").cast("double"))

    # Repartitioning shuffles only the final counts. Coalescing would aggregate in a single task.
    with cached(labelled.repartition(1)) as training:
        total_weight = training.agg(F.sum("weight")).first()[0]
        regression = LogisticRegression(
            weightCol="weight", regParam=1 / total_weight, tol=1e-5
        )
        log_odds = fit_linear(regression, training, _FEATURES, folder)

    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MOST_LOG_ODDS)), F.lit(_MOST_LOG_ODDS)
    )
    probability = (1 / (1 + F.exp(-clipped_log_odds))).alias("probability")
    with_lookback = candles.filter(
        window_start >= add_seconds(split_time, -2 * window_seconds)
    )
    holdout = direction_examples(with_lookback, window_seconds).filter(
        window_start >= split_time
    )
    return holdout.select(*CANDLE_KEY, "rose", probability)
