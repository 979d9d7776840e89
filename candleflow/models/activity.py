"""Next-minute trading activity forecasts for each symbol."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.times import MICROS_PER_SECOND, MINUTE
from candleflow.models.features import activity, fit_linear, last_day_start
from candleflow.operators.candles import resample
from candleflow.operators.joins import join_lookup
from candleflow.operators.series import lag_by_time, with_bounded_window_columns
from candleflow.schemas import CANDLE_KEY
from candleflow.sinks.whole_table import replace_and_read
from candleflow.workspace import materialize

_RECENT_SECONDS = 15 * MINUTE
_CLOSING_SECONDS = 20
# Prior weight of the baseline forecast, as an equivalent number of training examples.
_PRIOR_EXAMPLES = 30


def activity_examples(candles: DataFrame) -> DataFrame:
    """Build the ``actual`` activity and lag features for each minute that follows an active one.

    The features are the activity of the ``previous`` minute, its ``closing`` seconds and ``recent``
    minutes, plus ``lead_in``, the fraction of the previous minute elapsed before its first candle.
    """
    second = F.pmod(F.unix_seconds("window_start"), F.lit(MINUTE))
    trade_count = F.col("trade_count")
    closing_trades = F.sum(F.when(second >= MINUTE - _CLOSING_SECONDS, trade_count))
    extra_aggs = [
        activity(closing_trades).alias("closing"),
        (F.min(second) / MINUTE).alias("lead_in"),
    ]
    minute_features = resample(candles, MINUTE, extra_aggs).select(
        *CANDLE_KEY, activity(trade_count).alias("actual"), "closing", "lead_in"
    )
    lagged = with_bounded_window_columns(
        minute_features,
        lambda window: {
            "previous": lag_by_time("actual", window, MINUTE),
            "closing": lag_by_time("closing", window, MINUTE),
            "lead_in": lag_by_time("lead_in", window, MINUTE),
            "recent": F.avg("actual").over(
                window.rangeBetween(-_RECENT_SECONDS * MICROS_PER_SECOND, -1)
            ),
        },
        _RECENT_SECONDS,
    )
    return lagged.filter(F.col("previous").isNotNull())


def forecast_activity(candles: DataFrame, folder: str) -> DataFrame:
    """Train on all days but the last, save the model under ``folder`` and forecast the last day.

    The baseline forecast averages the previous minute's activity and the symbol's mean activity.
    A single ridge regression, shared by all symbols, is fitted to the baseline's residuals.
    """
    is_holdout = F.col("window_start") >= last_day_start(candles)
    examples = materialize(activity_examples(candles), "activity-examples")
    symbol_means = (
        examples.filter(~is_holdout)
        .groupBy("symbol")
        .agg(F.avg("actual").alias("usual"))
    )
    saved_means = replace_and_read(symbol_means, f"{folder}/levels")

    mean_activity = F.coalesce("usual", "previous")
    features = {
        "previous_excess": F.col("previous") - mean_activity,
        "recent_excess": F.col("recent") - mean_activity,
        "closing_excess": F.col("closing") - F.col("previous"),
        "lead_in": F.col("lead_in"),
    }
    forecast = (F.col("previous") + mean_activity) / 2
    dataset = join_lookup(examples, saved_means, "symbol", "left").withColumns(features)
    label = (F.col("actual") - forecast).alias("label")
    # Two synthetic zero-residual examples keep the regression solvable with little or no data.
    prior_features = [F.col("id").cast("double").alias(name) for name in features]
    prior = candles.sparkSession.range(2, numPartitions=1).select(
        *prior_features, F.lit(0.0)
    )
    training = dataset.filter(~is_holdout).select(*features, label).union(prior)

    regression = LinearRegression(
        solver="normal", regParam=_PRIOR_EXAMPLES / training.count()
    )
    forecast += fit_linear(regression, training, list(features), folder)
    return dataset.filter(is_holdout).select(
        "symbol",
        F.col("window_start").alias("minute_start"),
        "actual",
        forecast.alias("forecast"),
    )
