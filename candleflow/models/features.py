"""Shared helpers for feature engineering, train-test splitting and model fitting."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow import files
from candleflow.functions.times import DAY


def activity(trade_count: Column) -> Column:
    """Return ``ln(1 + trade_count)``, treating negative counts as zero."""
    return F.ln(1.0 + F.greatest(trade_count, F.lit(0)))


def swing(high: Column, low: Column) -> Column:
    """Return ``ln(1 + range)``, where ``range`` is the high-low log range in basis points."""
    return F.ln(1 + 10_000 * F.abs(F.ln(high / low)))


def last_day_start(candles: DataFrame) -> Column:
    """Return the start of the last UTC day in ``candles`` as a constant, for predicate pushdown."""
    latest_seconds = candles.agg(F.max(F.unix_seconds("window_start"))).first()[0] or 0
    return F.timestamp_seconds(F.lit(latest_seconds - latest_seconds % DAY))


def fit_linear(
    estimator: Predictor, training: DataFrame, features: Sequence[str], folder: str
) -> Column:
    """Fit a linear model, save it to ``folder/regression`` and return its linear predictor.

    A column expression keeps scoring in whole-stage codegen and avoids building a vector per row.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(training)
    with files.staged(training.sparkSession, f"{folder}/regression") as staging_path:
        model.save(staging_path)
    linear_model = model.stages[-1]
    weights = zip(features, linear_model.coefficients.toArray().tolist())
    terms = (F.col(name).cast("double") * weight for name, weight in weights)
    return sum(terms, F.lit(linear_model.intercept))
