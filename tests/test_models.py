"""Tests comparing the models with brute-force fits, and with simple baselines on held-out days."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from candleflow.models.activity import forecast_activity
from candleflow.models.direction import direction_examples, predict_direction
from candleflow.models.regimes import cluster_regimes
from candleflow.plans import learning
from candleflow.plans.inputs import read_usable_candles
from candleflow.schemas import CANDLE, CANDLE_KEY
from tests.building import make_candle, make_dataframe
from tests.comparing import assert_same_rows, collect_rows, values

KEY_COLUMNS = list(CANDLE_KEY)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def load_usable_candles(spark, data_dir) -> pd.DataFrame:
    return to_pandas(read_usable_candles(spark, str(data_dir))).sort_values(KEY_COLUMNS)


def join_lagged_column(
    df: pd.DataFrame, column: str, lag_seconds: int, alias: str
) -> pd.DataFrame:
    shifted = df.assign(window_start=df.window_start + timedelta(seconds=lag_seconds))
    return df.merge(
        shifted[[*KEY_COLUMNS, column]].rename(columns={column: alias}), on=KEY_COLUMNS
    )


def compute_minute_features(candles: pd.DataFrame) -> pd.DataFrame:
    grouped = candles.groupby(["symbol", candles.window_start.dt.floor("min")])
    features = {
        "activity": np.log1p(grouped.trade_count.sum().clip(lower=0)),
        "swing": np.log1p(1e4 * np.abs(np.log(grouped.high.max() / grouped.low.min()))),
    }
    return pd.DataFrame(features).reset_index()


def held_out(examples: pd.DataFrame, candles: pd.DataFrame) -> pd.Series:
    return examples.window_start >= candles.window_start.max().floor("D")


@pytest.fixture(params=["captured", "awkward"])
def folder(request, data_dirs):
    return data_dirs[request.param]


@pytest.mark.parametrize(
    "query",
    [
        learning.forecast_minute_activity,
        learning.predict_next_candle_direction,
        learning.cluster_market_regimes,
        learning.score_candle_anomalies,
        learning.fit_garch_volatility,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, str(data_dirs["empty"])).collect() == []


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, folder):
    expected = []
    for symbol, group in load_usable_candles(spark, folder).groupby("symbol"):
        ranges = np.log1p(1e4 * np.abs(np.log(group.high / group.low)))
        features = np.column_stack(
            [np.log(group.volume), np.log1p(group.trade_count.clip(0)), ranges]
        )
        centred = features - features.mean(axis=0)
        inv_covariance = np.linalg.inv(
            centred.T @ centred / len(group) + 1e-6 * np.eye(3)
        )
        for start, score in zip(
            group.window_start, (centred @ inv_covariance * centred).sum(1).tolist()
        ):
            key = {"symbol": symbol, "window_start": start.to_pydatetime()}
            expected.append({**key, "score": score, "anomalous": score > 16})
    assert_same_rows(learning.score_candle_anomalies(spark, str(folder)), expected)


def test_garch_fit_minimizes_loss_over_parameter_grid(spark, folder):
    def evaluate_garch(squared_returns, alpha, beta):
        variance, loss = squared_returns.mean(), 0
        for squared_return in squared_returns:
            loss = loss + np.log(variance) + squared_return / variance
            variance = (
                squared_returns.mean() * (1 - alpha - beta)
                + alpha * squared_return
                + beta * variance
            )
        return loss / len(squared_returns), np.sqrt(variance)

    param_grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    result_df = learning.fit_garch_volatility(spark, str(folder))
    fits = {row["symbol"]: row for row in collect_rows(result_df)}
    lagged = join_lagged_column(
        load_usable_candles(spark, folder), "last_price", 5, "previous"
    )
    for symbol, group in lagged.groupby("symbol"):
        squared_returns = np.log(group.last_price / group.previous).to_numpy() ** 2
        if len(squared_returns) >= 10 and squared_returns.any():
            fit = fits.pop(symbol)
            expected = (
                len(squared_returns),
                squared_returns.mean(),
                *evaluate_garch(squared_returns, fit["alpha"], fit["beta"]),
            )
            metric_names = ("return_count", "mean_square", "loss", "next_volatility")
            assert [fit[name] for name in metric_names] == pytest.approx(
                expected, rel=1e-9, abs=0
            )
            assert (
                fit["loss"]
                <= evaluate_garch(squared_returns, *param_grid)[0].min() + 1e-9
            )
    assert not fits


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_activity_forecast_beats_naive_and_mean_baselines(spark, data_root, size):
    candles = load_usable_candles(spark, data_root / size)
    examples = join_lagged_column(
        compute_minute_features(candles), "activity", 60, "previous"
    )
    test_mask = held_out(examples, candles)
    result = to_pandas(learning.forecast_minute_activity(spark, str(data_root / size)))
    scored = examples[test_mask].merge(
        result.rename(columns={"minute_start": "window_start"}), on=KEY_COLUMNS
    )
    assert len(scored) == len(result) == test_mask.sum()
    assert np.allclose(scored.actual, scored.activity)

    def mean_squared_error(forecast):
        return ((forecast - scored.actual) ** 2).mean()

    mean_activity = scored.symbol.map(
        examples[~test_mask].groupby("symbol").activity.mean()
    )
    baseline_mse = min(
        mean_squared_error(scored.previous),
        mean_squared_error(mean_activity.fillna(scored.previous)),
    )
    assert mean_squared_error(scored.forecast) <= 0.95 * baseline_mse


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_direction_model_beats_previous_move_frequency_baseline(spark, data_root, size):
    candles = load_usable_candles(spark, data_root / size)
    lag2_prices = join_lagged_column(candles, "last_price", 10, "earlier")[
        [*KEY_COLUMNS, "earlier"]
    ]
    examples = join_lagged_column(candles, "last_price", 5, "previous").merge(
        lag2_prices, on=KEY_COLUMNS
    )
    examples["up"] = examples.last_price > examples.previous
    examples["move"] = np.sign(examples.previous - examples.earlier)
    test_mask = held_out(examples, candles)
    result = to_pandas(
        learning.predict_next_candle_direction(spark, str(data_root / size))
    )
    scored = examples[test_mask].merge(result, on=KEY_COLUMNS)
    assert len(scored) == len(result) == test_mask.sum()
    assert (scored.rose == scored.up).all()
    assert scored.probability.between(0, 1, inclusive="neither").all()

    def log_loss(probability):
        return -np.log(np.where(scored.rose, probability, 1 - probability)).mean()

    up_rates = (
        examples[~test_mask]
        .groupby("move")
        .up.agg(lambda up: (up.sum() + 1) / (len(up) + 2))
    )
    assert log_loss(scored.probability) <= log_loss(scored.move.map(up_rates))


@pytest.mark.parametrize(
    ("model", "time", "outcome"),
    [
        (forecast_activity, "minute_start", "actual"),
        (predict_direction, "window_start", "rose"),
    ],
)
def test_predictions_have_no_lookahead_bias(
    spark, data_dirs, tmp_path, model, time, outcome
):
    candles_df = read_usable_candles(spark, str(data_dirs["captured"]))
    original_df = model(candles_df, str(tmp_path / "original"))
    median_seconds = original_df.agg(
        F.percentile_approx(F.unix_seconds(time), 0.5)
    ).first()[0]
    cutoff = F.timestamp_seconds(F.lit(median_seconds))
    factor = F.when(F.col("window_start") >= cutoff, 3).otherwise(1)
    perturbed_df = candles_df.withColumns(
        {n: F.col(n) * factor for n in ("trade_count", "last_price")}
    )

    def filter_to_cutoff(df):
        return df.where(F.col(time) <= cutoff).drop(outcome)

    retrained_df = model(perturbed_df, str(tmp_path / "altered"))
    assert_same_rows(
        filter_to_cutoff(retrained_df), filter_to_cutoff(original_df), 1e-6
    )


def test_saved_direction_model_reproduces_probabilities(spark, data_dirs, tmp_path):
    candles_df = read_usable_candles(spark, str(data_dirs["captured"]))
    result_df = predict_direction(candles_df, str(tmp_path)).withColumnRenamed(
        "probability", "direct"
    )
    saved_model = PipelineModel.load(str(tmp_path / "regression"))
    rescored_df = saved_model.transform(direction_examples(candles_df))
    pairs = (
        result_df.join(rescored_df, KEY_COLUMNS)
        .select("direct", "probability")
        .collect()
    )
    assert pairs and all(
        math.isclose(expected, probabilities[1]) for expected, probabilities in pairs
    )


def test_models_fall_back_without_training_data(spark, tmp_path):
    candles_df = make_dataframe(
        spark, CANDLE, [make_candle("AAA", seconds) for seconds in (50, 55, 60)]
    )
    assert values(
        predict_direction(candles_df, str(tmp_path)), "probability"
    ) == pytest.approx([0.5])
    assert values(forecast_activity(candles_df, str(tmp_path)), "forecast") == [
        math.log(5)
    ]


def test_regime_clustering_is_close_to_best_kmeans_restart(spark, folder):
    result = to_pandas(learning.cluster_market_regimes(spark, str(folder)))
    result = result.sort_values(["symbol", "minute_start"])
    features = result[["activity", "swing"]].to_numpy()
    assert np.allclose(
        features,
        compute_minute_features(load_usable_candles(spark, folder))[
            ["activity", "swing"]
        ],
    )
    assert sorted(set(result.regime)) == [0, 1, 2, 3]
    assert result.groupby("regime").swing.mean().is_monotonic_increasing

    points = features / features.std(axis=0)
    rng = np.random.default_rng(5)

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_kmeans_cost():
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        return squared_distances(centroids).min(axis=1).sum()

    labels = result.regime.to_numpy()
    model_distances = squared_distances(compute_centroids(labels))
    assert (model_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert model_distances[np.arange(len(model_distances)), labels].sum() <= 1.02 * min(
        compute_kmeans_cost() for _ in range(40)
    )


@pytest.mark.parametrize(
    ("highs", "regimes"),
    [
        ([100, 100], [0, 0]),
        ([100, 101, 100], [0, 1, 0]),
        ([100, 100.00001, 100.00002, 900, 900], [0, 1, 2, 3, 3]),
    ],
)
def test_regime_count_matches_distinct_point_count(spark, tmp_path, highs, regimes):
    rows = [
        make_candle("AAA", 60 * n, high=float(high)) for n, high in enumerate(highs)
    ]
    result_df = cluster_regimes(make_dataframe(spark, CANDLE, rows), str(tmp_path))
    assert [
        regime for _, regime in values(result_df, "minute_start", "regime")
    ] == regimes
    assert values(spark.read.parquet(str(tmp_path / "centres")), "regime") == sorted(
        set(regimes)
    )


@pytest.mark.parametrize("minutes", [0, 3])
def test_activity_model_is_saved_with_little_or_no_history(spark, tmp_path, minutes):
    train_rows = [make_candle("AAA", 60 * n, trade_count=n * n) for n in range(minutes)]
    test_rows = [make_candle("AAA", 86_400), make_candle("AAA", 86_460)]
    forecasts_df = forecast_activity(
        make_dataframe(spark, CANDLE, train_rows + test_rows), str(tmp_path)
    )
    (forecast,) = values(forecasts_df, "forecast")

    regression = PipelineModel.load(f"{tmp_path}/regression").stages[-1]
    previous = np.log(3)
    mean_activity = dict(spark.read.parquet(f"{tmp_path}/levels").collect()).get(
        "AAA", previous
    )
    correction = regression.coefficients.dot(
        [previous - mean_activity, previous - mean_activity, -previous, 0]
    )
    assert forecast == pytest.approx(
        (previous + mean_activity) / 2 + regression.intercept + correction
    )
