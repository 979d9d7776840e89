"""Market regime detection using k-means on per-minute activity and swing."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.times import MINUTE
from candleflow.models.features import activity, swing
from candleflow.operators.candles import resample
from candleflow.sinks.whole_table import replace_table
from candleflow.workspace import materialize

_FEATURES = ("activity", "swing")
# Maximum number of bins per feature in the histogram used to initialize the centroids.
_GRID = 64
_NUM_RESTARTS = 24
_MAX_ITERATIONS = 100
# The fit has converged when less than this fraction of rows would change cluster.
_CONVERGENCE_TOLERANCE = 0.005

logger = logging.getLogger(__name__)


def cluster_regimes(
    candles: DataFrame, folder: str, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a ``regime`` (0 is the calmest) to each symbol and minute, and save the centroids.

    K-means is sensitive to initialization, and many restarts on the full dataset would take
    hundreds of scans. The restarts run on a fixed-size histogram instead, and only the best result
    is refined on the full dataset, which usually takes a single pass.
    """
    minute_features = materialize(
        resample(candles, MINUTE).select(
            "symbol",
            F.col("window_start").alias("minute_start"),
            activity(F.col("trade_count")).alias("activity"),
            swing(F.col("high"), F.col("low")).alias("swing"),
        ),
        "minute-features",
    )
    agg_exprs = [
        agg_func(name)
        for agg_func in (F.min, F.max, F.stddev_pop)
        for name in _FEATURES
    ]
    mins, maxs, stddevs = np.array(
        minute_features.agg(*agg_exprs).first(), float
    ).reshape(3, -1)
    if np.isnan(mins).any():
        return minute_features.withColumn("regime", F.lit(0))

    scale = np.where(maxs > mins, stddevs, 1.0)
    bin_widths = np.where(maxs > mins, (maxs - mins) / _GRID, 1.0)
    bins = [
        F.floor(F.col(name) / float(width))
        for name, width in zip(_FEATURES, bin_widths)
    ]
    _, points, weights = _group_means(minute_features, bins, scale)
    initial_centroids = _initialize_centroids(
        points, weights, num_regimes, np.random.default_rng(seed)
    )
    centroids, means = _refine_centroids(
        minute_features, initial_centroids, scale, num_regimes
    )

    regime_ids = np.argsort(np.lexsort(means.T))
    columns = {"regime": regime_ids.astype(np.int32)}
    for axis, name in enumerate(_FEATURES):
        columns[name] = centroids[:, axis] * scale[axis]
        columns[f"{name}_scale"] = np.full(len(centroids), scale[axis])
    centroid_table = minute_features.sparkSession.createDataFrame(
        pa.table(columns)
    ).coalesce(1)
    replace_table(centroid_table, f"{folder}/centres")
    return minute_features.withColumn(
        "regime",
        F.lit(regime_ids.tolist())[_nearest_centroid(centroids, scale)["index"]],
    )


def _nearest_centroid(centroids: np.ndarray, scale: np.ndarray) -> Column:
    """Return a struct with the squared ``distance`` and ``index`` of the nearest scaled centroid."""

    def distance_sql(index: int, centroid: list[float]) -> str:
        axes = zip(_FEATURES, scale.tolist(), centroid)
        distance = " + ".join(
            f"pow({name} / {std!r}D - {coord!r}D, 2)" for name, std, coord in axes
        )
        return f"struct({distance} AS distance, {index} AS index)"

    candidates = [
        F.expr(distance_sql(*entry)) for entry in enumerate(centroids.tolist())
    ]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def _group_means(
    minute_features: DataFrame, labels: list[Column], scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by integer ``labels`` and return each group's labels, scaled mean and row count.

    The result is collected to the driver, so ``labels`` must have low cardinality.
    """
    group_keys = [label.alias(f"label_{index}") for index, label in enumerate(labels)]
    groups = minute_features.groupBy(*group_keys).agg(
        *[F.avg(name) for name in _FEATURES], F.count("*")
    )
    rows = np.array(sorted(groups.collect()))
    return (
        rows[:, : len(labels)].astype(int),
        rows[:, len(labels) : -1] / scale,
        rows[:, -1],
    )


def _weighted_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    member_weights = (labels == np.unique(labels)[:, None]) * weights
    return member_weights @ points / member_weights.sum(axis=1, keepdims=True)


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on the weighted histogram bins."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points - centroids[:, None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < num_clusters and sampling_weights.any():
            seed_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[seed_indices]).min(
                axis=0
            )
        centroids = points[seed_indices]
        for _ in range(_MAX_ITERATIONS):
            new_centroids = _weighted_means(
                points, weights, squared_distances(centroids).argmin(axis=0)
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    def cost(centroids: np.ndarray) -> float:
        return weights @ squared_distances(centroids).min(axis=0)

    return min((run_kmeans() for _ in range(_NUM_RESTARTS)), key=cost)


def _refine_centroids(
    minute_features: DataFrame,
    centroids: np.ndarray,
    scale: np.ndarray,
    num_clusters: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on the full dataset and return the centroids and their cluster means.

    A missing or empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids, scale)
        labels, means, _ = _group_means(minute_features, [nearest["index"]], scale)
        result = centroids[labels[:, 0]], means
        if len(means) < num_clusters:
            outlier = F.max(F.struct(nearest["distance"], *_FEATURES))
            distance, *farthest_point = minute_features.agg(outlier).first()[0]
            if distance > np.finfo(float).eps:
                centroids = np.vstack([result[0], farthest_point / scale])
                continue
        is_reassigned = (
            nearest["index"]
            != F.lit(labels[:, 0].tolist())[_nearest_centroid(means, scale)["index"]]
        )
        if (
            minute_features.agg(F.avg(is_reassigned.cast("int"))).first()[0]
            < _CONVERGENCE_TOLERANCE
        ):
            return result
        centroids = means
    logger.warning("the regimes have not settled after %d passes", _MAX_ITERATIONS)
    return result
