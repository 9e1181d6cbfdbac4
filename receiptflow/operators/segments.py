"""Customer segmentation using k-means on purchase frequency, basket size and basket value.

Centroids are initialized from the best single-feature quantile split, and no iteration increases
the cost, so the clusters are at least as compact as any such split. MLlib's ``KMeans`` does not
accept initial centroids and cannot guarantee this.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.receipts import filter_countable_receipts
from receiptflow.workspace import materialize

BEHAVIOR_COLUMNS = ("receipt_count", "mean_items", "mean_value")
_SCALED_FEATURE_COLUMNS = tuple(f"scaled_{feature}" for feature in BEHAVIOR_COLUMNS)


class _ClusteringResult(NamedTuple):
    """Cluster centroids and the mean squared distance from customers to their assigned centroid."""

    centres: np.ndarray
    scatter: float


def build_customer_features(receipts: DataFrame) -> DataFrame:
    return (
        filter_countable_receipts(receipts)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("receipt_count"),
            F.avg("item_count").alias("mean_items"),
            F.avg("amount").alias("mean_value"),
        )
    )


def segment_customers(
    features: DataFrame, num_segments: int = 4, tolerance: float = 0.002
) -> DataFrame:
    """Add ``segment``, iterating until the relative cost improvement is at most ``tolerance``."""
    points = _standardize_features(materialize(features, "habits"))
    probabilities = [i / num_segments for i in range(1, num_segments)]
    quantiles = points.agg(
        *(F.percentile_approx(name, probabilities) for name in _SCALED_FEATURE_COLUMNS)
    ).first()
    if quantiles[0] is None:
        return features.withColumn("segment", F.lit(0))
    initial_assignments = [
        sum((F.col(name) > quantile).cast("int") for quantile in feature_quantiles)
        for name, feature_quantiles in zip(
            _SCALED_FEATURE_COLUMNS, quantiles, strict=True
        )
    ]
    best = min(
        _evaluate_clusterings(points, initial_assignments),
        key=lambda clustering: clustering.scatter,
    )
    while True:
        centroids = _reseed_empty_clusters(points, best.centres, num_segments)
        previous, (best,) = best, _evaluate_clusterings(
            points, [_nearest_centroid(centroids)]
        )
        if best.scatter >= previous.scatter * (1 - tolerance):
            return points.select(
                *features.columns, _nearest_centroid(best.centres).alias("segment")
            )


def _standardize_features(features: DataFrame) -> DataFrame:
    log_columns = [
        F.log1p(F.greatest(F.col(feature), F.lit(0))) for feature in BEHAVIOR_COLUMNS
    ]
    moments = features.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in log_columns)
    ).first()
    return features.withColumns(
        {
            name: (column - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
            for name, column, (mean, stddev) in zip(
                _SCALED_FEATURE_COLUMNS, log_columns, moments, strict=True
            )
        }
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        deltas = [
            F.col(name) - coordinate
            for name, coordinate in zip(_SCALED_FEATURE_COLUMNS, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance, centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _evaluate_clusterings(
    points: DataFrame, assignments: list[Column]
) -> list[_ClusteringResult]:
    """Evaluate several clusterings in one pass, collecting one row per cluster to the driver."""
    cluster_stats = (
        points.select(
            *_SCALED_FEATURE_COLUMNS,
            F.posexplode(F.array(*assignments)).alias("way", "group"),
        )
        .groupBy("way", "group")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, _SCALED_FEATURE_COLUMNS)).alias("centre"),
            sum(map(F.var_pop, _SCALED_FEATURE_COLUMNS)).alias("scatter"),
        )
        .collect()
    )
    clusterings = [
        list(clusters)
        for _, clusters in groupby(sorted(cluster_stats), lambda cluster: cluster.way)
    ]
    return [
        _ClusteringResult(
            np.array([cluster.centre for cluster in clusters]),
            np.average(
                [cluster.scatter for cluster in clusters],
                weights=[cluster.size for cluster in clusters],
            ),
        )
        for clusters in clusterings
    ]


def _reseed_empty_clusters(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    while len(centroids) < num_segments:
        farthest = F.max(
            F.struct(
                F.array_min(_squared_distances(centroids)), *_SCALED_FEATURE_COLUMNS
            )
        )
        centroids = np.vstack([centroids, points.agg(farthest).first()[0][1:]])
    return centroids
