"""Segment repositories by popularity and activity using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from forgelake.session import run_concurrently
from forgelake.sources.scratch import materialize

FEATURES = ("stargazers_count", "forks_count", "recent_commits", "total_prs")
NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

# The row solver, unlike the block solver, handles fewer distinct points than clusters.
FIT_PARAMS = {"solver": "row", "tol": 0.02, "maxIter": 30}


def segment(metrics: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each repository to a ``segment`` and compute its Euclidean ``distance`` from the segment's centroid."""
    scaled_df = _standardize_features(metrics)
    if scaled_df.isEmpty():
        return scaled_df.selectExpr("repo_id", "0 AS segment", "0D AS distance")
    vectors = scaled_df.withColumn("features", array_to_vector(array(*FEATURES)))
    estimators = (
        KMeans(k=num_segments, seed=seed, predictionCol="segment", **FIT_PARAMS)
        for seed in SEEDS
    )
    models = run_concurrently(
        metrics.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )

    # One row per segment, so the centroids are small enough to broadcast.
    centroids = assignments.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURES)
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURES
    )
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        "repo_id", "segment", f"sqrt({squared_distance_sql}) AS distance"
    )


def _standardize_features(metrics: DataFrame) -> DataFrame:
    """Log-transform each feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_columns = (log1p(greatest(name, lit(0))).alias(name) for name in FEATURES)
    log_features = materialize(metrics.select("repo_id", *log_columns), "features")
    stat_exprs = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    feature_stats = log_features.agg(*stat_exprs).first()
    scaled_columns = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    }
    return log_features.withColumns(scaled_columns)
