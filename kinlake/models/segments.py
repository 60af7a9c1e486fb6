"""User segmentation by visit frequency, message volume and spend."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from kinlake.gold.activity import activity_per_user
from kinlake.models.classifier import MAX_ITERATIONS, require_convergence
from kinlake.runtime import checkpoint, run_concurrently

MEASURES = ("active_days", "sessions", "messages", "spend")
MIN_STDDEV = 1e-12


def segment_users(
    activity: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Aggregate daily activity per user and assign a ``segment``, where 0 is the least engaged.

    The totals are heavy-tailed, so k-means runs on their standardised logarithms. It can converge to a poor
    local optimum, so the restart with the lowest training cost is kept.
    """
    totals = activity_per_user(activity).withColumn(
        "spend", col("spend").cast("double")
    )
    users = checkpoint(totals.select("user_id", *MEASURES))
    features = _standardise_features(
        users, [log1p(greatest(name, lit(0))) for name in MEASURES]
    )
    if not features:
        return users.withColumn("segment", lit(0))

    train_df = users.select(array_to_vector(array(*features)).alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01)
        for seed in range(num_restarts)
    ]
    fit_tasks = [partial(estimator.fit, train_df) for estimator in estimators]
    best_model = min(
        run_concurrently(users.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    require_convergence(best_model.summary.numIter)

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - float(mean)) ** 2
            for feature, mean in zip(features, centroid, strict=True)
        )

    distances = array(
        *(
            squared_distance(centroid)
            for centroid in sorted(best_model.clusterCenters(), key=sum)
        )
    )
    return users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev is not None and stddev > MIN_STDDEV
    ]
