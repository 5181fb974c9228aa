"""Cluster instruments by their daily return statistics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
)
from pyspark.sql.functions import col

from rateboard.models.returns import MIN_RETURNS
from rateboard.session import materialize

FEATURES = ("volatility", "flat_share", "up_share")

# K-means can converge to a poor local optimum. Try up to MAX_INITIALIZATIONS seeds, stopping once
# the unexplained variance ratio is at or below this target.
TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.45
MAX_INITIALIZATIONS = 6
# If even the best run exceeds this ratio, the clusters are too unreliable for setting markups.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5


def compute_return_features(returns: DataFrame) -> DataFrame:
    """Compute volatility and the shares of flat and up days for each code with enough returns."""
    day_return = col("day_return")
    features = returns.groupBy("code").agg(
        count("*").alias("days"),
        stddev_samp(day_return).alias("volatility"),
        avg((day_return == 0).cast("double")).alias("flat_share"),
        avg((day_return > 0).cast("double")).alias("up_share"),
    )
    return features.filter(col("days") >= MIN_RETURNS).drop("days")


def cluster_instruments(returns: DataFrame, clusters: int = 5) -> DataFrame:
    """Assign each code with enough returns a `cluster_id`, using k-means on standardised features."""
    features = materialize(compute_return_features(returns))
    stat_exprs = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    row_count, *feature_stats = features.agg(count("*"), *stat_exprs).first()
    scaled_columns = [
        _standardise_feature(name, stats)
        for name, stats in zip(FEATURES, feature_stats, strict=True)
        if stats[2]
    ]
    if not scaled_columns:
        return features.withColumn("cluster_id", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled_columns)))
    model = _fit_kmeans(vectors, clusters, total_cost=row_count * len(scaled_columns))
    return model.transform(vectors).drop("features")


def _standardise_feature(name: str, stats: Row) -> Column:
    mean, stddev, _ = stats
    return (col(name) - mean) / stddev


def _fit_kmeans(vectors: DataFrame, clusters: int, total_cost: float) -> KMeansModel:
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
        )
        models.append(kmeans.fit(vectors))
        if (
            models[-1].summary.trainingCost
            <= TARGET_UNEXPLAINED_VARIANCE_RATIO * total_cost
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unexplained_ratio = best_model.summary.trainingCost / total_cost
    if unexplained_ratio > MAX_UNEXPLAINED_VARIANCE_RATIO:
        raise RuntimeError(
            f"the clusters leave {unexplained_ratio:.0%} of the variance unexplained"
        )
    return best_model
