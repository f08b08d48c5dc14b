"""Subscriber segmentation, so that dry runs and spot checks can cover every segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_distinct, lit, log1p

from carryover.model import ACCUMULATOR
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Warehouse

_MAX_FIT_ATTEMPTS = 5


def segment_subscribers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    n_segments: int = 5,
) -> DataFrame:
    """Cluster subscribers with k-means on distinct code count and mean and peak log usage."""
    accumulators_df = Warehouse(spark, data_dir, store_dir)[ACCUMULATOR.table]
    log_usage = log1p(F.abs("amount"))
    # Materialize so that training and prediction see identical floating-point means.
    subscribers_df = materialize(
        accumulators_df.dropna(subset=["subskey", "cumulateid", "amount"])
        .groupBy("subskey")
        .agg(
            count_distinct("cumulateid").alias("n_codes"),
            avg(log_usage).alias("log_mean"),
            F.max(log_usage).alias("log_max"),
        )
    )
    if subscribers_df.isEmpty():
        return subscribers_df.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array("n_codes", "log_mean", "log_max"))
    features_df = subscribers_df.withColumn("features", feature_vector)
    return _fit_kmeans(features_df, n_segments).transform(features_df).drop("features")


def _fit_kmeans(features_df: DataFrame, n_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty.

    Uses enough initialization steps to find all distinct points.
    """
    kmeans = KMeans(
        k=n_segments,
        initSteps=n_segments,
        tol=0.01,
        maxIter=50,
        predictionCol="segment",
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    return model
