"""Cluster accounts by their traffic sources."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, when

from viewledger.functions.traffic import (
    DEFAULT_RULES,
    Rules,
    list_categories,
    categorize_url,
)
from viewledger.session import run_together
from viewledger.sources.scratch import Scratch


def traffic_profiles(referrers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each account's `row_count` and `profile`, its share of rows per traffic source."""
    counts = referrers.groupBy(
        "userid", categorize_url("url", rules).alias("cat")
    ).count()
    shares = (
        F.sum(when(col("cat") == category, col("count")).otherwise(0)) / F.sum("count")
        for category in list_categories(rules)
    )
    return counts.groupBy("userid").agg(
        F.sum("count").alias("row_count"), array(*shares).alias("profile")
    )


def traffic_segments(
    referrers: DataFrame,
    scratch: Scratch,
    n_segments: int = 4,
    n_restarts: int = 4,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each account's k-means `segment` and its `distance` from the segment centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded fits is used.
    """
    profiles = scratch.save(traffic_profiles(referrers, rules))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    if profiles.isEmpty():
        clustered = profiles.withColumn("segment", lit(0))
    else:
        # One initialisation step per segment finds distinct centroids even if most profiles match.
        k_means = partial(KMeans, k=n_segments, initSteps=n_segments, maxIter=50)
        fit_tasks = [
            partial(k_means(seed=seed).fit, features) for seed in range(n_restarts)
        ]
        models = run_together(referrers.sparkSession, fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered = best_model.transform(features).withColumnRenamed(
            "prediction", "segment"
        )

    dims = range(len(list_categories(rules)))
    profile = col("profile")
    centroid = col("mean")
    centroids = clustered.groupBy("segment").agg(
        array(*(avg(profile[i]) for i in dims)).alias("mean")
    )
    distance = sqrt(sum((profile[i] - centroid[i]) ** 2 for i in dims))
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(broadcast(centroids), "segment").select(
        "userid", "row_count", "segment", distance.alias("distance")
    )
