"""Clustering of items by the seasonal profile of their issues."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from stockcast.functions.formulas import with_columns, to_aliased_columns, total
from stockcast.operators.series import filter_by_years
from stockcast.session import run_concurrently

_MONTHS = range(12)


def compute_seasonal_profiles(
    issues: DataFrame, years: Sequence[int], min_rows: int
) -> DataFrame:
    """Compute ``shape``, the share of issues in each calendar month, for items with at least ``min_rows`` issues."""
    valid_issues = with_columns(
        filter_by_years(issues.filter("item_id IS NOT NULL AND qty > 0"), years),
        m="month(txn_date)",
    )
    share_exprs = ", ".join(
        f"count_if(m = {month + 1}) / count(*)" for month in _MONTHS
    )
    profiles = valid_issues.groupBy("item_id").agg(
        *to_aliased_columns(issue_rows="count(*)", shape=f"array({share_exprs})")
    )
    return with_columns(
        profiles.filter(f"issue_rows >= {min_rows}"),
        peak_month="int(array_position(shape, array_max(shape)))",
    )


def cluster_seasonal_profiles(
    profiles: DataFrame, n_clusters: int, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id`` and ``centre_distance``, the distance to the mean profile of the cluster.

    K-means can converge to a poor local optimum, so it is run with ``n_init`` seeds and the lowest-cost model is used.
    """
    # MLlib fails unless initialisation samples k distinct profiles, so cap k and use one init step per cluster.
    k = profiles.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        return with_columns(profiles, cluster_id="0", centre_distance="0D")
    vectorized = profiles.withColumn("features", array_to_vector(col("shape")))
    estimators = [
        KMeans(k=k, initSteps=k, seed=seed, tol=1e-3, predictionCol="cluster_id")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, vectorized) for estimator in estimators],
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectorized
    )
    mean_exprs = ", ".join(f"avg(shape[{month}])" for month in _MONTHS)
    centroids = clustered.groupBy("cluster_id").agg(
        *to_aliased_columns(centre=f"array({mean_exprs})")
    )
    distance_expr = f"sqrt{total([f'pow(shape[{month}] - centre[{month}], 2)' for month in _MONTHS])}"
    return with_columns(
        clustered.join(broadcast(centroids), "cluster_id"),
        centre_distance=distance_expr,
    )
