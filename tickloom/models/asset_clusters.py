"""Cluster assets by their distribution of up, down and flat trend labels."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import TREND_LABELS
from tickloom.operators.signals import with_labels
from tickloom.operators.ticks import clean_series
from tickloom.session import materialize

SHARE_COLUMNS = tuple(f"{label}_share" for label in TREND_LABELS)
MIN_LABELLED_TICKS = 20
MAX_INITIALISATIONS = 8
MAX_ITERATIONS = 10_000
COMPACTNESS_THRESHOLD = 0.2  # Stop restarting once the cost is at most this fraction of the total sum of squares


def label_shares(ticks: DataFrame, min_ticks: int = MIN_LABELLED_TICKS) -> DataFrame:
    """Return the fraction of ticks with each label, for each asset with at least ``min_ticks`` labelled ticks."""
    share_exprs = (
        (F.count_if(F.col("trend_label") == label) / F.count("*")).alias(name)
        for label, name in zip(TREND_LABELS, SHARE_COLUMNS, strict=True)
    )
    stats = (
        with_labels(clean_series(ticks))
        .rows.groupBy("asset")
        .agg(F.count("*").alias("ticks"), *share_exprs)
    )
    return stats.filter(F.col("ticks") >= min_ticks).drop("ticks")


def cluster_assets(
    ticks: DataFrame, centres_path: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each asset a ``cluster_no`` by running k-means on its label shares, and save the cluster centres.

    Clusters are numbered in ascending order of ``flat_share``.
    """
    clustered = _fit_k_means(
        materialize(label_shares(ticks), "label-shares"), num_clusters
    )
    centres = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("assets"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
    centres.write.parquet(centres_path)
    return clustered


def _fit_k_means(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, restarting with a new seed if the clusters are not compact enough."""
    total_sum_of_squares = shares.agg(
        F.count("*") * sum(F.var_pop(name) for name in SHARE_COLUMNS)
    ).first()[0]
    if not total_sum_of_squares:
        return shares.withColumn("cluster_no", F.lit(0))
    features_df = shares.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    models = []
    for seed in range(MAX_INITIALISATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-5).fit(
                features_df
            )
        )
        if models[-1].summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} steps")
        if (
            models[-1].summary.trainingCost
            <= COMPACTNESS_THRESHOLD * total_sum_of_squares
        ):
            break
    best = min(models, key=lambda model: model.summary.trainingCost)
    ranks = np.argsort(
        np.argsort(
            [
                centre[SHARE_COLUMNS.index("flat_share")]
                for centre in best.clusterCenters()
            ]
        )
    )
    cluster_no = F.lit(ranks.tolist())[F.col("prediction")]
    return best.transform(features_df).select(
        *shares.columns, cluster_no.alias("cluster_no")
    )
