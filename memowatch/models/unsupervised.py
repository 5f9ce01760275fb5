"""Unsupervised models of pair behaviour. Each pair-month is represented by its scaled ``LAGGED_FEATURES``."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from memowatch.columns import LAGGED_FEATURES, PAIR_KEYS
from memowatch.functions.fragments import aggregate, balanced_sum, double_literal
from memowatch.models.linear_algebra import build_input_array, sum_batch_statistic
from memowatch.session import checkpoint


def cluster_pairs(
    scaled_features: DataFrame, num_clusters: int = 8, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster pairs with k-means.

    Returns each pair's cluster and squared distance to its centroid, and each cluster's size and centroid.
    """
    features = checkpoint(scaled_features.select(*PAIR_KEYS, *LAGGED_FEATURES))
    vectors = features.withColumn(
        "features", array_to_vector(build_input_array(LAGGED_FEATURES))
    )
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
    ).fit(vectors)
    assignments = model.transform(vectors)
    # Recompute the centroids, because the fitted ones are one iteration behind the final assignment.
    profiles = checkpoint(
        aggregate(
            assignments,
            ["cluster"],
            {"pairs": "count(*)"} | {name: f"avg({name})" for name in LAGGED_FEATURES},
        )
    )
    centroids = broadcast(
        profiles.selectExpr(
            "cluster", *(f"{name} AS mean_{name}" for name in LAGGED_FEATURES)
        )
    )
    distance_sql = balanced_sum(
        [f"pow({name} - mean_{name}, 2)" for name in LAGGED_FEATURES]
    )
    return (
        assignments.join(centroids, "cluster").selectExpr(
            *PAIR_KEYS, "cluster", f"{distance_sql} AS squared_distance"
        ),
        profiles,
    )


def compute_anomaly_scores(
    history: DataFrame, current: DataFrame, ridge: float = 0.001
) -> DataFrame:
    """Score each ``current`` pair by its squared Mahalanobis distance from the distribution of ``history``.

    ``ridge`` is added to the diagonal of the covariance matrix. Returns no rows if ``history`` is empty.
    """
    moments = sum_batch_statistic(
        history, LAGGED_FEATURES, lambda batch: batch.T @ batch
    )
    count = moments[0, 0]
    if not count:
        return current.selectExpr(*PAIR_KEYS, "0D AS anomaly_score").where("false")
    mean = moments[0, 1:] / count
    covariance = (
        moments[1:, 1:] / count - np.outer(mean, mean) + ridge * np.eye(len(mean))
    )

    # The score is the squared norm of the feature vector after centring and whitening.
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred_exprs = [
        f"{name} - {double_literal(centre)} AS {name}"
        for name, centre in zip(LAGGED_FEATURES, mean, strict=True)
    ]
    whitened_exprs = [
        balanced_sum(
            [f"{double_literal(row[j])} * {LAGGED_FEATURES[j]}" for j in range(i + 1)]
        )
        for i, row in enumerate(whitening)
    ]
    squared_norm = balanced_sum([f"pow({expr}, 2)" for expr in whitened_exprs])
    return current.selectExpr(*PAIR_KEYS, *centred_exprs).selectExpr(
        *PAIR_KEYS, f"{squared_norm} AS anomaly_score"
    )
