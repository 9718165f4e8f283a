"""K-means clustering of participants by app category usage."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key, to_number
from panelwash.operators.selection import filter_variables
from panelwash.schema import READING_KEY
from panelwash.sources.scratch import checkpoint
from panelwash.sources.tables import create_small_table
from panelwash.study import APP_VARIABLES

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 8
_MAX_ITERATIONS = 300

# A single initialisation can converge to a poor local optimum, so keep the best of several runs.
_N_INIT = 3
_MAX_STARTS = 20


def cluster_participants(
    readings_df: DataFrame,
    variables: Sequence[str] = APP_VARIABLES,
    k: int = 4,
    min_uses: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Assign each participant with at least ``min_uses`` app uses to one of ``k`` clusters using k-means.

    A participant's profile is the fraction of their uses in each variable, and ``distance`` is its Euclidean distance
    to the centroid. Duplicate readings count once. With at most ``k`` distinct profiles, each gets its own cluster.
    """
    counts = [F.count_if(F.col("variable") == name) for name in variables]
    profiles_df = checkpoint(
        filter_variables(readings_df, variables)
        .where(has_full_key() & to_number(F.col("value")).isNotNull())
        .select(*READING_KEY)
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("n_uses"),
            F.array(*[count / F.count("*") for count in counts]).alias("profile"),
        )
        .where(F.col("n_uses") >= min_uses)
    )

    clustered_df = _assign_clusters(profiles_df, k, seed)
    means = [F.avg(F.col("profile")[index]) for index in range(len(variables))]
    centroids_df = clustered_df.groupBy("cluster").agg(F.array(*means).alias("centre"))
    squared_distance = sum(
        (F.col("profile")[index] - F.col("centre")[index]) ** 2
        for index in range(len(variables))
    )
    joined_df = clustered_df.join(F.broadcast(centroids_df), "cluster")
    return joined_df.select(
        "id", "n_uses", "cluster", F.sqrt(squared_distance).alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column, ensuring that no cluster is empty."""
    distinct_df = checkpoint(profiles_df.groupBy("profile").count())
    n_distinct = distinct_df.count()
    if n_distinct <= k:
        assignments = enumerate(sorted(row.profile for row in distinct_df.collect()))
        assignments_df = create_small_table(
            profiles_df.sparkSession, assignments, "cluster int, profile array<double>"
        )
        return profiles_df.join(F.broadcast(assignments_df), "profile")

    # The initial centroids depend on partitioning and row order, so repartition and sort deterministically.
    n_partitions = max(math.ceil(n_distinct / _PROFILES_PER_TASK), _MIN_TASKS)
    points_df = distinct_df.repartition(n_partitions, "profile").sortWithinPartitions(
        "profile"
    )
    features = array_to_vector(F.col("profile"))
    models = list(
        islice(
            _iter_valid_models(
                checkpoint(points_df.withColumn("features", features)), k, seed
            ),
            _N_INIT,
        )
    )
    if not models:
        raise ArithmeticError(
            f"k-means did not converge, or left a cluster empty, from {_MAX_STARTS} different starts"
        )
    # Round the cost so that ties resolve to the first model, regardless of floating-point summation order.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(profiles_df.withColumn("features", features))


def _iter_valid_models(
    points_df: DataFrame, k: int, seed: int
) -> Iterator[KMeansModel]:
    """Yield converged models with no empty cluster, trying successive seeds. Falls back from k-means|| to random init."""
    kmeans = KMeans(
        predictionCol="cluster",
        weightCol="count",
        k=k,
        maxIter=_MAX_ITERATIONS,
        tol=1e-6,
    )
    for attempt in range(_MAX_STARTS):
        kmeans.setParams(
            seed=seed + attempt, initMode="k-means||" if attempt < _N_INIT else "random"
        )
        model = kmeans.fit(points_df)
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            yield model
