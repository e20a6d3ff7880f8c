"""K-means clustering of vectors into a given number of clusters."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, when, xxhash64

from shelfwise.functions.arrays import to_matrix
from shelfwise.functions.vectors import distance, elementwise
from shelfwise.operators.centres import assign_to_centres, cell_means

# k-means has converged once this fraction of the vectors is closest to its own cluster's mean.
CONVERGENCE_THRESHOLD = 0.99

INITIAL_ITERATIONS = 25
_VECTORS_PER_TASK = 50_000


def cluster_vectors(vectors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means and return (id, cluster_no, distance), with the distance to the mean of the row's cluster.

    Clusters are never empty, and there are fewer than ``n_clusters`` only if there are fewer distinct vectors.
    They are numbered from 0 in order of their smallest id.
    """
    vectors = vectors.select("id", "features")
    n_vectors = vectors.count()
    if not n_vectors:
        return vectors.select(
            "id", lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )
    centroids = _refine_centres(
        vectors, _fit_centres(vectors, n_vectors, n_clusters, seed)
    )
    assignments = assign_to_centres(vectors, centroids)
    rank = centroids.shape[1]
    vector_hash = xxhash64("features")
    while True:
        cluster_stats = assignments.groupBy("cell").agg(
            F.min("id").alias("first_id"),
            elementwise("avg(features[{i}])", rank).alias("mean"),
            (F.min(vector_hash) != F.max(vector_hash)).alias("is_mixed"),
        )
        clusters = sorted(cluster_stats.collect(), key=lambda cluster: cluster.first_id)
        splittable_cells = [cluster.cell for cluster in clusters if cluster.is_mixed]
        if len(clusters) >= n_clusters or not splittable_cells:
            break
        # Reseed an empty cluster with the vector farthest from its centroid, among clusters that can be split.
        farthest_hash = (
            assignments.filter(col("cell").isin(splittable_cells))
            .orderBy(desc("to_centre"), "id")
            .select(vector_hash)
            .first()[0]
        )
        assignments = assignments.withColumn(
            "cell",
            when(vector_hash == farthest_hash, -len(clusters)).otherwise(col("cell")),
        )

    cluster_lookup = vectors.sparkSession.createDataFrame(
        [
            (cluster.cell, cluster_no, cluster.mean)
            for cluster_no, cluster in enumerate(clusters)
        ],
        "cell int, cluster_no int, mean array<double>",
    )
    members = assignments.join(broadcast(cluster_lookup), "cell")
    return members.select(
        "id", "cluster_no", distance("features", "mean", rank).alias("distance")
    )


def _fit_centres(
    vectors: DataFrame, n_vectors: int, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit initial centroids with MLlib k-means.

    Its initialization depends on partitioning and row order, so repartition and sort first to make it deterministic.
    """
    n_partitions = 1 + n_vectors // _VECTORS_PER_TASK
    sorted_vectors = vectors.repartition(n_partitions, "id").sortWithinPartitions("id")
    points = sorted_vectors.select(array_to_vector("features").alias("features"))
    model = KMeans(
        k=max(n_clusters, 2), seed=seed, maxIter=INITIAL_ITERATIONS, tol=0.0
    ).fit(points)
    return np.array(model.clusterCenters())[:n_clusters]


def _refine_centres(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd iterations until convergence.

    Stop when the next one would leave at least ``CONVERGENCE_THRESHOLD`` of the assignments unchanged, or would not
    reduce the sum of squared distances.
    """
    while True:
        assignments = assign_to_centres(vectors, centroids)
        cells = cell_means(assignments, centroids.shape[1]).toArrow()
        means = centroids.copy()
        means[np.asarray(cells["cell"])] = to_matrix(cells["centre"])
        reassigned = assign_to_centres(
            assignments.selectExpr(
                "features", "cell AS before", "to_centre AS earlier"
            ),
            means,
        )
        unchanged_fraction, cost_decreased = reassigned.selectExpr(
            "avg(int(cell = before))",
            "sum(to_centre * to_centre) < sum(earlier * earlier)",
        ).first()
        if unchanged_fraction >= CONVERGENCE_THRESHOLD or not cost_decreased:
            return centroids
        centroids = means
