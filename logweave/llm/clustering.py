"""Centroid clustering of embeddings by scalar lookup tables.

Vectors and centroids are whole numbers. In every round a task lists, for
each dimension, the values that occur in a batch of vectors and tabulates
their squared difference from every centroid. The distances of all vectors
are then read from these tables and added up, without a multiplication per
vector, and are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import releasing, written
from logweave.llm.vectors import as_matrix, summed, whole_numbers


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to each centroid."""
    total = np.zeros((len(x), len(centroids)), np.int64)
    for dimension in range(x.shape[1]):
        values, place = np.unique(x[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        total += table[place]
    return total


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded ids have the smallest SHA-256 digests, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(draw.alias("draw"), "x").orderBy(F.col("draw").asc_nulls_last(), "x").limit(clusters).collect()
    return np.array([r.x for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch.column("x"))
        members = np.arange(len(centroids))[:, None] == squared_distances(x, centroids).argmin(1)
        # Exact: a batch's sums stay far below 2^53.
        return np.column_stack([members.astype(float) @ x, members.sum(1)]).astype(np.int64)

    found = summed(vectors, sums, (len(centroids), centroids.shape[1] + 1), "int64")
    count = found[:, -1:]
    return np.where(count > 0, found[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8, rounds: int = 10,
                    size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per vector: its nearest centroid after ``rounds`` rounds, and the distances.

    Components count as ``floor(scale * component)``. Vectors that are null,
    hold a null or non-finite component or have another length than ``size``
    are left out. Ties go to the smaller cluster number. Every row of a
    repeated or null id is a vector of its own. With fewer vectors than
    clusters each is a centroid; without vectors there are no rows. Other
    columns are not read.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (the distance summed over the cluster and over all), centroid.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("x")).where(F.size("x") == size)
    rows = written(rows, "vectors")
    centroids = first_centroids(rows, clusters, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(rows.select("x"), centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = squared_distances(as_matrix(batch.column("x")), centroids)
                cluster = far.argmin(1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)),
                                                  pa.array(far[np.arange(len(far)), cluster])], ["vec_id", "cluster", "distance"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    near = written(rows.mapInArrow(releasing(nearest), f"vec_id {id_type}, cluster int, distance long"), "nearest")
    inertia = {r.cluster: r.inertia for r in near.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = spark.createDataFrame([(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return near.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
