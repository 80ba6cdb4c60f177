"""Deterministic k-means that returns the same non-empty clusters regardless of partitioning.

MLlib's initialisation depends on the partitioning and may return fewer clusters than requested. Here k-means++
samples the initial centroids by row hash. Initialisation and Lloyd's iterations aggregate over all rows, and only
the centroids are collected.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 200

# Every iteration launches new tasks, so small partitions are coalesced to about this many rows.
ROWS_PER_TASK = 50_000

# Points and centroids are rounded to this many decimals to hide floating-point noise from summation order.
_DECIMALS = 9


def squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from a row to a fixed point."""
    return F.expr(
        " + ".join(
            f"pow(`{name}` - ({float(coord)!r}D), 2)"
            for name, coord in zip(features, centroid)
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct with the ``index`` of the nearest centroid and the ``squared`` distance to it.

    The centroids are passed as a single array so that every iteration can reuse the same generated code.
    """
    centroids_sql = ", ".join(
        f"array({', '.join(f'{coord!r}D' for coord in centroid)})"
        for centroid in centroids.tolist()
    )
    distance_sql = " + ".join(
        f"pow(`{name}` - _centre[{axis}], 2)" for axis, name in enumerate(features)
    )
    struct_sql = f"named_struct('squared', {distance_sql}, 'index', _index)"
    return F.expr(
        f"array_min(transform(array({centroids_sql}), (_centre, _index) -> {struct_sql}))"
    )


def _init_centroids(
    df: DataFrame, key: str, features: Sequence[str], k: int
) -> np.ndarray:
    """Sample initial centroids, weighting each point by its squared distance to the nearest one already chosen.

    Weighted sampling is done by taking the point with the smallest exponential variate divided by its weight.
    """
    points = df.select(
        key, *[F.round(name, _DECIMALS).alias(name) for name in features]
    )
    centroids = []
    while len(centroids) < k:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, F.lit(len(centroids))), 11) + 1
        ) / 2.0**53
        weight = (
            _nearest_centroid(features, np.array(centroids))["squared"]
            if centroids
            else F.lit(1.0)
        )
        sampling_key = F.try_divide(-F.log(uniform), weight)
        selected = (
            points.filter(weight > 0)
            .agg(F.min(F.struct(sampling_key, *features)))
            .first()[0]
        )
        if selected is None:
            break
        centroids.append(selected[1:])
    return np.reshape(centroids, (len(centroids), len(features)))


def k_means(
    df: DataFrame, key: str, features: Sequence[str], k: int, tolerance: float = 0.002
) -> tuple[Column, np.ndarray]:
    """Cluster ``df``, scanning it once per iteration. Return the cluster index column and the cluster means.

    There are fewer than ``k`` clusters only if there are fewer distinct points. Iterations stop when the
    fraction of rows nearer to another cluster's mean than to their own is at most ``tolerance``.
    """
    df = df.coalesce(df.count() // ROWS_PER_TASK + 1)
    centroids = _init_centroids(df, key, features, k)
    if len(centroids) == 0:
        return F.lit(0), centroids

    cluster, means = F.lit(-1), centroids
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(features, centroids)
        by_cluster = df.select(
            *features, nearest["index"].alias("_new"), cluster.alias("_old")
        ).groupBy("_new")
        aggs = (
            F.array([F.avg(name) for name in features]),
            F.count("*"),
            F.count_if(F.col("_new") != F.col("_old")),
        )
        cluster_ids, new_means, sizes, reassignments = zip(
            *sorted(by_cluster.agg(*aggs).collect())
        )
        if empty_clusters := sorted(set(range(len(centroids))) - set(cluster_ids)):
            centroids[empty_clusters[0]] = (
                df.orderBy(nearest["squared"].desc(), key).select(*features).first()
            )
            cluster = F.lit(-1)
        elif sum(reassignments) <= tolerance * sum(sizes):
            return cluster, means
        else:
            cluster = nearest["index"]
            means = np.array(new_means)
            centroids = means.round(_DECIMALS)
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")
