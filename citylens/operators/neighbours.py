"""Nearest-neighbour search without an all-pairs comparison.

An index assigns each candidate to one cell and routes each query point to a few. Spark shuffles by cell, each
task searches a tile of bounded size, and a top-k merges the per-cell results. This index is exact and suits low
dimensions: it uses a bounded sample to build cells of similar row count. Use ``inverted_lists`` for high dimensions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.reconcile import top_n_per_key
from citylens.operators.skew import join_lookup
from citylens.schemas import DOUBLE, INT, TEXT, struct
from citylens.session import materialise, create_empty_df

NEIGHBOURS_SCHEMA = struct(ville=TEXT, rank=INT, neighbour=TEXT, distance=DOUBLE)
ROUTED_SCHEMA = "site string, vector array<double>, cell long"

# The sample size bounds the number of cells, and therefore the data that is collected or broadcast.
SAMPLE_FRACTION = 1 / 16
SAMPLES_PER_CELL = 16
MAX_SAMPLE_VALUES = 4_000_000

TILE_ROWS = 2_000

# Distances this close may tie after rounding, so the search radius is extended by this much.
_TIE_TOLERANCE = 1e-9
_ROUTING_BATCH_SIZE = 256
_NEIGHBOUR_ORDER = ("closeness", "neighbour")

# An index takes the candidates, the query points and k, and returns both DataFrames with a ``cell`` column.
Index = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Metric:
    """The reported distance, as an increasing function of Euclidean distance, and the decimals used for ranking."""

    from_euclidean: Callable[[np.ndarray], np.ndarray] = np.asarray
    decimals: int | None = None


EUCLIDEAN = Metric()


class _KDTreePartitioner:
    """Spatial partitioner built from recursive median splits of a sample, as in a k-d tree.

    It splits along the sample's principal axes, which separates correlated features with fewer splits. Use
    ``turned`` to project points onto those axes.
    """

    def __init__(self, sample: np.ndarray, samples_per_cell: int):
        depth = max(len(sample) // samples_per_cell, 1).bit_length() - 1
        self._axes = (
            np.linalg.eigh(np.atleast_2d(np.cov(sample.T)))[1]
            if depth
            else np.eye(sample.shape[1])
        )
        members = np.random.default_rng(0).permutation(sample @ self._axes)[
            None, : len(sample) >> depth << depth
        ]
        self._cuts = []
        for _ in range(depth):
            n_nodes, size, dimensions = members.shape
            split_axes = members.var(axis=1).argmax(axis=1)
            order = members[np.arange(n_nodes), :, split_axes].argsort(axis=1)
            members = np.take_along_axis(members, order[:, :, None], axis=1)
            self._cuts.append(
                (split_axes, members[np.arange(n_nodes), size // 2, split_axes])
            )
            members = members.reshape(2 * n_nodes, size // 2, dimensions)
        self._members = members

    def __len__(self) -> int:
        return len(self._members)

    def turned(self, vectors: pd.Series) -> np.ndarray:
        """Project the vectors onto the principal axes, preserving pairwise distances."""
        return np.stack(vectors) @ self._axes

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point. Cells 2i and 2i + 1 are siblings in the tree."""
        cell = np.zeros(len(points), dtype=np.int64)
        for split_axes, thresholds in self._cuts:
            cell = 2 * cell + (
                points[np.arange(len(points)), split_axes[cell]] >= thresholds[cell]
            )
        return cell

    def radius(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a radius per point that is guaranteed to contain ``k`` candidates, based on its cell's sample."""
        if self._members.shape[1] < k:
            return np.full(len(points), np.inf)
        distances = np.linalg.norm(
            self._members[self.home(points)] - points[:, None], axis=2
        )
        return np.partition(distances, k - 1, axis=1)[:, k - 1] + _TIE_TOLERANCE


class _BoundingBoxTree:
    """Binary tree over the cells that stores each node's candidate count and bounding box."""

    def __init__(self, indexed: DataFrame, n_cells: int, dimensions: int):
        corners = [
            F.array([bound(F.col("point")[axis]) for axis in range(dimensions)])
            for bound in (F.min, F.max)
        ]
        self._counts = counts = np.zeros(n_cells)
        low = np.full((n_cells, dimensions), np.inf)
        high = np.full((n_cells, dimensions), -np.inf)
        for cell, *stats in (
            indexed.groupBy("cell").agg(F.count("*"), *corners).collect()
        ):
            counts[cell], low[cell], high[cell] = stats
        self._levels = []
        while len(counts) > 1:
            self._levels.insert(0, (counts, low, high))
            counts = counts[::2] + counts[1::2]
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])

    def near(
        self, points: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with the cells within its radius.

        During traversal, any box with at least ``k`` candidates shrinks the radius to its farthest corner. This
        prevents a point that is far from all candidates from scanning every cell.
        """
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        radius = radius.copy()
        for counts, low, high in self._levels:
            index = np.repeat(index, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            below = low[node] - points[index]
            above = points[index] - high[node]
            min_distance = np.linalg.norm(np.maximum(below, above).clip(min=0), axis=1)
            max_distance = (
                np.linalg.norm(np.minimum(below, above), axis=1) + _TIE_TOLERANCE
            )
            np.minimum.at(
                radius, index, np.where(counts[node] >= k, max_distance, np.inf)
            )
            in_range = min_distance <= radius[index]
            index, node = index[in_range], node[in_range]
        return index, node


def _build_exact_index(
    candidates: DataFrame, seekers: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Assign candidates to k-d tree cells and route each query to every cell that may hold its ``k`` nearest."""
    count, dimensions = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    fraction = min(SAMPLE_FRACTION, MAX_SAMPLE_VALUES / (count * dimensions))
    sample = (
        candidates.select("vector")
        .sample(fraction, seed=0)
        .toArrow()["vector"]
        .to_pylist()
    )
    partitioner = _KDTreePartitioner(
        np.reshape(sample, (len(sample), dimensions)), max(SAMPLES_PER_CELL, k)
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = partitioner.turned(batch["vector"])
            yield batch.assign(point=list(points), cell=partitioner.home(points))

    schema = "neighbour string, vector array<double>, point array<double>, cell long"
    indexed = materialise(candidates.mapInPandas(assign_cells, schema))
    box_tree = _BoundingBoxTree(indexed, len(partitioner), dimensions)

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in split_batches(batches):
            points = partitioner.turned(batch["vector"])
            index, cell = box_tree.near(points, partitioner.radius(points, k), k)
            yield batch.iloc[index].assign(cell=cell)

    return indexed.drop("point"), seekers.mapInPandas(route_queries, ROUTED_SCHEMA)


def split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split batches into chunks small enough to compare with all cells at once."""
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            yield batch.iloc[start : start + _ROUTING_BATCH_SIZE]


def _search_tile(
    seekers: pd.DataFrame, candidates: pd.DataFrame, k: int, metric: Metric
) -> pd.DataFrame:
    """Search one tile: shortlist candidates with a matrix product, then compute their exact distances."""
    candidates = candidates.sort_values("neighbour")
    query_vectors = np.stack(seekers["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    left = query_vectors - candidate_vectors[0]
    right = candidate_vectors - candidate_vectors[0]
    left_sq_norms = (left**2).sum(axis=1, keepdims=True)
    right_sq_norms = (right**2).sum(axis=1)
    sq_dists = left @ (-2 * right.T) + right_sq_norms + left_sq_norms
    error_bound = 1e-13 * (left_sq_norms + right_sq_norms.max())
    kth = min(k, len(candidate_vectors)) - 1
    radius = (
        np.sqrt(np.partition(sq_dists, kth, axis=1)[:, [kth]] + error_bound)
        + _TIE_TOLERANCE
    )
    query_idx, candidate_idx = np.nonzero(sq_dists <= radius**2 + error_bound)

    distance = metric.from_euclidean(
        np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[candidate_idx], axis=1
        )
    )
    matches = seekers[["site"]].iloc[query_idx]
    matches = matches.assign(
        seeker=query_idx,
        neighbour=candidates["neighbour"].to_numpy()[candidate_idx],
        distance=distance,
        closeness=(
            distance if metric.decimals is None else distance.round(metric.decimals)
        ),
    )
    return (
        matches.sort_values("closeness", kind="stable")
        .groupby("seeker")
        .head(k)
        .drop(columns="seeker")
    )


def _search_tiles(
    indexed: DataFrame, routed: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Find each site's ``k`` nearest candidates in the cells it is routed to. Large cells are salted on both sides."""
    combined = indexed.unionByName(materialise(routed), allowMissingColumns=True)
    is_query = F.isnull("neighbour")
    tile_counts = combined.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / TILE_ROWS).alias("across"),
        F.ceil(F.count("neighbour") / TILE_ROWS).alias("down"),
    )
    tiled = combined.join(
        F.broadcast(tile_counts.where("across > 0 AND down > 0")), "cell"
    )
    for axis, is_salted in (("across", is_query), ("down", ~is_query)):
        salt = F.array(F.pmod(F.xxhash64("site", "neighbour"), axis))
        all_salts = F.sequence(F.lit(0), F.col(axis) - 1)
        tiled = tiled.withColumn(
            axis, F.explode(F.when(is_salted, salt).otherwise(all_salts))
        )

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        query_mask = tile["neighbour"].isna()
        if query_mask.all() or not query_mask.any():
            return pd.DataFrame()
        return _search_tile(tile[query_mask], tile[~query_mask], k, metric)

    matches = tiled.groupBy("cell", "across", "down").applyInPandas(
        search, "site string, neighbour string, distance double, closeness double"
    )
    return top_n_per_key(matches, ["site"], _NEIGHBOUR_ORDER, k)


def nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    index: Index = _build_exact_index,
) -> DataFrame:
    """Return each point's ``k`` nearest candidates, excluding its own name: ville, rank, neighbour, distance.

    Both inputs must have a unique ``ville`` and a finite ``vector``; ``points`` is read more than once. Ties
    are broken by name. Reported distances are exact, even with an approximate ``index``.
    """
    # Points with identical vectors share a site and are queried once. Among identical candidates, only the first
    # k + 1 names can be selected; the extra one is needed because self-matches are excluded.
    columns = "ville", "vector", F.md5(F.col("vector").cast("string")).alias("site")
    points = points.select(*columns)
    eligible = top_n_per_key(candidates.select(*columns), ["site"], ["ville"], k + 1)
    eligible = materialise(eligible.select(F.col("ville").alias("neighbour"), "vector"))
    if eligible.isEmpty():
        return create_empty_df(points.sparkSession, NEIGHBOURS_SCHEMA)

    queries = points.select("site", "vector").dropDuplicates(["site"])
    matches = _search_tiles(*index(eligible, queries, k + 1), k + 1, metric)
    neighbours = join_lookup(points.drop("vector"), matches, ["site"]).where(
        F.col("ville") != F.col("neighbour")
    )
    return top_n_per_key(neighbours, ["ville"], _NEIGHBOUR_ORDER, k).select(
        NEIGHBOURS_SCHEMA.names
    )
