"""An inverted file (IVF) index for approximate nearest-neighbour search in high dimensions.

About 2 sqrt(n) of the n candidates become centroids, and each candidate is assigned to its nearest centroid's list.
A query probes the lists with the nearest centroids. The probe count is tuned on a sample, whose true neighbours are
found by brute force. The fraction of candidates scanned per query falls as the dataset grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.neighbours import ROUTED_SCHEMA, split_batches
from citylens.operators.reconcile import top_n_per_key
from citylens.session import materialise


def _sample_vectors(candidates: DataFrame, n: int, seed: int) -> np.ndarray:
    """Sample ``n`` candidate vectors deterministically by name hash."""
    sample = candidates.orderBy(F.xxhash64("neighbour", F.lit(seed))).limit(n)
    return np.array(sample.toArrow()["vector"].to_pylist())


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class IVFIndex:
    """Approximate index tuned to a target ``recall``, the fraction of true neighbours found.

    ``max_lists`` and ``tuning_points`` bound the data collected to the driver and sent to the tasks.
    """

    recall: float
    max_lists: int = 65_536
    tuning_points: int = 500

    def _probes(self, indexed: DataFrame, centroids: np.ndarray, k: int) -> int:
        """Return the number of lists to probe to reach ``recall`` on the sample, excluding self-matches."""
        sample = _sample_vectors(indexed, self.tuning_points, seed=1)

        def find_nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sq_dists = _squared_distances(sample, np.stack(batch["vector"]))
                top_k = np.argpartition(sq_dists, min(k, len(batch)) - 1, axis=1)[:, :k]
                probes = []
                for point, cells in zip(sample, batch["cell"].to_numpy()[top_k]):
                    centroid_sq_dists = ((centroids - point) ** 2).sum(axis=1)
                    probes.append(
                        (centroid_sq_dists <= centroid_sq_dists[cells, None]).sum(
                            axis=1
                        )
                    )
                matches = {
                    "square": np.take_along_axis(sq_dists, top_k, axis=1).ravel(),
                    "probes": np.ravel(probes),
                }
                yield pd.DataFrame(
                    {"point": np.arange(len(sample)).repeat(top_k.shape[1]), **matches}
                )

        shortlist = indexed.mapInPandas(
            find_nearest, "point long, square double, probes long"
        )
        ground_truth = top_n_per_key(shortlist, ["point"], ["square"], k)
        return math.ceil(
            ground_truth.where(F.col("rank") > 1)
            .agg(F.percentile("probes", self.recall))
            .first()[0]
            or 1
        )

    def __call__(
        self, candidates: DataFrame, queries: DataFrame, k: int
    ) -> tuple[DataFrame, DataFrame]:
        centroids = _sample_vectors(
            candidates,
            min(math.ceil(2 * math.sqrt(candidates.count())), self.max_lists),
            seed=0,
        )

        def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in split_batches(batches):
                yield batch.assign(
                    cell=_squared_distances(
                        np.stack(batch["vector"]), centroids
                    ).argmin(axis=1)
                )

        indexed = materialise(
            candidates.mapInPandas(
                assign_cells, "neighbour string, vector array<double>, cell long"
            )
        )
        counts = dict(indexed.groupBy("cell").count().collect())
        list_sizes = np.array([counts.get(cell, 0) for cell in range(len(centroids))])
        n_probes = self._probes(indexed, centroids, k)

        def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in split_batches(batches):
                cells = _squared_distances(
                    np.stack(batch["vector"]), centroids
                ).argsort(axis=1)
                scanned_before = list_sizes[cells].cumsum(axis=1) - list_sizes[cells]
                query_idx, probe_idx = np.nonzero(
                    (np.arange(len(centroids)) < n_probes) | (scanned_before < k)
                )
                yield batch.iloc[query_idx].assign(cell=cells[query_idx, probe_idx])

        return indexed, queries.mapInPandas(route_queries, ROUTED_SCHEMA)
