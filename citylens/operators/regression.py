"""Linear least squares in a single aggregation. Only the normal equations are collected to the driver."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round weights to this many decimals so that floating-point summation order does not affect predictions.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature column and the training target mean (None if the training set is empty)."""

    weights: dict[str, float]
    target_mean: float | None

    def predict(self) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()), F.lit(0.0)
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, ridge: float = 1.0
) -> LinearModel:
    """Regress ``target`` on non-null ``features``. Include a constant feature to fit an intercept.

    The ridge penalty keeps the system solvable with collinear features and gives zero weights for empty input.
    """
    columns = [*features, target]
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    mean, *sums = df.selectExpr(
        f"avg(`{target}`)", *[f"sum(`{columns[i]}` * `{columns[j]}`)" for i, j in pairs]
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + ridge * np.eye(len(features)), gram_matrix[:-1, -1]
    )
    return LinearModel(
        dict(zip(features, weights.round(WEIGHT_DECIMALS).tolist())), mean
    )
