"""Covariance and linear algebra helpers shared by the models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE

# Columns are treated as collinear if their correlation matrix has an eigenvalue at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Covariance:
    """The mean vector and sample covariance matrix of a set of columns."""

    mean: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Covariance | None:
        """Compute the statistics of null-free columns in one pass. Return ``None`` for fewer than two rows."""
        covariances = [
            F.covar_samp(columns[i], columns[j])
            for i, j in zip(*np.triu_indices(len(columns)))
        ]
        n, mean, upper_triangle = df.agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariances)
        ).first()
        return (
            cls(np.array(mean), build_symmetric_matrix(upper_triangle, len(columns)))
            if n > 1
            else None
        )


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def is_singular(covariance: np.ndarray) -> bool:
    """Return whether any column is constant or collinear with the others, regardless of column scale."""
    stddevs = np.sqrt(np.diag(covariance))
    if not np.isfinite(covariance).all() or stddevs.min() <= TOLERANCE:
        return True
    return bool(
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        <= _COLLINEARITY_TOLERANCE
    )


def weighted_sum(weights: Iterable[float], columns: Iterable[Column]) -> Column:
    """Return the weighted sum of the given columns."""
    return sum(
        float(weight) * column for weight, column in zip(weights, columns, strict=True)
    )
