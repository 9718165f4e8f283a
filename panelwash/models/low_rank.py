"""Low-rank imputation of a variable's missing days from the other variables observed on the same day."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.models.normal_fit import (
    MultivariateNormal,
    impute_rows,
    fit_normal_models,
)
from panelwash.models.patterns import StandardizedPanel
from panelwash.operators.timeline import daily_means
from panelwash.skew import OrderedGroups
from panelwash.sources.scratch import checkpoint
from panelwash.sources.tables import create_small_table
from panelwash.study import MODELLED_VARIABLES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LowRankModel(MultivariateNormal):
    """Nuclear-norm matrix completion as iteratively reweighted least squares (Fornasier, Rauhut and Ward, 2011).

    Each step sets missing values to their conditional means under a normal model whose covariance has the singular
    vectors and values of the completed matrix, with values floored at ``penalty``. Only the Gram matrix is required.
    """

    shrinkage: float
    penalty: float | None = None
    tolerance: ClassVar[float] = 1e-9

    def unexplained(self, slopes: np.ndarray) -> np.ndarray:
        """Return a zero residual covariance, since imputed values are treated as exact."""
        return np.zeros_like(slopes)

    def refitted(self, products: np.ndarray) -> LowRankModel:
        """Return the updated model. The first step, where all missing values are 0, also sets the penalty."""
        eigenvalues, eigenvectors = np.linalg.eigh(products[1:, 1:])
        penalty = self.penalty or self.shrinkage * np.sqrt(eigenvalues[-1])
        variances = np.sqrt(np.maximum(eigenvalues, penalty**2)) / penalty
        return replace(
            self,
            covariance=(eigenvectors * variances) @ eigenvectors.T,
            penalty=penalty,
        )


def impute_panel_low_rank(
    series: OrderedGroups,
    variables: Sequence[str] = MODELLED_VARIABLES,
    shrinkage: float = 0.2,
) -> DataFrame:
    """Return an ``estimate`` for each missing value of the participant-day matrix, by nuclear-norm matrix completion.

    The columns are standardised, and the penalty is ``shrinkage`` times the largest singular value of the
    zero-filled matrix. Any number of variables is supported; constant variables are excluded.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be positive")
    panel = checkpoint(daily_means(series, variables))
    standardized = StandardizedPanel.of(panel, variables)
    n_variables = len(standardized.variables)
    if not n_variables:
        return create_small_table(
            panel.sparkSession,
            [],
            "id string, day date, variable string, estimate double",
        )
    models = fit_normal_models(
        standardized.pattern_sums(panel),
        LowRankModel(np.zeros(n_variables), np.eye(n_variables), shrinkage),
    )

    @F.arrow_udf("array<double>")
    def impute_udf(replicates: pa.Array, values: pa.Array, noise: pa.Array) -> pa.Array:
        return impute_rows(models, replicates, values, noise)

    fitted = impute_udf(
        F.lit(0),
        F.array(*standardized.scaled_cells()),
        F.array_repeat(F.lit(0.0), n_variables),
    )
    column_stats = zip(
        standardized.variables,
        standardized.cells(),
        standardized.means,
        standardized.deviations,
    )
    estimates = [
        F.struct(
            F.lit(name).alias("variable"),
            F.when(col.isNull(), mean + std * F.col("_fit")[i]).alias("estimate"),
        )
        for i, (name, col, mean, std) in enumerate(column_stats)
    ]
    estimates_df = panel.withColumn("_fit", fitted).select(
        "id", "day", F.inline(F.array(*estimates))
    )
    return estimates_df.where(F.col("estimate").isNotNull())
