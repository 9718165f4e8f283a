"""Expectation maximisation (EM) for multivariate normal models with missing data and any number of variables.

An iteration needs only the cross products per missingness pattern. There can be as many patterns as rows, so only
the most frequent are collected to the driver. The rest stay distributed, and a Spark pass recomputes their part of the
E-step each time the driver-side fit converges (incremental EM; Neal and Hinton, 1998). The result matches standard EM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of cross products collected to the driver, across all replicates and patterns.
MAX_FETCHED_PRODUCTS = 2**21

# Uncorrelated pseudo-observations added to each fit to keep the covariance invertible on tiny or collinear panels.
_PRIOR_ROWS = 1.0
_MAX_ITERATIONS = 100_000
_MAX_PASSES = 1_000
_ROW_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class MultivariateNormal:
    """A multivariate normal distribution. ``observed_mask`` arguments have one row per pattern or data row."""

    mean: np.ndarray
    covariance: np.ndarray
    tolerance: ClassVar[float] = 1e-7

    @staticmethod
    def standard(n_variables: int) -> MultivariateNormal:
        """Return a model of independent variables with mean 0 and variance 1."""
        return MultivariateNormal(np.zeros(n_variables), np.eye(n_variables))

    def slopes(self, observed_mask: np.ndarray) -> np.ndarray:
        """Return the coefficients of each variable's regression on the observed variables."""
        both_observed = observed_mask[:, :, None] & observed_mask[:, None, :]
        precision = np.linalg.inv(
            np.where(both_observed, self.covariance, np.eye(len(self.mean)))
        )
        return self.covariance @ (precision * both_observed)

    def unexplained(self, slopes: np.ndarray) -> np.ndarray:
        """Return the residual covariance of the regressions from :meth:`slopes`."""
        return self.covariance - slopes @ self.covariance

    def expected_products(
        self, observed_mask: np.ndarray, grams: np.ndarray
    ) -> np.ndarray:
        """Compute the expected sum of ``z z'`` for ``z = (1, values)`` from the zero-filled Gram matrices (E-step)."""
        slopes = self.slopes(observed_mask)
        transform = np.zeros_like(grams)
        transform[:, 0, 0], transform[:, 1:, 0], transform[:, 1:, 1:] = (
            1,
            self.mean - slopes @ self.mean,
            slopes,
        )
        products = (transform @ grams @ transform.transpose(0, 2, 1)).sum(axis=0)
        products[1:, 1:] += np.tensordot(grams[:, 0, 0], self.unexplained(slopes), 1)
        return products

    def refitted(self, products: np.ndarray) -> MultivariateNormal:
        """Return the model that best fits the :meth:`expected_products` of all rows (M-step)."""
        n = products[0, 0]
        mean = products[0, 1:] / products[0, 0]
        scatter = (
            products[1:, 1:]
            - n * np.outer(mean, mean)
            + _PRIOR_ROWS * np.eye(len(mean))
        )
        return MultivariateNormal(mean, (scatter + scatter.T) / 2 / (n + _PRIOR_ROWS))

    def complete(self, values: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Impute NaNs by conditional sampling: adjust an unconditional draw by its residuals on the observed values."""
        sample = self.mean + noise @ np.linalg.cholesky(self.covariance).T
        return sample + np.einsum(
            "nij,nj->ni", self.slopes(~np.isnan(values)), np.nan_to_num(values - sample)
        )

    def is_close_to(self, other: MultivariateNormal) -> bool:
        """Return whether all means and covariances differ by less than ``tolerance``."""
        return (
            np.abs(
                np.vstack([self.mean - other.mean, self.covariance - other.covariance])
            ).max()
            < self.tolerance
        )


def fit_normal_models(
    patterns: DataFrame, initial_model: MultivariateNormal
) -> dict[int, MultivariateNormal]:
    """Fit one model per ``replicate`` to ``StandardizedPanel.pattern_sums`` output, starting from ``initial_model``."""
    patterns, n_variables = materialize(patterns), len(initial_model.mean)
    by_frequency = patterns.orderBy(F.col("sums")[0].desc(), "replicate", "code")
    collected = by_frequency.limit(
        2 * MAX_FETCHED_PRODUCTS // (n_variables + 2) ** 2
    ).toArrow()
    collected_keys = patterns.sparkSession.createDataFrame(
        collected.select(["replicate", "code"])
    )
    rare_patterns = patterns.join(
        F.broadcast(collected_keys), ["replicate", "code"], "left_anti"
    )

    replicates = [
        row.replicate for row in patterns.select("replicate").distinct().collect()
    ]
    local_stats = {
        replicate: _extract_masks_and_grams(collected, replicate, n_variables)
        for replicate in replicates
    }
    models = dict.fromkeys(replicates, initial_model)
    for _ in range(_MAX_PASSES):
        rare_products = _expectation_step(rare_patterns, models, n_variables)
        previous, models = models, {
            r: _run_em(models[r], *local_stats[r], rare_products[r]) for r in replicates
        }
        if all(
            models[replicate].is_close_to(previous[replicate])
            for replicate in replicates
        ):
            return models
    raise ArithmeticError(
        f"the imputation models did not converge in {_MAX_PASSES} passes"
    )


def _run_em(
    model: MultivariateNormal,
    observed_mask: np.ndarray,
    grams: np.ndarray,
    fixed_products: np.ndarray,
) -> MultivariateNormal:
    for _ in range(_MAX_ITERATIONS):
        previous = model
        model = model.refitted(
            fixed_products + model.expected_products(observed_mask, grams)
        )
        if model.is_close_to(previous):
            return model
    raise ArithmeticError(
        f"an imputation model did not converge in {_MAX_ITERATIONS} iterations"
    )


def _expectation_step(
    patterns: DataFrame, models: dict[int, MultivariateNormal], n_variables: int
) -> dict[int, np.ndarray]:
    """Run the E-step over the distributed patterns, collecting one matrix per replicate."""

    def compute_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replicate, model in models.items():
                products = model.expected_products(
                    *_extract_masks_and_grams(batch, replicate, n_variables)
                ).ravel()
                indices = np.arange(len(products))
                yield pa.record_batch(
                    {
                        "replicate": np.full_like(indices, replicate),
                        "cell": indices,
                        "product": products,
                    }
                )

    partials_df = patterns.mapInArrow(
        compute_partition_products, "replicate long, cell long, product double"
    )
    totals = {
        replicate: np.zeros((n_variables + 1, n_variables + 1)) for replicate in models
    }
    for replicate, index, product in (
        partials_df.groupBy("replicate", "cell").sum("product").collect()
    ):
        totals[replicate].flat[index] = product
    return totals


def _extract_masks_and_grams(
    patterns: pa.Table | pa.RecordBatch, replicate: int, n_variables: int
) -> tuple[np.ndarray, np.ndarray]:
    subset = patterns.filter(pc.equal(patterns["replicate"], replicate))
    observed_mask = (
        np.array([list(code) for code in subset["code"].to_pylist()], str).reshape(
            -1, n_variables
        )
        == "1"
    )
    rows, columns = np.triu_indices(n_variables + 1)
    grams = np.zeros((subset.num_rows, n_variables + 1, n_variables + 1))
    grams[:, rows, columns] = grams[:, columns, rows] = np.asarray(
        pc.list_flatten(subset["sums"])
    ).reshape(-1, len(rows))
    return observed_mask, grams


def impute_rows(
    models: dict[int, MultivariateNormal],
    replicates: pa.Array,
    rows: pa.Array,
    noise: pa.Array,
) -> pa.Array:
    """Apply :meth:`MultivariateNormal.complete` to an Arrow batch of rows, using the model for each row's replicate."""
    values, draws = (
        array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)
        for array in (rows, noise)
    )
    imputed = np.empty_like(values)
    for replicate, model in models.items():
        row_indices = np.flatnonzero(replicates.to_numpy() == replicate)
        for batch_indices in np.array_split(
            row_indices, 1 + len(row_indices) // _ROW_BATCH_SIZE
        ):
            imputed[batch_indices] = model.complete(
                values[batch_indices], draws[batch_indices]
            )
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], imputed.ravel()
    )
