"""Sufficient statistics of a wide table with missing values.

Rows with the same missingness pattern are imputed by the same linear map. An iterative fit therefore needs only
the cross products per pattern, which are aggregated in one pass, and never has to rescan the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE
from panelwash.operators.timeline import column_name


@dataclass(frozen=True)
class StandardizedPanel:
    """A daily panel's non-constant variables, with the mean and sample standard deviation of their observed values."""

    variables: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def of(cls, panel: DataFrame, variables: Sequence[str]) -> StandardizedPanel:
        """Compute the statistics, excluding variables that are constant or have fewer than two observed values."""
        columns = map(column_name, variables)
        stats = panel.agg(
            *[F.array(F.avg(name), F.stddev_samp(name)) for name in columns]
        ).first()
        valid_stats = [
            (name, mean, std)
            for name, (mean, std) in zip(variables, stats)
            if std and TOLERANCE < std < np.inf
        ]
        return cls(*([entry[field] for entry in valid_stats] for field in range(3)))

    def cells(self) -> list[Column]:
        """Return the variables' columns in their original units."""
        return [F.col(column_name(name)) for name in self.variables]

    def scaled_cells(self) -> list[Column]:
        """Return the standardised columns, preserving nulls."""
        return [
            (col - mean) / std
            for col, mean, std in zip(self.cells(), self.means, self.deviations)
        ]

    def terms(self) -> list[Column]:
        """Return an intercept term followed by the standardised columns, with nulls filled with 0."""
        return [
            F.lit(1.0),
            *[F.coalesce(col, F.lit(0.0)) for col in self.scaled_cells()],
        ]

    def pattern_code(self) -> Column:
        """Encode a row's missingness pattern as a string, with 1 for observed values and 0 for missing ones."""
        return F.concat_ws("", *[col.isNotNull().cast("int") for col in self.cells()])

    def pattern_sums(
        self, panel: DataFrame, replicate: Column | int = 0, weight: Column | int = 1
    ) -> DataFrame:
        """Aggregate the weighted Gram matrix's upper triangle into ``sums``, per ``replicate`` and pattern ``code``."""
        terms_df = panel.select(
            F.lit(replicate).alias("replicate"),
            self.pattern_code().alias("code"),
            F.lit(weight).alias("weight"),
            *[term.alias(f"z{i}") for i, term in enumerate(self.terms())],
        )
        sums_sql = ", ".join(
            f"sum(weight * z{i} * z{j})"
            for i, j in zip(*np.triu_indices(len(self.variables) + 1))
        )
        return terms_df.groupBy("replicate", "code").agg(
            F.expr(f"array({sums_sql})").alias("sums")
        )
