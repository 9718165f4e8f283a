"""Per-variable distributions across all participants: summary statistics, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.search import with_binary_search_index
from panelwash.functions.stats import OVERFLOW_SCALE, clip
from panelwash.operators.selection import filter_variables, observed_values
from panelwash.skew import exact_quantiles
from panelwash.sources.scratch import materialize
from panelwash.sources.tables import create_small_table
from panelwash.study import VARIABLE_CATALOGUE, KEY_VARIABLES

GRID_SIZE = 200

# Beyond this many bandwidths a Gaussian kernel underflows to exactly 0, so truncating it is lossless.
_EXACT_CUTOFF_BANDWIDTHS = 39
_MIN_DENSITY = 1e-100

# This bin resolution and kernel cutoff keep the approximation error within 0.3% of the peak density.
_BINS_PER_BANDWIDTH = 64
_APPROX_CUTOFF_BANDWIDTHS = 9


@dataclass(frozen=True)
class Moments:
    """Count, mean, sample standard deviation, minimum and maximum of one variable."""

    n: int
    mean: float | None
    std: float | None
    min: float | None
    max: float | None

    @property
    def has_spread(self) -> bool:
        """Whether there are at least two distinct values and the standard deviation is positive and finite."""
        return self.n > 1 and self.max > self.min and 0 < self.std < math.inf

    @property
    def bandwidth(self) -> float:
        """The kernel bandwidth according to Scott's rule."""
        return self.std * self.n ** (-1 / 5)


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``."""

    low: float
    high: float
    count: int

    @classmethod
    def choose(cls, moments: Moments, iqr: float, count: int | None = None) -> Bins:
        """Choose bins using the smaller of the Freedman-Diaconis and Sturges widths, capped at ``2 sqrt(n)`` bins."""
        n, span = moments.n, moments.max - moments.min
        if span == 0:
            return cls(moments.min - 0.5, moments.max + 0.5, count or 1)
        width = min(
            max(2 * iqr * n ** (-1 / 3), span / (2 * math.sqrt(n))),
            span / (math.log2(n) + 1),
        )
        # Extreme values can overflow or underflow the width; fall back to two bins instead of failing the job.
        return cls(
            moments.min,
            moments.max,
            count or (math.ceil(span / width) if 0 < width < math.inf else 2),
        )

    @property
    def width(self) -> float:
        """The width of one bin."""
        span = self.high - self.low
        return (
            span / self.count
            if span < math.inf
            else self.high / self.count - self.low / self.count
        )


class Distributions:
    """Distribution reports that share one materialized copy of the selected variables and their cached statistics.

    Only one row of statistics per selected variable is ever collected or broadcast. Set ``already_stored``
    if ``merged`` is already materialized, to avoid a second copy.
    """

    def __init__(
        self,
        merged: DataFrame,
        variables: Sequence[str] = VARIABLE_CATALOGUE,
        already_stored: bool = False,
    ):
        self._spark = merged.sparkSession
        values_df = filter_variables(merged, variables).select(
            "variable", "value_numeric"
        )
        self._values = values_df if already_stored else materialize(values_df)

    @cached_property
    def moments(self) -> dict[str, Moments]:
        """The moments of each selected variable present in the data."""
        value = F.col("value_numeric")

        def aggregate_without_overflow(agg_func: Callable[[Column], Column]) -> Column:
            rescaled = agg_func(value * OVERFLOW_SCALE) / OVERFLOW_SCALE
            return F.when(F.abs(agg_func(value)) < math.inf, agg_func(value)).otherwise(
                rescaled
            )

        aggregates = [
            F.count(value),
            *map(aggregate_without_overflow, (F.avg, F.stddev_samp)),
            F.min(value),
            F.max(value),
        ]
        return {
            row[0]: Moments(*row[1:])
            for row in self._values.groupBy("variable").agg(*aggregates).collect()
        }

    @cached_property
    def quartiles(self) -> dict[str, tuple[float, float, float]]:
        """The three exact quartiles of each selected variable with at least one non-null value."""
        probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
        n_values = sum(stats.n for stats in self.moments.values())
        quartiles_df = exact_quantiles(
            self._values, ["variable"], F.col("value_numeric"), probabilities, n_values
        )
        return {row[0]: row[1:] for row in quartiles_df.collect()}

    def describe(self) -> DataFrame:
        """Return summary statistics per variable. All-null variables are included with ``n`` set to 0."""
        rows = [
            (
                name,
                stats.n,
                stats.mean,
                stats.std,
                stats.min,
                *self.quartiles.get(name, [None] * 3),
                stats.max,
            )
            for name, stats in sorted(self.moments.items())
        ]
        stats_schema = ", ".join(
            f"{name} double"
            for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
        )
        return create_small_table(
            self._spark, rows, f"variable string, n bigint, {stats_schema}"
        )

    def histogram(
        self, variables: Sequence[str], n_bins: int | None = None
    ) -> DataFrame:
        """Count values in equal-width bins ``[lo, hi)``, including empty bins. The last bin includes the maximum."""
        if n_bins is not None and n_bins < 1:
            raise ValueError(f"n_bins must be positive, not {n_bins}")
        bins_by_variable = {
            name: self._bins(name, n_bins)
            for name in self.quartiles
            if name in variables
        }
        bin_params = [
            (name, bins.low, bins.high, bins.width, bins.count)
            for name, bins in bins_by_variable.items()
        ]
        params_df = create_small_table(
            self._spark,
            bin_params,
            "variable string, low double, high double, width double, n_bins int",
        )
        low = F.col("low")
        high = F.col("high")
        count = F.col("n_bins")

        def bin_edge(index: Column) -> Column:
            return F.when(index < count, low + index * F.col("width"))

        # Compare against the bin edges instead of dividing by the width, so values on an edge are binned exactly.
        values_df = observed_values(self._values, *variables).join(
            F.broadcast(params_df), "variable"
        )
        max_edges = (
            max((bins.count for bins in bins_by_variable.values()), default=1) - 1
        )
        binned_df = with_binary_search_index(
            values_df,
            "bin",
            max_edges,
            lambda index: bin_edge(index) <= F.col("value_numeric"),
        )
        all_bins_df = params_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), count - 1))
        )
        return all_bins_df.join(
            binned_df.groupBy("variable", "bin").count(), ["variable", "bin"], "left"
        ).select(
            "variable",
            "bin",
            bin_edge(F.col("bin")).alias("lo"),
            F.coalesce(bin_edge(F.col("bin") + 1), high).alias("hi"),
            F.coalesce("count", F.lit(0)).alias("n"),
        )

    def density(
        self, variables: Sequence[str], grid_size: int = GRID_SIZE
    ) -> DataFrame:
        """Compute exact Gaussian KDEs, with ``scaled_count`` for overlaying them on the default histogram."""
        curves_df = self._curves(
            variables,
            grid_size,
            pool=F.col("value_numeric"),
            reach=_EXACT_CUTOFF_BANDWIDTHS,
        )
        areas = [
            (name, self.moments[name].n * self._bins(name).width)
            for name in self.quartiles
        ]
        areas_df = create_small_table(
            self._spark, areas, "variable string, area double"
        )
        joined_df = curves_df.join(F.broadcast(areas_df), "variable")
        return joined_df.withColumn(
            "scaled_count", F.col("density") * F.col("area")
        ).drop("area")

    def approximate_density(
        self, variables: Sequence[str], grid_size: int = GRID_SIZE
    ) -> DataFrame:
        """Compute binned KDEs. Map-side aggregation keeps the kernel cost nearly independent of the row count."""
        bin_index = F.floor(
            (F.col("value_numeric") - F.col("low"))
            / F.col("bandwidth")
            * _BINS_PER_BANDWIDTH
        )
        return self._curves(
            variables, grid_size, bin_index, reach=_APPROX_CUTOFF_BANDWIDTHS
        )

    def _bins(self, variable: str, count: int | None = None) -> Bins:
        q1, _, q3 = self.quartiles[variable]
        return Bins.choose(self.moments[variable], q3 - q1, count)

    def _curves(
        self, variables: Sequence[str], grid_size: int, pool: Column, reach: int
    ) -> DataFrame:
        """Evaluate the KDE on a grid, with one weighted kernel per ``pool`` group, truncated at ``reach`` bandwidths."""
        if grid_size < 2:
            raise ValueError(f"grid_size must be at least 2, not {grid_size}")
        kde_params = [
            (name, stats.n, stats.min, stats.max, stats.bandwidth)
            for name, stats in self.moments.items()
            if name in variables and stats.has_spread
        ]
        params_df = create_small_table(
            self._spark,
            kde_params,
            "variable string, n bigint, low double, high double, bandwidth double",
        )
        low, high, bandwidth, centre, index = map(
            F.col, ("low", "high", "bandwidth", "centre", "grid_index")
        )
        step = (high - low) / (grid_size - 1)
        x = F.when(index == grid_size - 1, high).otherwise(low + index * step)

        def grid_position(offset: int) -> Column:
            return clip((centre + offset * bandwidth - low) / step, 0, grid_size - 1)

        grid_indices = F.sequence(
            F.floor(grid_position(-reach)).cast("int"),
            F.ceil(grid_position(reach)).cast("int"),
        )
        z = (x - centre) / bandwidth
        # Clipping removes the rounding error from the mean of many equal values.
        group_mean = clip(
            F.avg("value_numeric"), F.min("value_numeric"), F.max("value_numeric")
        )
        kernel_sums_df = (
            observed_values(self._values, *variables)
            .join(F.broadcast(params_df), "variable")
            .groupBy("variable", pool.alias("pool"))
            .agg(group_mean.alias("centre"), F.count("*").alias("weight"))
            .join(F.broadcast(params_df), "variable")
            .withColumn("grid_index", F.explode(grid_indices))
            .groupBy("variable", "grid_index")
            .agg(F.sum(F.col("weight") * F.exp(-z * z / 2)).alias("kernels"))
        )
        density = F.col("kernels") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
        grid_df = params_df.withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
        )
        return grid_df.join(kernel_sums_df, ["variable", "grid_index"], "left").select(
            "variable",
            "grid_index",
            x.alias("x"),
            F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )


def describe_variables(
    merged: DataFrame, variables: Sequence[str] = VARIABLE_CATALOGUE
) -> DataFrame:
    """Return the count, mean, standard deviation, minimum, maximum and exact quartiles of each variable."""
    return Distributions(merged, variables).describe()


def histogram(
    merged: DataFrame,
    variables: Sequence[str] = KEY_VARIABLES,
    n_bins: int | None = None,
) -> DataFrame:
    """Compute equal-width histograms. By default, the number of bins is derived from the data."""
    return Distributions(merged, variables).histogram(variables, n_bins)


def kde(
    merged: DataFrame,
    variables: Sequence[str] = KEY_VARIABLES,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Compute a Gaussian KDE from each variable's minimum to its maximum. Zero-variance variables are omitted."""
    return Distributions(merged, variables).density(variables, grid_size)


def approx_kde(
    merged: DataFrame,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Compute approximate KDEs that are accurate enough for plotting and much cheaper than exact ones."""
    return Distributions(merged, variables).approximate_density(variables, grid_size)
