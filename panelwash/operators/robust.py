"""Robust location estimates per series, which down-weight outliers instead of removing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE, clip
from panelwash.skew import OrderedGroups, sum_before

# Scales the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826

# Huber's tuning constant for 95% efficiency on normally distributed data.
HUBER_CLIP = 1.345


def robust_series_levels(series: OrderedGroups, c: float = HUBER_CLIP) -> DataFrame:
    """Compute the median, robust scale and Huber M-estimate (``level``) of each series with a non-null value.

    In standardised units, the estimate is the root ``t`` of ``sum(clip(z - t, -c, c))`` over the values ``z``. It
    lies in ``[-c, c]``, where the sum is piecewise linear with one breakpoint per value. Cumulative sums over the
    sorted breakpoints give every linear segment, so the root is found exactly and without iterating.
    """
    value, median, scale, z = map(F.col, ("value_numeric", "median", "scale", "z"))
    standardised = (
        series.where(value.isNotNull())
        .with_quantiles(value, median=0.5)
        .with_quantiles(_MAD_TO_SIGMA * F.abs(value - median), scale=0.5)
        .with_columns(scale=F.when(scale > TOLERANCE, scale).otherwise(0.0))
        .with_columns(
            z=F.when(
                scale > 0, clip((value - median) / scale, -2 * c, 2 * c)
            ).otherwise(0.0)
        )
    )

    # As t increases, a positive z stops being clipped at z - c (slope_delta = 1) and any other z starts
    # being clipped at z + c (slope_delta = -1).
    slope_delta = F.when(z > 0, 1).otherwise(-1)
    breakpoints = standardised.with_columns(
        bend=F.struct((z - c * slope_delta).alias("at"), slope_delta.alias("turn"))
    )
    break_t = F.col("bend.at")
    slope_delta = F.col("bend.turn")
    count = F.col("count")
    segments = (
        breakpoints.count_values("bend", keep=["median", "scale"])
        .with_totals(
            first_height=F.sum(
                count * F.when(slope_delta > 0, c).otherwise(break_t - c)
            ),
            first_slope=F.sum(F.when(slope_delta < 0, count)),
        )
        .scan(
            more_height=sum_before(count * slope_delta * break_t),
            more_slope=sum_before(count * slope_delta),
        )
    )

    # Just before each breakpoint the sum is intercept - slope * t. The root is on the first segment that reaches zero.
    intercept = F.col("first_height") + F.col("more_height")
    slope = F.col("first_slope") + F.col("more_slope")
    next_intercept = intercept + count * slope_delta * break_t
    next_slope = slope + count * slope_delta
    root = F.coalesce(
        F.min_by(
            F.try_divide(intercept, slope),
            F.when(intercept - slope * break_t <= 0, F.col("bend")),
        ),
        F.max_by(F.try_divide(next_intercept, next_slope), "bend"),
    )
    level = F.first(median) + F.first(scale) * root
    return segments.aggregate(
        n=F.sum(count), median=F.first(median), scale=F.first(scale), level=level
    )
