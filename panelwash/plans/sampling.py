"""Sample complete series for visual comparison of original and imputed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.operators.fill import with_fill_candidates
from panelwash.operators.fill_quality import sample_gappy_series
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.selection import filter_variables
from panelwash.operators.series import merge_into_series
from panelwash.schema import READING_KEY, SERIES_KEY
from panelwash.sources.scratch import checkpoint
from panelwash.study import DEFAULT_POLICY, KEY_VARIABLES, OutlierPolicy


def sample_filled_series(
    readings: DataFrame,
    variables: Sequence[str] = KEY_VARIABLES,
    per_variable: int = 20,
    seed: int = 42,
    policy: OutlierPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Randomly sample ``per_variable`` series with gaps per variable and return all their rows with both imputations.

    Sampling considers every series, but only the sampled ones are imputed.
    """
    sampled_keys = sample_gappy_series(
        mask_outliers(merge_into_series(readings, variables), policy),
        per_variable,
        seed,
    )
    sampled_readings = checkpoint(
        filter_variables(readings, variables).join(
            F.broadcast(sampled_keys), list(SERIES_KEY), "left_semi"
        )
    )
    filled = with_fill_candidates(
        mask_outliers(merge_into_series(sampled_readings), policy)
    )
    return filled.select(
        *READING_KEY, "value_numeric", "value_imputed_linear", "value_imputed_ffill"
    )
