"""Modelling jobs that write their results along with a summary report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwash.models.completions import N_IMPUTATIONS, draw_imputations, pool_means
from panelwash.models.forecast import forecast_errors, forecast_next_day_mood
from panelwash.operators.duplicates import merge_duplicates
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.series import merge_into_series
from panelwash.operators.timeline import measured_panel
from panelwash.sources.files import join_path
from panelwash.sources.tables import save_table
from panelwash.study import VARIABLE_CATALOGUE

log = logging.getLogger(__name__)


def run_forecast(readings: DataFrame, output: str) -> DataFrame:
    """Write held-out mood ``forecasts`` and ``forecast_errors`` under ``output`` and return the forecasts."""
    forecasts_df = save_table(
        forecast_next_day_mood(merge_duplicates(readings)),
        join_path(output, "forecasts"),
    )
    errors_df = save_table(
        forecast_errors(forecasts_df), join_path(output, "forecast_errors")
    )
    log.info("errors of the next-day mood forecast: %s", errors_df.first().asDict())
    return forecasts_df


def run_multiple_imputation(
    readings: DataFrame,
    output: str,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    n_imputations: int = N_IMPUTATIONS,
) -> DataFrame:
    """Write imputed daily panels (``completions``) and their ``pooled_means`` under ``output`` and return the means.

    The panel holds daily means of the ratings, activity and screen use, and daily totals of contacts and apps,
    excluding outliers. It is not forward-filled first, as the model would treat the filled values as observations.
    """
    panel_df = measured_panel(
        mask_outliers(merge_into_series(readings, variables)), variables
    )
    imputations_df = save_table(
        draw_imputations(panel_df, variables, n_imputations),
        join_path(output, "completions"),
    )
    return save_table(pool_means(imputations_df), join_path(output, "pooled_means"))
