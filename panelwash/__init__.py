"""Profile and clean long-format panel data with Spark: one row per entity, time and variable."""

from panelwash.operators.duplicates import merge_duplicates
from panelwash.operators.series import as_series, merge_into_series
from panelwash.plans.change_log import run_logged_cleaning
from panelwash.plans.cleaning import clean, run_cleaning, run_csv_cleaning
from panelwash.plans.full_run import profile_and_clean, profile_and_clean_csv
from panelwash.plans.profiling import run_profile
from panelwash.plans.typed import run_typed_cleaning
from panelwash.schema import ColumnNames, as_readings
from panelwash.session import build_session
from panelwash.sources.csv_exports import read_readings
from panelwash.sources.csv_output import write_readings
from panelwash.study import OutlierPolicy

__all__ = [
    "ColumnNames",
    "OutlierPolicy",
    "as_readings",
    "as_series",
    "build_session",
    "clean",
    "merge_duplicates",
    "merge_into_series",
    "profile_and_clean",
    "profile_and_clean_csv",
    "read_readings",
    "run_cleaning",
    "run_csv_cleaning",
    "run_logged_cleaning",
    "run_profile",
    "run_typed_cleaning",
    "write_readings",
]
