"""Resumable cleaning job that can be interrupted at any point and restarted without reprocessing committed work."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key
from panelwash.operators.fill import validate_fill_method
from panelwash.plans.cleaning import clean
from panelwash.schema import RAW_COLUMNS, SERIES_KEY, require_raw_columns
from panelwash.sources.batch_table import BatchTable, Part
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

log = logging.getLogger(__name__)


class ResumableCleaning:
    """Clean the series in ``n_units`` work units, each of which is committed atomically.

    The first run snapshots the input to ``<output>/unit_input``, partitioned by unit. Each unit then reads only its
    own partition, and a restart uses the same data even if the source has changed. The CSV output is the batch table
    ``<output>/cleaned_units``; read it with :func:`read_committed_units`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        n_units: int = 16,
        method: str = "ffill",
        policy: OutlierPolicy = DEFAULT_POLICY,
    ):
        validate_fill_method(method)
        if n_units < 1:
            raise ValueError(f"the number of units must be positive, not {n_units}")
        self._n_units = n_units
        self._method = method
        self._policy = policy
        self._settings = f"{n_units} units, {method}, {policy.describe()}"
        self._input = BatchTable(spark, join_path(output, "unit_input"))
        self._output = _open_output_table(spark, output)
        if self._input.notes.get("settings", self._settings) != self._settings:
            raise ValueError(
                f"{output} holds a run with other settings: {self._input.notes['settings']}"
            )

    def run(self, readings: DataFrame) -> DataFrame:
        """Process all pending units and return the cleaned readings."""
        self.store_input(readings)
        for unit in self.pending_units():
            self.finish_unit(unit, self.write_unit(unit))
        return self._output.read()

    def store_input(self, readings: DataFrame) -> None:
        """Hash-partition the raw readings into units and persist them, unless a previous run already has."""
        require_raw_columns(readings)
        if not self._input.version:
            unit = (
                F.pmod(F.xxhash64(*SERIES_KEY), self._n_units).cast("int").alias("unit")
            )
            input_df = readings.where(has_full_key()).select(
                "src_order", *RAW_COLUMNS, unit
            )
            self._input.commit(
                self._input.write(input_df, partition_by=["unit"]),
                "input",
                settings=self._settings,
            )

    def pending_units(self) -> list[int]:
        """Return the units that have not been committed."""
        return [
            unit for unit in range(self._n_units) if not self._output.has_applied(unit)
        ]

    @discarding_intermediates()
    def write_unit(self, unit: int) -> Part:
        """Clean one unit and stage its files, which are not visible to readers until committed."""
        return self._output.write(
            clean(
                self._input.read().where(F.col("unit") == unit),
                self._method,
                self._policy,
            )
        )

    def finish_unit(self, unit: int, staged_part: Part) -> None:
        """Commit a staged unit, marking it as finished and making it visible to readers."""
        self._output.commit(staged_part, unit)
        log.info("finished unit %d of %d", unit + 1, self._n_units)


def read_committed_units(spark: SparkSession, output: str) -> DataFrame:
    """Return the cleaned readings of all units committed so far."""
    return _open_output_table(spark, output).read()


def _open_output_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark, join_path(output, "cleaned_units"), file_format="csv", max_parts=None
    )


def summarize_series(cleaned_df: DataFrame) -> DataFrame:
    """Return the row count, null count, mean and time range of each series, for comparing runs."""
    return cleaned_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value_numeric").isNull()).alias("n_missing"),
        F.avg("value_numeric").alias("mean"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
