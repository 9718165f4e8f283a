"""Per-participant record indexing, presence matrices and data for sequence plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key
from panelwash.operators.duplicates import merge_readings
from panelwash.operators.selection import filter_variables, observed_values, preview
from panelwash.operators.series import with_time_order
from panelwash.schema import MERGED_COLUMNS, quote_identifier, require_raw_columns
from panelwash.skew import OrderedGroups, count_before
from panelwash.study import KEY_VARIABLES, SEQUENCE_VARIABLES


def merge_into_records(readings: DataFrame) -> OrderedGroups:
    """Merge duplicate raw readings and index each participant's records in the same shuffle.

    The output has the merged columns, ``n_rows`` and ``record_index``, a zero-based index across all variables,
    ordered by time, then variable. Index before filtering, so that excluded records leave gaps in the index.
    """
    require_raw_columns(readings)
    df, order_cols = with_time_order(readings)
    return OrderedGroups.of(
        df, ["id"], (*order_cols, "variable"), merge_readings
    ).with_position("record_index")


def merge_and_index_readings(readings: DataFrame) -> DataFrame:
    """Merge duplicate raw readings and add ``record_index``."""
    return merge_into_records(readings).select(*MERGED_COLUMNS, "record_index")


def record_index(merged_df: DataFrame) -> DataFrame:
    """Add ``record_index`` to a materialized table of merged readings."""
    df, order_cols = with_time_order(merged_df)
    records = OrderedGroups.of(df, ["id"], (*order_cols, "variable")).with_position(
        "record_index"
    )
    return records.select(*merged_df.columns, "record_index")


def presence_matrix(
    indexed_df: DataFrame, variables: Sequence[str] = KEY_VARIABLES
) -> DataFrame:
    """Return one row per record of the given variables, with a flag per variable: 1 if it has a value, else 0."""
    return _select_presence_flags(indexed_df, variables, "id", "record_index")


def presence_preview(
    readings: DataFrame, variables: Sequence[str] = KEY_VARIABLES, n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of the presence matrix for raw readings.

    These rows can only come from the first ``n`` participants that have one of the given variables, so only
    those participants are merged and indexed.
    """
    ids = (
        filter_variables(readings, variables)
        .where(has_full_key())
        .select("id")
        .distinct()
    )
    first_ids = [row.id for row in preview(ids, ["id"], n).collect()]
    indexed_df = merge_and_index_readings(readings.where(F.col("id").isin(first_ids)))
    return preview(presence_matrix(indexed_df, variables), ["id", "record_index"], n)


def presence_summary(
    merged_df: DataFrame, variables: Sequence[str] = KEY_VARIABLES
) -> DataFrame:
    """Return the shape and sum of each participant's presence matrix. Does not require ``record_index``."""
    n_present = F.sum(sum(F.col(quote_identifier(name)) for name in variables))
    return (
        _select_presence_flags(merged_df, variables, "id")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(len(variables)).alias("n_columns"),
            n_present.alias("n_present"),
            (n_present == 0).alias("all_absent"),
        )
    )


def _select_presence_flags(
    merged_df: DataFrame, variables: Sequence[str], *key_cols: str
) -> DataFrame:
    has_value = F.col("value_numeric").isNotNull()
    flag_cols = [
        ((F.col("variable") == name) & has_value).cast("int").alias(name)
        for name in variables
    ]
    return filter_variables(merged_df, variables).select(*key_cols, *flag_cols)


def value_sequence(
    indexed_df: DataFrame, variables: Sequence[str] = SEQUENCE_VARIABLES
) -> DataFrame:
    """Return the non-null values of the given variables with their ``record_index``."""
    return observed_values(indexed_df, *variables).select(
        "id", "variable", "record_index", "value_numeric"
    )


def downsample_sequences(
    records: OrderedGroups,
    variables: Sequence[str] = SEQUENCE_VARIABLES,
    n_buckets: int = 50,
) -> DataFrame:
    """Downsample each sequence to at most ``n_buckets`` plot points, keeping min and max so spikes stay visible.

    ``records`` is the output of :func:`merge_into_records`. A running count per variable gives each point's
    position within its own sequence, which avoids regrouping the rows by series.
    """
    value = F.col("value_numeric")
    variable = F.col("variable")

    def col_for_variable(prefix: str) -> Column:
        return F.coalesce(
            *[
                F.when(variable == name, F.col(f"{prefix}_{i}"))
                for i, name in enumerate(variables)
            ]
        )

    points = (
        records.where(variable.isin(list(variables)) & value.isNotNull())
        .scan(
            **{
                f"place_{i}": count_before(variable == name)
                for i, name in enumerate(variables)
            }
        )
        .with_totals(
            **{
                f"length_{i}": F.count_if(variable == name)
                for i, name in enumerate(variables)
            }
        )
    )
    return points.aggregate(
        "variable",
        F.floor(col_for_variable("place") * n_buckets / col_for_variable("length"))
        .cast("int")
        .alias("bucket"),
        n_points=F.count("*"),
        first_index=F.min("record_index"),
        last_index=F.max("record_index"),
        min=F.min(value),
        mean=F.avg(value),
        max=F.max(value),
    )
