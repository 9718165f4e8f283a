"""Table comparison helpers that ignore row order and allow a tolerance for floating-point columns."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwash.queries.inputs import STAGES


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_cleaning_stages(select_sql: str, data_dir: Path | str) -> pd.DataFrame:
    """Run a ``SELECT`` against the SQL cleaning stages to produce input for a brute-force reference computation."""
    return run_sql(f"{STAGES} {select_sql}", data_dir).to_pandas()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{left} != {right}"
                    for left, right in row_pairs
                    if left[name] != right[name]
                )
            )


def assert_rows(df: DataFrame, expected_rows, tolerance: float = 1e-9) -> None:
    """Assert that ``df`` contains exactly the given tuples, in any order."""
    actual = df.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    expected = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in expected_rows], schema
    )
    assert_same_table(actual, expected, tolerance)
