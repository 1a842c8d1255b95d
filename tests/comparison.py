"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view.

    Parquet statistics exclude NaN, so ``can_have_nan`` is needed to stop DuckDB from inferring that there are none.
    """
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows

    sort_fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual_table, expected_table = (
        t.sort_by([(f.name, "ascending") for f in sort_fields])
        for t in (actual_table, expected_table)
    )
    for field in sort_fields:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{field.name} is null in other rows"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=field.name
            )
