"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.schemas import RAW_TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by `tolerance`."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right)
    assert left.num_rows == right.num_rows
    left = _sort_table(left)
    right = _sort_table(right)
    for field in left.schema:
        left_col, right_col = (
            left[field.name].combine_chunks(),
            right[field.name].combine_chunks(),
        )
        assert left_col.is_null().equals(
            right_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_list(field.type):
            left_col, right_col = left_col.flatten(), right_col.flatten()
        if pa.types.is_floating(left_col.type):
            left_col, right_col = (
                col.to_numpy(zero_copy_only=False) for col in (left_col, right_col)
            )
            np.testing.assert_allclose(
                left_col,
                right_col,
                rtol=tolerance / 1000,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert left_col.equals(right_col), f"values differ in {field.name}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
