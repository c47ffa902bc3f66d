"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_ANGLE_COLUMNS = {
    "wind_direction",
    "day_direction",
    "turbine_direction",
    "fleet_direction",
    "offset_degrees",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Angles are compared modulo 360."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.schema.names:
        matches = _compare_values(name, actual[name], expected[name], tolerance)
        if not matches.all():
            row_index = int(np.argmin(matches))
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}:\n{actual_row}\n{expected_row}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.schema.names, types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
    left = actual.to_numpy()
    right = expected.to_numpy()
    is_close = np.isclose(left, right, rtol=tolerance, atol=tolerance, equal_nan=True)
    if name in _ANGLE_COLUMNS:
        with np.errstate(invalid="ignore"):
            is_close |= np.abs((left - right + 180) % 360 - 180) < 360 * tolerance
    return nulls_match & is_close
