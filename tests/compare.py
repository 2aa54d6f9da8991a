"""Compare a result against a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        else:
            assert actual[name].cast(expected[name].type).equals(expected[name]), name


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]
