"""Helpers for comparing Spark results with DuckDB and pandas."""

from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.queries.sql import load_sql
from hazecast.sources.inputs import SCHEMAS, table_path

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def _normalize_timestamps(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return table.cast(
        pa.schema(
            [
                (f.name, _UTC_TIMESTAMP if pa.types.is_timestamp(f.type) else f.type)
                for f in table.schema
            ]
        )
    )


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    return _normalize_timestamps(table).to_pandas()


@cache
def sql_result(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(data_dir, table)}')"
            )
        return pa.table(connection.sql(load_sql(name)))


def assert_frames_match(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that rows match on the columns of ``expected``, within ``tolerance`` and ignoring row order."""
    assert len(actual) == len(expected)
    if len(expected):
        sort_columns = sorted(
            expected.columns, key=lambda name: expected[name].dtype.kind == "f"
        )
        left, right = (
            df[expected.columns].sort_values(sort_columns, ignore_index=True)
            for df in (actual, expected)
        )
        pd.testing.assert_frame_equal(
            left, right, check_dtype=False, rtol=tolerance, atol=tolerance
        )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing null counts to distinguish null from NaN."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert actual.schema == expected.schema
    assert_frames_match(actual.to_pandas(), expected.to_pandas())
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
