"""Helpers for building small test tables and comparing results with DuckDB."""

import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardpost import schemas
from wardpost.operators.skew import MIN_SLICE_ROWS_SETTING

START_TIME = datetime(2023, 10, 2, tzinfo=timezone.utc)
# Disable auto-broadcast joins and lower the skew threshold so that a few rows make a hot key.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(**offset: float) -> datetime:
    """Return `START_TIME` plus an offset given as `timedelta` keyword arguments."""
    return START_TIME + timedelta(**offset)


def create_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null.

    `schema` may be a table name in `schemas.TABLES`, a DDL string or a StructType.
    """
    if isinstance(schema, str):
        schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.TABLES[table], rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table to `data_dir` and return its path. Omitted tables are written empty."""
    for table in schemas.TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting only `columns`."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each table."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for table in schemas.TABLES:
        connection.read_parquet(os.path.join(data_dir, f"{table}.parquet")).create_view(
            table
        )
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"not columns of the table: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    utc = pa.timestamp("us", "UTC")
    columns = [
        (column.cast(utc) if pa.types.is_timestamp(column.type) else column)
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
