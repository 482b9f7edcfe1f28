"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellsift.sources.tables import SCHEMAS, get_table_path


def create_sql_connection(data_dir: str):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{get_table_path(data_dir, table_name)}')"
        )
    return connection


def fetch_sql_rows(connection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    columns = result.columns
    return [dict(zip(columns, values)) for values in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: list[dict]) -> list[dict]:
    normalized_rows = [
        {name: _normalize_value(row[name]) for name in sorted(row)} for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [
            repr(value) for value in row.values() if not isinstance(value, float)
        ],
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and no Python workers are started."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def evaluate(
    spark: SparkSession, expression: Column, values, data_type: str = "string"
) -> dict:
    """Evaluate an expression over the `value` column and map each input value to its result."""
    df = create_df(
        spark, f"place int, value {data_type}", list(enumerate(values))
    ).repartition(2)
    results = dict(collect_tuples(df.select("place", expression.alias("result"))))
    return {value: results[index] for index, value in enumerate(values)}


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files under a directory. Spark never reuses file names, so a rewrite changes the result."""
    return set(Path(directory).rglob("part-*.parquet"))
