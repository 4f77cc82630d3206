"""Helpers to create small DataFrames and compare results with expected rows or reference SQL."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_rows(df, *columns):
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def assert_rows(df, expected):
    assert collect_rows(df) == Counter(expected)


def list_data_files(directory):
    """List Parquet files recursively. Spark generates new file names on every write."""
    return set(Path(directory).rglob("*.parquet"))


def run_sql(query, source_dir):
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(rows, query, source_dir):
    """Assert that collected rows match the DuckDB result, with a tolerance only for floats."""
    expected = run_sql(query, source_dir)
    actual = [row.asDict() for row in rows]
    assert len(actual) == len(expected)

    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        sort_cols = sorted(row, key=lambda name: (name in float_cols, name))
        return [(row[name] is None, row[name]) for name in sort_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in float_cols:
            if None not in (actual_row[name], expected_row[name]):
                assert math.isclose(
                    actual_row.pop(name), expected_row.pop(name), abs_tol=1e-9
                ), name
        assert actual_row == expected_row


def assert_documented_columns(query_name, dtypes):
    """Assert that a query's column names, order and types match ``docs/columns.md``."""
    markdown = (Path(__file__).parents[1] / "docs" / "columns.md").read_text(
        encoding="utf-8"
    )
    documented_schemas = dict(re.findall(r"^- `(\w+)`: (.*)$", markdown, re.MULTILINE))
    assert ", ".join(map(" ".join, dtypes)) == documented_schemas[query_name]
