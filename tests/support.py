"""Test helpers for building small tables, reading results and output files, and comparing rows."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barriolens.catalog import equivalent_sql
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Warehouse

Row = dict[str, object]


def make_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the named table's schema. IDs default to the row number, other columns to null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(schema.names)
        decimal_values = {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        records.append({schema.names[0]: row_number, **row, **decimal_values})
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[Row]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_published_rows(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> list[Row]:
    return collect_rows(Workspace(spark, warehouse_dir, warehouse_dir).read(table_name))


def list_published_files(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> list[Path]:
    return sorted(
        file
        for path in Warehouse(spark, warehouse_dir).paths(table_name)
        for file in Path(path).rglob("part-*")
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job reading them fails. Restore them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def read_csv_lines(path: Path, encoding: str = "utf-8") -> list[list[str]]:
    with path.open(newline="", encoding=encoding) as csv_file:
        return list(csv.reader(csv_file))


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> list[Row]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_rows(job, data_dir: str) -> list[Row]:
    return run_sql(equivalent_sql(job), data_dir)


def _sort_key(values: Iterable) -> list:
    def nulls_first_key(value):
        if isinstance(value, dict):
            value = list(value.values())
        return (
            (0, 0)
            if value is None
            else (1, _sort_key(value) if isinstance(value, list) else value)
        )

    return [nulls_first_key(value) for value in values]


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that rows match in any order. Float columns are compared with a tolerance, all others exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    columns = sorted(expected[0]) if expected else []
    float_columns = {
        name for row in expected for name in columns if isinstance(row[name], float)
    }
    columns.sort(key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_matches = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
            )
        }
        assert {**actual_row, **approx_matches} == expected_row
