"""Helpers for comparing Spark results with DuckDB reference queries over the same dataset."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from spokeline import schemas
from spokeline.sources.dataset import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each dataset table as a view, reading NaN and infinity as null."""
    connection = duckdb.connect()
    for name, schema in schemas.DATASET_TABLES.items():
        columns = ", ".join(
            (
                f"IF(isfinite({f.name}), {f.name}, NULL) AS {f.name}"
                if f.dataType == schemas.DOUBLE
                else f.name
            )
            for f in schema
        )
        path = table_path(data_dir, name)
        connection.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM '{path}'")
    return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles to 9 digits."""
    left = _normalize_types(actual.toArrow())
    right = _normalize_types(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_count.add(1)
        return True

    return (
        df.filter(udf(record_read, "boolean", useArrow=False).asNondeterministic()()),
        read_count,
    )


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive microseconds and all string types to ``pa.string()``."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        is_string = pa.types.is_large_string(data_type) or pa.types.is_string_view(
            data_type
        )
        return pa.string() if is_string else data_type

    return table.cast(
        pa.schema([(f.name, normalize_type(f.type)) for f in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot change the order."""
    # Cast temporal columns to integers, since stored dates can exceed Python's maximum year, 9999.
    columns = [
        (
            column.cast(f"int{column.type.bit_width}")
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    columns.sort(key=lambda column: pa.types.is_floating(column.type))

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
