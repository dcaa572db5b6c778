"""Readers for a dataset directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeline import schemas
from spokeline.functions.missing import finite_or_null
from spokeline.session import configure


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps are UTC; NaN and infinity become null."""
    reader = configure(spark).read.schema(schemas.DATASET_TABLES[name])
    return with_finite_numbers(reader.parquet(table_path(data_dir, name)))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    double_columns = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})
