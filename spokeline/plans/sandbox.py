"""Scratch table copies and a fixed run time that make plans reproducible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from spokeline import schemas
from spokeline.ml.duration import DurationModel
from spokeline.ml.model_store import ModelStore, load_model
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table, table_path
from spokeline.sources.parquet_table import ParquetTable
from spokeline.sources.quarantine import Quarantine
from spokeline.sources.warehouse import parquet_warehouse

# Plans use this as the current time unless the caller overrides it.
RUN_TIME = datetime(2025, 3, 8, 2)


def copy_warehouse(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create an isolated warehouse seeded with the dataset's ``bike_trips``."""
    warehouse = parquet_warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace_partitions(
        read_table(spark, data_dir, "bike_trips"), rebalance=False
    )
    return warehouse


def copy_table(spark: SparkSession, data_dir: str, table_name: str) -> ParquetTable:
    """Create a writable copy of a dataset table."""
    table = ParquetTable(
        spark, new_scratch_path(spark, table_name), schemas.DATASET_TABLES[table_name]
    )
    table.append(read_table(spark, data_dir, table_name))
    return table


def create_quarantine(spark: SparkSession) -> Quarantine:
    """Create an empty quarantine in a scratch directory."""
    return Quarantine(spark, new_scratch_path(spark, "quarantine"))


def create_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in a scratch directory."""
    return ModelStore(spark, new_scratch_path(spark, "models"))


def load_saved_model(spark: SparkSession, data_dir: str) -> DurationModel:
    """Load the dataset's saved duration model."""
    return load_model(spark, table_path(data_dir, "duration_model"))
