"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from spokeline.schemas import PARQUET_OPTIONS
from spokeline.session import is_local, with_isolated_session
from spokeline.sources.files import FileSystem, TempFolder, literal_path

_DEFAULT_ROW_GROUP_BYTES = 128 * 2**20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that every executor can access."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    The result is computed once, has no lineage and survives executor loss. Spark also knows its
    size in bytes, so a join broadcasts it if it is under ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles it otherwise.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_split(
    df: DataFrame, condition: Column, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialize`, but return the rows matching ``condition`` and the rest separately.

    Both are written in one pass. Each scans only its own files and has its own size statistics.
    """
    spark = df.sparkSession
    path = _write_partitioned_by_condition(df, condition, prefix)

    def read_partition(partition_value: str) -> DataFrame:
        partition_dir = f"{path}/split_side={partition_value}"
        FileSystem(spark).make_folder(partition_dir)
        return spark.read.schema(df.schema).parquet(literal_path(partition_dir))

    return read_partition("met"), read_partition("rest")


def materialize_partitioned(df: DataFrame, condition: Column, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write the rows matching ``condition`` to separate files.

    A filter on a simple condition or its negation can then skip files using Parquet statistics.
    """
    path = literal_path(_write_partitioned_by_condition(df, condition, prefix))
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit.

    DataFrames built inside the block cannot be used afterwards, so write them out first.
    """
    temp_dir = TempFolder(FileSystem(spark), _get_scratch_root(spark), "scope-")
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def _write_partitioned_by_condition(
    df: DataFrame, condition: Column, prefix: str
) -> str:
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    tagged_df = df.withColumn("split_side", when(condition, "met").otherwise("rest"))
    # Allow more concurrent writers than partition values so tasks need not sort by split_side.
    tagged_df = with_isolated_session(
        tagged_df, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    )
    # Halve the row group size so a task's two writers use the same memory as a single writer.
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    row_group_bytes = (
        hadoop_conf.getLong("parquet.block.size", _DEFAULT_ROW_GROUP_BYTES) // 2
    )
    writer = tagged_df.write.options(**PARQUET_OPTIONS).option(
        "parquet.block.size", row_group_bytes
    )
    writer.partitionBy("split_side").parquet(path)
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/spokeline"
