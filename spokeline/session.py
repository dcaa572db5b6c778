"""Spark session settings that the library's results and query plans depend on."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Trip timestamps are timezone-naive. UTC avoids daylight saving gaps and overlaps.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches: the JVM and Python workers retain the memory used by their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}

# These only affect performance and cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat their plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# For streaming state that grows with the number of trips, not just the number of stations.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Streams cannot coalesce shuffle partitions, and the default of 200 is far too many locally.
    if is_local(spark) and not spark.conf.get("spark.sql.shuffle.partitions", None):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def build_session(
    app_name: str = "spokeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session so ``settings`` do not affect concurrent actions."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so its functions are serialized with each task.

    Executors then need numpy and pandas installed, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
