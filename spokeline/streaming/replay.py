"""Replay archived rows as files to rebuild a job's tables and state from historical data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lpad, percentile_approx
from pyspark.sql.types import StructType

from spokeline.schemas import PARQUET_OPTIONS
from spokeline.scratch import new_scratch_path
from spokeline.sources.files import FileSystem
from spokeline.sources.landing import write_csv_with_header
from spokeline.sources.parquet_table import ParquetTable

LINES_PER_PART = 500_000


class Replay:
    """Stages partitions in scratch storage and moves them into the ``landing`` directory.

    Each partition is a directory of part files, so a large one can be written by many tasks and
    still appear atomically. Rows are replayed unchanged.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, "replay")
        self.landing = f"{self.folder}/landing"
        self._waiting = f"{self.folder}/waiting"
        self._files = FileSystem(spark)
        self._files.make_folder(self.landing)

    @classmethod
    def as_csv(cls, raw_trips: DataFrame) -> Replay:
        """Stage raw trips as CSV with headers, partitioned by ``source_file``."""
        replay = cls(raw_trips.sparkSession)
        write_csv_with_header(raw_trips, replay._waiting, "source_file")
        return replay

    @classmethod
    def as_text(cls, lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> Replay:
        """Stage numbered lines as text, starting each part with its source file's header."""
        replay = cls(lines.sparkSession)
        part_expr = f"line_no DIV {lines_per_part} AS part"
        chunked_lines = lines.selectExpr(
            "file_name AS source_file", part_expr, "line_no", "line_text"
        )
        headers = (
            chunked_lines.selectExpr(
                "source_file", "part", "IF(line_no = 1, line_text, '') AS header"
            )
            .groupBy("source_file")
            .agg(collect_set("part").alias("parts"), F.max("header").alias("line_text"))
            .selectExpr(
                "source_file", "explode(parts) AS part", "1L AS line_no", "line_text"
            )
        )
        (
            headers.union(chunked_lines.filter("line_no > 1"))
            .repartition("source_file", "part")
            .sortWithinPartitions("source_file", "part", "line_no")
            .drop("line_no")
            .write.partitionBy("source_file", "part")
            .text(replay._waiting)
        )
        return replay

    @classmethod
    def by_file(cls, df: DataFrame) -> Replay:
        """Stage rows as Parquet, with one partition per ``source_file``."""
        replay = cls(df.sparkSession)
        staged_df = df.withColumn("delivery", col("source_file"))
        staged_df.write.options(**PARQUET_OPTIONS).partitionBy("delivery").parquet(
            replay._waiting
        )
        return replay

    @classmethod
    def by_quarter(cls, df: DataFrame, time_col: str) -> Replay:
        """Stage rows with a non-null ``time_col`` as Parquet, partitioned by calendar quarter."""
        replay = cls(df.sparkSession)
        quarter = lpad(
            expr(f"string(4 * year({time_col}) + quarter({time_col}))"), 8, "0"
        )
        staged_df = df.dropna(subset=time_col).withColumn("quarter", quarter)
        staged_df.write.options(**PARQUET_OPTIONS).partitionBy("quarter").parquet(
            replay._waiting
        )
        return replay

    @classmethod
    def in_halves(cls, df: DataFrame, time_col: str) -> Replay:
        """Stage rows with a non-null ``time_col`` as Parquet, split at its approximate median."""
        replay = cls(df.sparkSession)
        is_after_median = (
            col(time_col) > df.agg(percentile_approx(time_col, 0.5)).scalar()
        )
        staged_df = df.dropna(subset=time_col).withColumn(
            "half", is_after_median.cast("int")
        )
        staged_df.write.options(**PARQUET_OPTIONS).partitionBy("half").parquet(
            replay._waiting
        )
        return replay

    def stream(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in the landing directory."""
        return ParquetTable(self.spark, self.landing, schema).stream()

    def waves(self, num_batches: int = 2) -> Iterator[bool]:
        """Deliver partitions in name order, split evenly into ``num_batches`` batches.

        After each batch, yield whether it was the last.
        """
        for remaining in range(num_batches, 0, -1):
            self.deliver(one_in=remaining)
            yield remaining == 1

    def deliver(self, one_in: int = 1) -> None:
        """Move ``1 / one_in`` of the staged partitions, rounded up, to the landing directory."""
        names = sorted(
            (entry.name for entry in self._files.list(self._waiting)), key=unquote
        )
        for name in names[: math.ceil(len(names) / one_in)]:
            self._files.move(f"{self._waiting}/{name}", f"{self.landing}/{name}")
