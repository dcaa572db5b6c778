"""Tables stored as plain Parquet directories."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spokeline.functions.times import is_between
from spokeline.operators.frames import WriteMetrics, create_empty_df
from spokeline.schemas import PARQUET_OPTIONS
from spokeline.sources.files import FileSystem, escape_partition_value, literal_path
from spokeline.sources.journal import ALL_ENTRIES, Journal
from spokeline.sources.table import conform_to_schema

UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that maps each row to ``<column><separator><SQL expression value>``.

    A new table gets an empty file in the ``initial`` partition so that tools can infer its schema.
    ``is_scattered`` indicates that a single write may span many partitions.
    """

    column: str
    expression: str
    separator: str = "="
    initial: str | None = None
    time_column: str | None = None
    is_scattered: bool = True

    def arrange(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column. Rebalancing merges small partitions and splits large ones."""
        rows = rows.withColumn(self.column, expr(self.expression))
        return (
            rows.hint("rebalance", self.column)
            if rebalance and self.is_scattered
            else rows
        )

    def folder_name(self, value: str) -> str:
        """Return the directory name for a partition value."""
        return self.column + self.separator + escape_partition_value(value)

    def name_folders(self, fs: FileSystem, output_dir: str) -> None:
        """Rename the partition directories written by Spark to use the configured separator."""
        if self.separator != "=":
            for entry in fs.list(output_dir):
                new_name = entry.name.replace("=", self.separator, 1)
                fs.move(f"{output_dir}/{entry.name}", f"{output_dir}/{new_name}")


BY_DELIVERY = Partitioning("delivery", "source_file")


def by_month(time_column: str) -> Partitioning:
    """Partition by calendar month, e.g. ``2024-02``, with one partition for null timestamps."""
    month = f"coalesce(date_format({time_column}, 'yyyy-MM'), '{UNDATED_PARTITION}')"
    return Partitioning(
        "period", month, initial=UNDATED_PARTITION, time_column=time_column
    )


def by_arrival_day(time_column: str) -> Partitioning:
    """Partition by the date of a timestamp shared by all rows in a write, avoiding a shuffle."""
    day = f"coalesce(date_format({time_column}, 'yyyy-MM-dd'), '{UNDATED_PARTITION}')"
    return Partitioning(
        "period",
        day,
        initial=UNDATED_PARTITION,
        time_column=time_column,
        is_scattered=False,
    )


class ParquetTable:
    """A single-writer table stored as a Parquet directory that any tool can read.

    Every write goes through a :class:`Journal`, so it is atomic and the new rows may be derived
    from the table itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self._files = FileSystem(spark)
        self.journal = Journal(self._files, self.path)

    def open(self) -> ParquetTable:
        """Recover any interrupted change and create the table if it does not exist."""
        self.journal.recover()
        if not self.partitioning:
            self._create(self.path)
        elif not self._files.exists(self.path):
            self._files.make_folder(self.path)
            if self.partitioning.initial:
                self.create_partition(self.partitioning.initial)
        return self

    def create_partition(self, partition: str) -> None:
        """Create a partition with an empty, schema-only file if it does not exist."""
        self._create(self._folder_of(partition))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Pruned partitions are not listed.

        After an interrupted write, this returns a consistent snapshot from before or after it.
        """
        names = (
            None
            if partitions is None
            else list(map(self.partitioning.folder_name, partitions))
        )
        paths = self.journal.content(names)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)

    def read_between(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the rows of a time-partitioned table in the UTC range ``[start, end)``.

        Monthly or daily partitions outside the range are pruned without being listed or opened.
        """
        lower = (start or date.min).isoformat()
        upper = (end or date.max).isoformat()
        # Periods before year 0 or after 9999 start with a sign and do not sort lexicographically.
        selected = [
            p
            for p in self.partitions()
            if lower[: len(p)] <= p <= upper or p[0] in "+-"
        ]
        return self.read(selected).filter(
            is_between(self.partitioning.time_column, start, end)
        )

    def partitions(self) -> list[str]:
        """Return the table's sorted partition values."""
        prefix = self.partitioning.folder_name("")
        paths = self.journal.content()
        if paths == [self.path]:
            paths = [entry.name for entry in self._files.list(self.path)]
        return sorted(
            {unquote(path.rpartition("/")[2].removeprefix(prefix)) for path in paths}
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(literal_path(self.path), recursiveFileLookup=True)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        values_df = rows.selectExpr(self.partitioning.expression).distinct()
        return sorted(value for (value,) in values_df.collect())

    def generates(self, column: str) -> bool:
        """Return False, since Parquet tables have no auto-increment columns."""
        return False

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has already been applied."""
        self.journal.recover()
        return self.journal.has_applied(change_id)

    def append(self, rows: DataFrame, change_id: str | None = None) -> int:
        """Append ``rows``, once per ``change_id``, and return the number of rows written."""
        if change_id and self.has_applied(change_id):
            return 0
        with self.journal.change(change_id) as change:
            return self._write(rows, change.staging)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        with self.journal.change() as change:
            change.outdated.add(ALL_ENTRIES)
            return self._write(rows, change.staging)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        change_id: str | None = None,
        rebalance: bool = True,
    ) -> int:
        """Overwrite the partitions in ``rows``, once per ``change_id``, and return the row count.

        The given ``partitions`` are cleared even if they receive no new rows. Disable
        ``rebalance`` to avoid the shuffle when each task already holds rows for few partitions.
        """
        if change_id and self.has_applied(change_id):
            return 0
        with self.journal.change(change_id) as change:
            row_count = self._write(rows, change.staging, rebalance)
            change.outdated.update(
                entry.name for entry in self._files.list(change.staging)
            )
            change.outdated.update(map(self.partitioning.folder_name, partitions))
        return row_count

    def _write(self, rows: DataFrame, folder: str, rebalance: bool = True) -> int:
        rows = conform_to_schema(rows, self.schema)
        metrics = WriteMetrics()
        partition_cols = []
        if self.partitioning:
            partition_cols = [self.partitioning.column]
            rows = self.partitioning.arrange(rows, rebalance)
        metrics.watch(rows).write.options(**PARQUET_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(folder)
        if self.partitioning:
            self.partitioning.name_folders(self._files, folder)
        return metrics.rows

    def _create(self, folder: str) -> None:
        if not self._files.exists(folder):
            create_empty_df(self.spark, self.schema).write.parquet(folder)

    def _folder_of(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.folder_name(partition)}"


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the derived table at ``path`` and read it back."""
    table = ParquetTable(rows.sparkSession, path, rows.schema)
    table.journal.refuse_foreign()
    table.replace(rows)
    return table.read()
