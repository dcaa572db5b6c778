"""Batch and streaming access to the landing zone, where trip files are delivered.

A delivery is a ``<name>.csv`` file with a header row. A delivery too large for a single writer may
instead be a ``source_file=<name>`` directory of part files, each with a header, that is moved into
place atomically.

Spark cannot read files whose names start with ``_`` or ``.``. Until such a delivery is renamed,
batch jobs report it as rejected and streaming jobs ignore it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokeline import schemas
from spokeline.functions.csv_fields import as_field, split_fields
from spokeline.operators.csv_records import CsvText, parse_trip_files
from spokeline.operators.frames import WriteMetrics, create_empty_df
from spokeline.schemas import TEXT
from spokeline.scratch import materialize
from spokeline.sources.dataset import read_table, with_finite_numbers
from spokeline.sources.files import FileEntry, FileSystem, is_hidden, literal_path
from spokeline.sources.quarantine import Quarantine

CSV_SUFFIX = ".csv"
FOLDER_PREFIX = "source_file="

# Unicode noncharacters. Used as the null marker, they match no real text, so a quoted empty field
# stays an empty string and only an unquoted one becomes null.
_SENTINEL_TEXT = "\ufdd0\ufdd1"


class LandingZone(Protocol):
    """Interface for listing delivered trip files and reading them by name."""

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``modified_at`` of every CSV delivery."""

    def trips(self, names: Collection[str] | None = None) -> DataFrame:
        """Read raw trips from the named deliveries, or from all deliveries by default."""


@dataclass(frozen=True)
class CsvLandingZone:
    """A directory of ``*<suffix>`` files. Unreadable input is sent to ``quarantine``.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """

    spark: SparkSession
    folder: str
    quarantine: Quarantine
    by_header: bool = True
    multi_line: bool = False
    suffix: str = CSV_SUFFIX

    def names(self) -> list[str]:
        """Return the sorted names of the CSV deliveries."""
        return sorted(self._deliveries())

    def listing(self) -> DataFrame:
        deliveries = self._deliveries()
        arrow_table = pa.table(
            [
                list(deliveries),
                [entry.modified_millis for entry in deliveries.values()],
            ],
            schema=pa.schema({"file_name": pa.string(), "millis": pa.int64()}),
        )
        listing_df = self.spark.createDataFrame(arrow_table)
        return listing_df.select(
            "file_name", timestamp_millis("millis").alias("modified_at")
        )

    def trips(
        self,
        names: Collection[str] | None = None,
        time_formats: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read raw trips, with validation results if given the cleaning step's ``time_formats``."""
        deliveries = self._deliveries()
        names = list(deliveries if names is None else names)
        hidden = {name for name in names if is_hidden(deliveries[name].name)}
        paths = [
            f"{self.folder}/{deliveries[name].name}"
            for name in names
            if name not in hidden
        ]
        csv_text = read_csv_text(self.spark, paths, self.multi_line)
        parsed = parse_trip_files(csv_text, self.by_header, time_formats)
        if hidden:
            parsed = parsed.with_refused(hidden, "hidden_name")
        self.quarantine.keep_unreadable(parsed, names)
        return parsed.trips

    def _deliveries(self) -> dict[str, FileEntry]:
        fs = FileSystem(self.spark)
        if not fs.exists(self.folder):
            raise FileNotFoundError(f"There is no landing folder {self.folder}")
        entries = {
            get_delivery_name(entry): entry
            for entry in fs.list(self.folder, with_hidden=True)
        }
        return {
            name: entry
            for name, entry in entries.items()
            if name and name.endswith(self.suffix)
        }


@dataclass(frozen=True)
class ArchivedLandingZone:
    """A landing zone archived in a dataset's ``trip_files`` and ``raw_trips`` tables."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        files_df = read_table(self.spark, self.data_dir, "trip_files")
        return files_df.filter(col("file_name").endswith(CSV_SUFFIX))

    def trips(self, names: Collection[str] | None = None) -> DataFrame:
        raw_df = read_table(self.spark, self.data_dir, "raw_trips")
        return (
            raw_df if names is None else raw_df.filter(col("source_file").isin(*names))
        )


def get_delivery_name(entry: FileEntry) -> str | None:
    """Return the delivery name of a landing zone entry, or None if it is not a delivery."""
    if not entry.is_folder:
        return entry.name
    if entry.name.startswith(FOLDER_PREFIX):
        return unquote(entry.name.removeprefix(FOLDER_PREFIX))
    return None


def delivery_name_from_uri(uri: Column) -> Column:
    """Extract the delivery name from a file URI."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    marker = f"/{FOLDER_PREFIX}"
    encoded_name = substring_index(substring_index(uri, marker, -1), "/", 1)
    # Directory names are percent-encoded twice: once by the writer and again in the URI.
    return when(
        uri.contains(marker), percent_decode(percent_decode(encoded_name))
    ).otherwise(percent_decode(substring_index(uri, "/", -1)))


def read_csv_text(
    spark: SparkSession, paths: Collection[str], multi_line: bool = False
) -> CsvText:
    """Read files as raw records. Without ``multi_line``, large files are split across tasks."""
    if not paths:
        empty_df = create_empty_df(
            spark, schemas.build_schema(source_file=TEXT, part=TEXT, line_text=TEXT)
        )
        return CsvText(empty_df, empty_df.drop("source_file"))
    paths = [literal_path(path) for path in paths]
    part_col = col("_metadata.file_path").alias("part")
    headers_df = (
        spark.read.text(paths, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .select(part_col, "value", monotonically_increasing_id().alias("position"))
        .groupBy("part")
        .agg(min_by("value", "position").alias("line_text"))
        .withColumn("source_file", delivery_name_from_uri(col("part")))
    )
    if multi_line:
        return _read_multi_line_records(headers_df)
    # With no quoting and a sentinel delimiter, the CSV reader only drops headers and blank lines.
    body_df = spark.read.csv(
        paths,
        "line_text string",
        header=True,
        sep=_SENTINEL_TEXT,
        quote="",
        recursiveFileLookup=True,
    )
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    blank_df = lines_df.filter(col("value").rlike(r"\A[\x00-\x20]+\z")).select(
        part_col, "value"
    )
    return CsvText(headers_df, body_df.select(part_col, "line_text").union(blank_df))


def _read_multi_line_records(headers_df: DataFrame) -> CsvText:
    """Read records with Spark's CSV reader, splitting those that match the header's field count."""

    def read_records(num_fields: int, uris: list[str]) -> DataFrame:
        field_names = [f"field_{index}" for index in range(num_fields)]
        df = headers_df.sparkSession.read.csv(
            [literal_path(unquote(uri)) for uri in uris],
            schemas.build_schema(**dict.fromkeys([*field_names, "misfit"], TEXT)),
            header=True,
            escape='"',
            multiLine=True,
            columnNameOfCorruptRecord="misfit",
        )
        fields = array(*(as_field(col(name)) for name in field_names))
        return df.select(
            "_metadata.file_path", "misfit", when(isnull("misfit"), fields)
        )

    # Extracting the headers scans the files, so count fields and materialize in a single pass.
    field_count = array_size(split_fields(col("line_text")))
    metrics = WriteMetrics(widths=collect_set(struct("part", field_count)))
    uris_by_width = defaultdict(list)
    materialized_df = materialize(metrics.watch(headers_df), "csv-headers")
    for uri, width in metrics["widths"]:
        if width:
            uris_by_width[width].append(uri)
    empty_df = materialized_df.selectExpr(
        "part", "line_text", "array('') AS fields"
    ).limit(0)
    body_df = reduce(
        DataFrame.union,
        (read_records(*group) for group in uris_by_width.items()),
        empty_df,
    )
    return CsvText(materialized_df, body_df)


def write_csv_with_header(df: DataFrame, folder: str, partition_column: str) -> None:
    """Write standard CSV files partitioned by ``partition_column``, preserving whitespace."""
    df.write.partitionBy(partition_column).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )


def stream_trip_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = 1,
    multi_line: bool = False,
) -> DataFrame:
    """Stream raw trips from a landing directory, without cleaning them.

    A header that does not match the thirteen trip columns fails the stream, so values cannot end
    up in the wrong columns. ``multi_line`` allows line breaks in quoted fields, but limits
    parallelism to one task per file.
    """
    raw_df = _create_stream_reader(spark, files_per_batch).csv(
        _delivery_glob(folder),
        schemas.TRIP,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue=_SENTINEL_TEXT,
        multiLine=multi_line,
    )
    trips_df = raw_df.withColumn(
        "source_file", delivery_name_from_uri(col("_metadata.file_path"))
    )
    return with_finite_numbers(trips_df)


def stream_file_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``uri`` and ``source_file`` of newly landed files without opening them."""
    files_df = (
        _create_stream_reader(spark, files_per_batch)
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(_delivery_glob(folder), format="binaryFile")
    )
    uri = col("_metadata.file_path")
    return files_df.select(
        uri.alias("uri"), delivery_name_from_uri(uri).alias("source_file")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark skips new files modified more than a week before the latest file.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _delivery_glob(folder: str) -> str:
    return f"{literal_path(folder)}/{{*{CSV_SUFFIX},{FOLDER_PREFIX}*}}"
