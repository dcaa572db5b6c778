"""Tests that Parquet table writes are atomic and idempotent, and retain replaced files."""

from __future__ import annotations

import itertools
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, lit

from spokeline import schemas
from spokeline.sources.files import FileSystem
from spokeline.sources.layers import AggregateTable
from spokeline.sources.parquet_table import BY_DELIVERY, ParquetTable, by_month, publish
from tests.awkward import FILES
from tests.comparison import get_physical_plan
from tests.faults import InjectedFailure, stop_at_call
from tests.rows import data_files, create_df, values

DAYS = schemas.build_schema(day=schemas.DATE)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
LEAP_DAY = date(2024, 2, 29)
MARCH = date(2024, 3, 5)


def days(spark, *dates):
    return create_df(spark, DAYS, [{"day": day} for day in dates])


def monthly_table(spark, path) -> ParquetTable:
    table = ParquetTable(spark, str(path), DAYS, by_month("day")).open()
    table.append(days(spark, JANUARY, FEBRUARY, None))
    return table


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return monthly_table(spark, tmp_path / "table [1]")


def test_new_table_exposes_schema_to_external_readers(spark, tmp_path):
    ParquetTable(spark, str(tmp_path / "new"), schemas.BIKE_TRIPS).open()
    assert pq.read_table(tmp_path / "new").column_names == schemas.BIKE_TRIPS.names


def test_write_with_change_id_is_idempotent(spark, table):
    assert table.append(days(spark, MARCH), "batch/1") == 1
    assert table.append(days(spark, MARCH), "batch/1") == 0
    assert table.replace_partitions(days(spark, LEAP_DAY), change_id="batch/1") == 0
    assert values(table.read(), "day") == [JANUARY, FEBRUARY, MARCH, None]


def test_read_lists_only_files_in_requested_partitions(table):
    df = table.read(["2024-02", "1999-01"])
    assert values(df, "day") == [FEBRUARY]
    assert all("period=2024-02" in path for path in df.inputFiles())


def test_read_between_prunes_partitions_and_pushes_down_filter(spark, table):
    table.append(days(spark, LEAP_DAY, MARCH))
    df = table.read_between(date(2024, 2, 1), LEAP_DAY)
    assert values(df, "day") == [FEBRUARY]
    assert all("period=2024-02" in path for path in df.inputFiles())
    assert "LessThan(day,2024-02-29)" in get_physical_plan(df)


def test_aggregate_table_compacts_small_increments_without_rewriting_large_files(
    spark, tmp_path
):
    def create_amounts_df(num_keys: int):
        return spark.range(num_keys, numPartitions=1).withColumn(
            "amount", lit(1).cast("long")
        )

    path = str(tmp_path / "totals")
    table = AggregateTable(spark, path, create_amounts_df(0).schema, ["id"])
    table.add(create_amounts_df(40_000), "large")
    large_files = data_files(path)
    for i in range(12):
        table.add(create_amounts_df(1), f"small {i}")
    assert large_files < data_files(path) and len(data_files(tmp_path)) < 8

    with pytest.raises(InjectedFailure), stop_at_call(FileSystem, "move"):
        table.add(create_amounts_df(1), "stopped")
    reopened_table = AggregateTable(spark, path, table.schema, ["id"])
    reopened_table.add(create_amounts_df(1), "small 11")
    totals_df = reopened_table.read().groupBy("amount").count()
    assert values(totals_df, "amount", "count") == [(1, 39_999), (13, 1)]


def test_replace_partitions_archives_only_replaced_files(spark, table):
    original_files = data_files(table.path)
    table.replace_partitions(days(spark, LEAP_DAY), ["2024-01"])

    assert values(table.read(), "day") == [LEAP_DAY, None]
    removed_files = original_files - data_files(table.path)
    assert {path.parent.name for path in removed_files} == {
        "period=2024-01",
        "period=2024-02",
    }
    archived_files = data_files(f"{table.path}.journal/retired")
    assert sorted(path.name for path in archived_files) == sorted(
        path.name for path in removed_files
    )


def test_table_can_be_replaced_by_rows_derived_from_itself(table):
    assert (
        table.replace(table.read().dropna().withColumn("day", add_months("day", 1)))
        == 2
    )
    assert values(table.read(), "day") == [FEBRUARY, MARCH]


def test_publish_does_not_overwrite_unmanaged_directory(spark, inbox):
    (inbox / "trips.csv").write_text("")
    with pytest.raises(FileExistsError):
        publish(spark.range(3), str(inbox))
    assert [path.name for path in inbox.iterdir()] == ["trips.csv"]


def test_failed_publish_keeps_previous_snapshot_and_leaves_no_staged_files(
    spark, tmp_path
):
    path = str(tmp_path / "report")
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="broken row"):
        publish(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('broken row')) AS id"
            ),
            path,
        )
    assert values(spark.read.parquet(path), "id") == [0, 1, 2]
    assert not data_files(f"{path}.journal")


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (
            lambda table, df: table.append(df, "c"),
            [JANUARY, FEBRUARY, LEAP_DAY, MARCH, None],
        ),
        (
            lambda table, df: table.replace_partitions(df, ["2024-01"], "c"),
            [LEAP_DAY, MARCH, None],
        ),
        (lambda table, df: table.replace(df), [LEAP_DAY, MARCH]),
    ],
    ids=["append", "replace_partitions", "replace"],
)
def test_write_is_atomic_when_any_rename_fails(spark, tmp_path, change, expected):
    df = days(spark, LEAP_DAY, MARCH)
    for num_renames in itertools.count():
        table = monthly_table(spark, tmp_path / f"table{num_renames}")
        try:
            with stop_at_call(FileSystem, "move", after=num_renames):
                change(table, df)
        except InjectedFailure:
            # The first rename is the commit point.
            recovered_days = expected if num_renames else [JANUARY, FEBRUARY, None]
            assert values(table.read(), "day") == recovered_days
            days_in_range = [day for day in recovered_days if day and day >= FEBRUARY]
            assert values(table.read_between(FEBRUARY), "day") == days_in_range
            assert values(table.open().read(), "day") == recovered_days
            change(table, df)
            assert values(table.open().read(), "day") == expected
        else:
            assert num_renames > 2
            return


def test_reads_partitions_whose_values_need_escaping(spark, tmp_path):
    schema = schemas.build_schema(source_file=schemas.TEXT)
    names = {*FILES, "{a,b}*?.csv", "a:b'c\"^.csv"}
    table = ParquetTable(spark, str(tmp_path / "table"), schema, BY_DELIVERY)
    for _ in range(2):
        table.replace_partitions(
            create_df(spark, schema, [{"source_file": name} for name in names])
        )
    for name in names:
        assert values(table.read([name]), "source_file") == [name]
