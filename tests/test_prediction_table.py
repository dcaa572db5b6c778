"""Tests for the partition layout of batch and streaming predictions."""

from __future__ import annotations

from datetime import date

import pytest

from spokeline.streaming.live_scoring import predictions_table
from tests.comparison import get_physical_plan
from tests.rows import values


@pytest.fixture
def scored(spark):
    return spark.sql(
        """SELECT * FROM VALUES
            ('batch', NULL),
            ('eve', TIMESTAMP '2025-03-07 23:59:59'),
            ('night', TIMESTAMP '2025-03-08 00:00:00'),
            ('later', TIMESTAMP '2025-03-10 08:00:00') AS (ride_id, processing_timestamp)"""
    )


def test_daily_partitions_are_written_without_shuffle_and_pruned_on_read(
    spark, tmp_path, scored
):
    table = predictions_table(spark, str(tmp_path / "predictions")).open()
    assert "Exchange" not in get_physical_plan(table.partitioning.arrange(scored))
    table.append(scored)
    partition_df = table.read_between(date(2025, 3, 8), date(2025, 3, 9))
    assert values(partition_df, "ride_id") == ["night"]
    assert all("/period=2025-03-08/" in file for file in partition_df.inputFiles())
    assert values(spark.read.parquet(table.path), "ride_id") == values(
        scored, "ride_id"
    )


def test_unpartitioned_table_is_fully_readable_as_parquet_after_append(
    spark, tmp_path, scored
):
    path = str(tmp_path / "predictions")
    scored.write.parquet(path)
    predictions_table(spark, path).open().append(scored)
    assert spark.read.parquet(path).count() == 8
