"""Tests for scratch storage, session configuration and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from spokeline.parallel import run_concurrently
from spokeline.scratch import (
    materialize,
    materialize_split,
    new_scratch_path,
    scratch_scope,
)
from spokeline.session import using_settings, with_isolated_session
from tests.comparison import with_read_counter
from tests.rows import values


def get_input_dir(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_split_scans_once_and_preserves_all_rows(spark):
    df, read_counter = with_read_counter(
        spark.range(4).selectExpr("nullif(id, 0) AS number")
    )
    matched_df, unmatched_df = materialize_split(df, col("number") > 1, "test")
    assert (values(matched_df, "number"), values(unmatched_df, "number")) == (
        [2, 3],
        [1, None],
    )
    assert read_counter.value == 4
    assert not set(matched_df.inputFiles()) & set(unmatched_df.inputFiles())

    matched_df, unmatched_df = materialize_split(spark.range(2), lit(True), "test")
    assert (values(matched_df, "id"), values(unmatched_df, "id")) == ([0, 1], [])


def test_isolated_session_config_does_not_leak_to_parent_session(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    df = with_isolated_session(spark.range(2), {key: "3"})
    assert values(df, "id") == [0, 1]
    assert (df.sparkSession.conf.get(key), spark.conf.get(key)) == ("3", "0")
    assert (
        df.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )
    assert spark.active().conf.get(key) == "0"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_scratch_scope_deletes_only_data_written_by_its_threads(spark):
    outer_dir = get_input_dir(materialize(spark.range(3), "earlier"))
    with scratch_scope(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_input_dir(materialize(spark.range(3), "inner"))
        )
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_dir.exists()


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_using_settings_restores_config_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spokeline.unset": "x"}
    with using_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
