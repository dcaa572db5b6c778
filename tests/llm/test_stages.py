"""Tests that a multi-stage run resumes after a failure and cleans up its scratch files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from spokeline.llm.stages import run_stages
from spokeline.scratch import materialize
from tests.llm.corpus import row_multiset


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    scratch_files = []

    def filter_even_ids(spark, df, data_dir):
        filtered = materialize(df.filter("id % 2 = 0"), "evens")
        scratch_files.append(Path(filtered.inputFiles()[0].removeprefix("file://")))
        return filtered

    def fail_on_large_ids(spark, df, data_dir):
        return df.filter(assert_true(col("id") < 4).isNull())

    def multiply_ids_by_ten(spark, df, data_dir):
        return df.selectExpr("10 * id AS id")

    output = str(tmp_path)
    with pytest.raises(PySparkException):
        run_stages(
            spark.range(6),
            [("first", filter_even_ids), ("second", fail_on_large_ids)],
            "data",
            output,
        )
    assert not (tmp_path / "second").exists()
    result = run_stages(
        spark.range(6),
        [("first", filter_even_ids), ("second", multiply_ids_by_ten)],
        "data/",
        output,
    )
    assert row_multiset(result) == {(0,): 1, (20,): 1, (40,): 1}
    assert [file.exists() for file in scratch_files] == [False]


def test_rejects_output_dir_from_different_input_or_with_unrelated_files(
    spark, tmp_path
):
    run_stages(spark.range(1), [], "data", str(tmp_path / "run"))
    for output in (tmp_path / "run", tmp_path):
        with pytest.raises(FileExistsError, match="other than a run"):
            run_stages(spark.range(1), [], "other-data", str(output))
