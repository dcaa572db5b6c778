"""Run pipeline stages over a corpus, checkpointing each so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeline.schemas import PARQUET_OPTIONS
from spokeline.scratch import scratch_scope
from spokeline.sources.files import FileSystem, literal_path
from spokeline.sources.journal import ALL_ENTRIES, Journal

log = logging.getLogger(__name__)

# Called as stage(spark, documents, data_dir).
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    documents: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str,
) -> DataFrame:
    """Run the stages in order, writing each result to ``<output>/<name>`` as input for the next.

    Stages whose output already exists are skipped, so use a new ``output`` when the input or a
    stage changes. An ``output`` created for a different ``data_dir`` is rejected. Each stage's
    scratch space is released before the next one starts. Returns the final stage's result.
    """
    spark = documents.sparkSession
    fs = FileSystem(spark)
    _claim_output_folder(fs, output, data_dir.rstrip("/"))
    for name, stage in stages:
        result_path = f"{output}/{name}"
        Journal(fs, result_path).recover()
        if fs.exists(result_path):
            log.info("The stage %s was finished by an earlier run", name)
        else:
            with scratch_scope(spark), whole_folder(spark, result_path) as staging_path:
                stage(spark, documents, data_dir).write.options(
                    **PARQUET_OPTIONS
                ).parquet(staging_path)
            log.info("The stage %s has written %s", name, result_path)
        documents = spark.read.parquet(literal_path(result_path))
    return documents


@contextmanager
def whole_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``folder`` on success, replacing any prior version."""
    journal = Journal(FileSystem(spark), folder.rstrip("/"))
    journal.refuse_foreign()
    with journal.change() as change:
        change.outdated.add(ALL_ENTRIES)
        yield change.staging


def _claim_output_folder(fs: FileSystem, output: str, data_dir: str) -> None:
    marker_path = f"{output}/input.txt"
    if not fs.list(output):
        fs.write_text(marker_path, data_dir)
    elif not fs.exists(marker_path) or fs.read_text(marker_path) != data_dir:
        raise FileExistsError(
            f"{output} holds something other than a run over {data_dir}."
        )
