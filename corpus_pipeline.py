"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the dataset directory, from which stages read ``labels`` and ``benchmark``. All stages
but the last return rows of ``docs`` unmodified and preserve its schema. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokeline.cli import run_command
from spokeline.llm import decontamination, mixing, near_duplicates, quality
from spokeline.llm.queries import MIXTURE, read_corpus_table, store_tokens
from spokeline.llm.stages import run_stages
from spokeline.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, null, repetitive or rejected by the quality model.

    Each row is evaluated on its text alone. Without labels, only the first three filters apply.
    """
    trusted_docs = quality.trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, quality.fit_quality_model(trusted_docs, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80 percent shingle overlap), keeping the smallest id in each group.

    Exact duplicate rows are dropped too. Rows with no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their mixture weights, with up to two copies of each row.

    A null source is treated as a separate source. Rows with no words are dropped.
    """
    return mixing.mix_sources(docs, MIXTURE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write token shards (to scratch by default) and return each row's location and checksum.

    Every copy of a document is stored. Null text is encoded as just the end-of-document token.
    """
    return store_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result under ``output``.

    Shards are written to ``<output>/tokens``. Rerunning with the same ``output`` resumes an
    interrupted run at its unfinished stage. The default is a new directory in shared scratch space.
    """
    output = output or new_scratch_path(spark, "corpus")
    encode_stage = partial(encode, folder=f"{output}/tokens")
    stages = [
        (name, encode_stage if stage is encode else stage) for name, stage in STAGES
    ]
    return run_stages(
        read_corpus_table(spark, sf_dir, "documents"), stages, sf_dir, output
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder, or that of a stopped run to go on with"
    )
    arguments = parser.parse_args()
    sys.exit(run_command(run, sf_dir=arguments.dataset, output=arguments.output))
