"""CLI commands that run the operators on Parquet tables and write their full results."""

from __future__ import annotations

import argparse
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeline.cli import run_command
from spokeline.cli.arguments import add_command
from spokeline.llm import (
    chat,
    credentials,
    decontamination,
    kneser_ney,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    quality,
    token_shards,
)
from spokeline.llm.chat_parts import text_parts
from spokeline.llm.labelled_pages import generate_labelled_pages
from spokeline.llm.stages import whole_folder
from spokeline.schemas import PARQUET_OPTIONS

HELP = {
    "benchmark": "table of item_id and text",
    "budget": "size of the mix, as a multiple of the words of all documents",
    "conversations": "table of conv_id, turn, role, and parts or else text",
    "documents": "table of doc_id and text",
    "end_id": "token id that ends each document",
    "labelled": "table of html and its main text, by default a few invented pages",
    "labels": "table of doc_id, quality and toxic",
    "max_epochs": "most times that a source is repeated",
    "min_score": "lowest mean log ratio that passes",
    "model": "folder of the language model",
    "order": "tokens in the longest n-grams",
    "output": "folder to write to; what an earlier run wrote there is retired",
    "pages": "table with the column html",
    "seed": "seed of the draw",
    "similarity": "share of five-word shingles from which documents are duplicates",
    "tokenizer": "JSON file of the tokenizers library",
    "weights": 'weight of each source, such as {"web": 1, "books": 3}; others are left out',
    "window_words": "words in a row that a document must share with an item",
}
TYPES = {
    **dict.fromkeys(["budget", "max_epochs", "min_score", "similarity"], float),
    **dict.fromkeys(["end_id", "order", "seed", "window_words"], int),
    "weights": json.loads,
}


def extract(
    spark: SparkSession, pages: str, output: str, labelled: str | None = None
) -> None:
    """Replace each page's HTML with its extracted main text."""
    examples = (
        spark.read.parquet(labelled) if labelled else generate_labelled_pages(spark)
    )
    tree = main_text.fit_block_tree(examples)
    _write(main_text.extract_main_text(spark.read.parquet(pages), tree), output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    min_score: float = quality.QualityRules.min_score,
) -> None:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality."""
    documents_df = spark.read.parquet(documents)
    trusted_df = quality.trusted_documents(documents_df, spark.read.parquet(labels))
    model = quality.fit_quality_model(trusted_df, documents_df)
    _write(
        quality.drop_low_quality(
            documents_df, model, quality.QualityRules(min_score=min_score)
        ),
        output,
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    similarity: float = near_duplicates.SimilarityConfig.similarity,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    config = near_duplicates.SimilarityConfig(similarity)
    _write(
        near_duplicates.drop_near_duplicates(spark.read.parquet(documents), config),
        output,
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Drop documents that share a word n-gram with the benchmark."""
    documents_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    _write(
        decontamination.drop_contaminated(documents_df, benchmark_df, window_words),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: Mapping[str, float],
    output: str,
    budget: float = mixing.Mixture.budget,
    max_epochs: float = mixing.Mixture.max_epochs,
    seed: int = mixing.Mixture.seed,
) -> None:
    """Upsample and downsample documents by their source column to match the target weights."""
    mixture = mixing.Mixture(mixing.named_weights(weights), budget, max_epochs, seed)
    _write(mixing.mix_sources(spark.read.parquet(documents), mixture), output)


def tokenize(
    spark: SparkSession, documents: str, tokenizer: str, output: str, end_id: int = 1
) -> None:
    """Tokenize documents and write the token ids as compressed shards."""
    with whole_folder(spark, output) as staging_path:
        token_shards.write_token_shards(
            spark.read.parquet(documents), staging_path, tokenizer, end_id
        )


def count_ngrams(
    spark: SparkSession, documents: str, model: str, order: int = 3
) -> None:
    """Train a Kneser-Ney language model and save it to a new folder."""
    kneser_ney.train_language_model(spark.read.parquet(documents), model, order)


def perplexity(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Score each document with a model from count-ngrams."""
    language_model = kneser_ney.load_language_model(spark, model)
    _write(
        kneser_ney.score_documents(spark.read.parquet(documents), language_model),
        output,
    )


def scan_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """List the license names and notices in each document."""
    _write(licenses.find_licenses(spark.read.parquet(documents)), output)


def scan_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """List the locations of secrets in each document."""
    _write(credentials.find_secrets(spark.read.parquet(documents)), output)


def format_chats(
    spark: SparkSession, conversations: str, tokenizer: str, output: str
) -> None:
    """Format conversations as training text with a loss mask."""
    messages = spark.read.parquet(conversations)
    if "parts" not in messages.columns:
        messages = messages.withColumn("parts", text_parts("text"))
    _write(chat.format_conversations(messages, tokenizer), output)


COMMANDS = (
    extract,
    filter_quality,
    deduplicate,
    decontaminate,
    mix,
    tokenize,
    count_ngrams,
    perplexity,
    scan_licenses,
    scan_secrets,
    format_chats,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "spokeline.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_command(subparsers, command, HELP, TYPES)
    return run_command(**vars(parser.parse_args(argv)))


def _write(df: DataFrame, output: str) -> None:
    with whole_folder(df.sparkSession, output) as staging_path:
        df.write.options(**PARQUET_OPTIONS).parquet(staging_path)
