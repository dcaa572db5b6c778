"""Queries with a ``(spark, data_dir)`` signature that run each operator over a full dataset table.

Each query returns one summary row per document or page, so that runs can be compared. Where the
full result can be expressed in SQL, a constant next to the query holds a DuckDB version for tests.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokeline.llm import (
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
from spokeline.llm.labelled_pages import generate_labelled_pages
from spokeline.llm.license_templates import CORE_PHRASES
from spokeline.llm.stages import whole_folder
from spokeline.llm.text import array_sum
from spokeline.scratch import new_scratch_path
from spokeline.session import configure
from spokeline.sources.dataset import table_path

MIXTURE = mixing.Mixture(
    mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2
)
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels``, ``pages`` or ``conversations`` table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token shards (to scratch by default) and return each document's offset and checksum."""
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    with whole_folder(spark, folder) as staging_path:
        token_shards.write_token_shards(
            documents, staging_path, tokenizer_file(), END_ID
        )
    stored = token_shards.read_token_shards(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        array_sum(transform("spans", lambda span: span.end - span.start)).alias(
            "n_hit"
        ),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


_LOWER = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, width,
           unnest([words[i + 1:i + width] FOR i IN range(len(words))]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + width)) AS word
    FROM places JOIN windows USING (width, phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each document's token ids after a round trip through the compressed shards."""
    return store_tokens(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    folder = new_scratch_path(spark, "language-model")
    model = kneser_ney.train_language_model(documents.filter(~held_out), folder)
    return kneser_ney.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree fitted on the built-in labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_tree(generate_labelled_pages(spark))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover only the three core phrases."""
    scanned = licenses.find_licenses(read_corpus_table(spark, data_dir, "documents"))
    core_matches = F.filter("matches", lambda match: match.template < len(CORE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches.start).cast("long").alias("first_word"),
        array_max(core_matches.start).cast("long").alias("last_word"),
        _listed(core_matches.label).alias("base_labels"),
        _listed(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        documents, near_duplicates.SimilarityConfig(0.85)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                          FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS own
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
held AS MATERIALIZED (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, there FROM reach JOIN links ON here = other)
SELECT doc_id, len(own) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY 1, 2"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document with round-robin source weights 3, 1, 2 and a 150% budget."""
    plan = mixing.plan_mixture(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the strong findings.

    A strong finding spans its full match, so for an assignment the span starts at the name.
    """
    scanned = credentials.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    kinds = lit([pattern.kind for pattern in credentials.PATTERNS])

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    def to_span(finding: Column) -> Column:
        start = when(finding.is_weak, finding.start).otherwise(finding.match_start)
        return struct(
            start.alias("start"),
            array_position(kinds, finding.kind).alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        formatted = transform(
            sorted_spans, lambda x: concat_ws(":", x.kind, x.start, x.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in credentials.STRONG_PATTERNS
        ),
        sha2(format_spans(F.filter("findings", lambda x: ~x.is_weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality, using those labelled high quality as the trusted set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    trusted = quality.trusted_documents(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(
        documents, quality.fit_quality_model(trusted, documents)
    )


def _listed(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
