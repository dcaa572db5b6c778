"""Detect license names and notices in documents by diagonal voting.

Document word n-grams are joined to template n-grams on their hash. Each pair whose words also match
votes for a diagonal: the document position minus the template position. A verbatim copy falls on a
single diagonal. Insertions and deletions shift the rest of a copy to a nearby diagonal, so nearby
diagonals are merged. Each span is then verified by finding its best chain of votes that advances in
both texts, so spurious matches in or around a copy cannot mask it.

Matching ignores ASCII case and punctuation. Each row is scanned on its own full text, even if its
id is null or duplicated. A null or empty text has no words and no matches. Other columns are never
read, and only the votes are shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    max_by,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokeline.llm import text
from spokeline.llm.frames import broadcast_if_small, keyed_texts
from spokeline.llm.license_templates import TEMPLATES, Template
from spokeline.operators.frames import with_columns_once
from spokeline.scratch import materialize

# Template metadata attached to each vote: index, label, word count and minimum similarity.
_TEMPLATE_COLUMNS = "template", "label", "size", "needed"


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` (sorted by position and template).

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template``
    index, its ``label`` and a ``similarity``: the number of words matched in order, divided by the
    length of the passage or template, whichever is longer. When passages for the same template
    overlap, only the most similar is reported.

    Raises ``ValueError`` if a template has fewer than ``ngram_size`` words.
    """
    texts = keyed_texts(documents)
    templates_df = _template_table(documents.sparkSession, templates, ngram_size)
    passages = _verify_passages(
        _merge_diagonals(
            _count_diagonal_votes(texts, templates_df, ngram_size), ngram_size
        )
    )
    matches = (
        _resolve_overlaps(passages)
        .groupBy("key")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    return (
        texts.select(
            "key", text.count_matches("text", text.PLAIN_WORD).alias("n_words")
        )
        .join(matches, "key", "left")
        .select("key.doc_id", "n_words", coalesce("matches", array()).alias("matches"))
    )


def _template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    if not all(0 < t.min_similarity <= 1 for t in templates):
        raise ValueError("A template's similarity must be above 0 and at most 1.")
    rows = [
        (i, t.label, t.text, float(t.min_similarity)) for i, t in enumerate(templates)
    ]
    df = spark.createDataFrame(
        rows, "template int, label string, text string, needed double"
    )
    df = materialize(df.withColumn("size", size(text.plain_words("text"))), "templates")
    if short_template := df.filter(col("size") < ngram_size).first():
        raise ValueError(
            f"The template {short_template.text!r} has fewer than {ngram_size} words."
        )
    return df


def _rolling_grams(
    texts: DataFrame, id_columns: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return one row per n-gram with ``id_columns``, word offset ``at``, ``hash`` and ``gram``."""
    words = [col("words")[col("at") + offset] for offset in range(ngram_size)]
    return (
        with_columns_once(texts, {"words": text.plain_words("text")})
        .select(
            *id_columns,
            "words",
            explode(text.window_starts("words", ngram_size)).alias("at"),
        )
        .withColumns({"hash": xxhash64(*words), "gram": concat_ws(" ", *words)})
        .drop("words")
    )


def _count_diagonal_votes(
    texts: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Collect each diagonal's ``votes``: matched template positions, bounded by template length."""
    template_ngrams = _rolling_grams(
        templates_df, _TEMPLATE_COLUMNS, ngram_size
    ).withColumnsRenamed({"at": "place", "gram": "wanted"})
    row_bytes = 96 + octet_length(concat_ws("", "label", "wanted"))
    vote = when(col("gram") == col("wanted"), col("place"))
    return (
        _rolling_grams(texts, ["key"], ngram_size)
        .join(broadcast_if_small(template_ngrams, "template-grams", row_bytes), "hash")
        .groupBy(
            "key", *_TEMPLATE_COLUMNS, (col("at") - col("place")).alias("diagonal")
        )
        .agg(sort_array(collect_set(vote)).alias("votes"))
    )


def _max_passage_length() -> Column:
    """Return an upper bound on the word count of a passage that meets the similarity threshold."""
    return ceil(col("size") / col("needed"))


def _merge_diagonals(diagonals: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``run`` of consecutive votes, tagged with its ``band``.

    A band groups diagonals close enough to be connected by edits. Each run has exclusive end offsets
    in the document (``end``) and the template (``place``), and a matched word count (``agreed``).
    """

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "votes", lambda vote, i: ~get("votes", i + step).eqNullSafe(vote + step)
        )

    def build_run(first: Column, last: Column) -> Column:
        template_end = last + ngram_size
        doc_end = template_end + col("diagonal")
        run_length = template_end - first
        return struct(
            doc_end.alias("end"),
            template_end.alias("place"),
            run_length.alias("agreed"),
        )

    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    runs = zip_with(find_run_boundaries(-1), find_run_boundaries(1), build_run)
    return (
        diagonals.withColumn("opens", gap > _max_passage_length() - col("size"))
        .withColumn("band", count_if("opens").over(window))
        .select("key", *_TEMPLATE_COLUMNS, "band", explode(runs).alias("run"))
    )


def _verify_passages(runs: DataFrame) -> DataFrame:
    """Return the best passage starting at each run, if it meets the similarity threshold.

    Each row collects only the runs within the maximum passage length, regardless of document size.
    """

    def extend_chains(chains: Column, run: Column) -> Column:
        def append_run(chain: Column) -> Column:
            gain = least(run.end - chain.end, run.place - chain.place, run.agreed)
            return when(gain > 0, run.withField("agreed", chain.agreed + gain))

        return array_append(chains, array_max(transform(chains, append_run)))

    def score_chain(chain: Column) -> Column:
        similarity = chain.agreed / greatest(chain.end - col("start"), "size")
        return struct(similarity.alias("similarity"), chain.end.alias("end"))

    lookahead_window = (
        Window.partitionBy("key", "template", "band")
        .orderBy("reaches")
        .rangeBetween(0, 1)
    )
    chains = aggregate(sort_array("ahead"), array("run"), extend_chains)
    best_match = array_max(transform(chains, score_chain))
    return (
        runs.withColumn("start", col("run.end") - col("run.agreed"))
        .withColumn("reaches", col("start") / _max_passage_length())
        .withColumn("ahead", collect_list("run").over(lookahead_window))
        .filter(text.array_sum(col("ahead.agreed")) / col("size") >= col("needed"))
        .select("key", *_TEMPLATE_COLUMNS, "start", inline(array(best_match)))
        .filter(col("similarity") >= col("needed"))
    )


def _resolve_overlaps(passages: DataFrame) -> DataFrame:
    """Keep the best ``match`` among a template's overlapping passages. Ties go to the earliest."""
    window = Window.partitionBy("key", "template").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match = struct("start", "end", "template", "label", "similarity")
    sort_key = struct("similarity", -col("start"), "end")
    return (
        passages.withColumn("opens", col("start") >= previous_max_end)
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy("key", "template", "stretch")
        .agg(max_by(match, sort_key).alias("match"))
    )
