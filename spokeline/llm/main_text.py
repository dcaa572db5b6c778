"""Extract the main text of HTML pages by classifying text blocks (Kohlschütter et al., 2010).

Each page is split into a flat list of blocks. A decision tree classifies each block using its markup
and the word count and link density of the block and its neighbours. The tree is evaluated as a
column expression over the page's block array, so extraction needs no shuffle.

Each row is processed on its own full ``html``, including duplicates, and malformed markup is parsed
on a best-effort basis. Null pages, empty pages and pages without an article yield an empty string.
Other columns pass through unchanged, except that an existing ``text`` column is overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokeline.llm.html_blocks import FURNITURE, UNMARKED, split_blocks
from spokeline.llm.text import let, null_to_empty
from spokeline.scratch import materialize
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

FEATURES = (
    "standing",
    "is_heading",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "words": pa.int64(),
            "link_density": pa.float64(),
            "zone": pa.int32(),
            "is_heading": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are True for content and False for boilerplate."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def fit_block_tree(
    labelled_pages: DataFrame, max_depth: int = 6, max_pages: int = 5000
) -> SplitNode | bool:
    """Train the block classifier on pages with ``html`` and main ``text``, one block per line.

    Larger inputs are sampled down to ``max_pages`` pages by hash. Raises ``ValueError`` if none of
    the sampled pages contains a block.
    """
    pages = (
        labelled_pages.select("html", "text")
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
    )
    blocks = pages.select(
        split(null_to_empty("text"), "\n").alias("lines"),
        _extract_blocks("html").alias("blocks"),
    ).select("lines", inline(_block_features(col("blocks"))))
    training_df = materialize(
        blocks.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            array_contains("lines", col("text")).cast("double").alias("label"),
        ),
        "labelled-blocks",
    )
    if training_df.isEmpty():
        raise ValueError("The labelled pages have no text to learn from.")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=5, maxBins=64, seed=0
    )
    return _parse_tree(iter(classifier.fit(training_df).toDebugString.splitlines()[1:]))


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Replace ``html`` with ``text``, containing the blocks classified as content, one per line."""
    content_blocks = F.filter(
        _block_features(col("html")), lambda block: _evaluate_tree(tree, block)
    )
    parsed_df = pages.withColumn("html", _extract_blocks("html"))
    return parsed_df.withColumn("text", array_join(content_blocks["text"], "\n")).drop(
        "html"
    )


def _extract_blocks(html_column: str) -> Column:
    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def split_pages(pages: pa.Array) -> pa.Array:
        return pa.array([split_blocks(page.as_py()) for page in pages], _BLOCKS_TYPE)

    return split_pages(html_column)


def _block_features(blocks: Column) -> Column:
    """Return an array of structs with each block's ``text`` and ``FEATURES``.

    ``standing`` is 0 for boilerplate markup, 1 outside the page's marked content, 2 if the page has
    no marked content, and 3 inside marked content. Word count and link density default to 0 for a
    neighbour that is missing or in a different zone.
    """

    def build_features(block: Column, index: Column, max_zone: Column) -> Column:
        zone_rank = (
            when(block.zone == FURNITURE, 0)
            .when(block.zone < max_zone, 1)
            .when(block.zone == UNMARKED, 2)
            .otherwise(3)
        )
        neighbours = get(blocks, index - 1), get(blocks, index + 1)
        context_blocks = block, *(
            when(other.zone == block.zone, other) for other in neighbours
        )
        metrics = [
            b[name] for b in context_blocks for name in ("words", "link_density")
        ]
        values = (
            value.cast("double") for value in (zone_rank, block.is_heading, *metrics)
        )
        features = (
            coalesce(value, lit(0.0)).alias(name)
            for name, value in zip(FEATURES, values)
        )
        return struct(block.text.alias("text"), *features)

    return let(
        array_max(blocks["zone"]),
        lambda max_zone: transform(
            blocks, lambda block, i: build_features(block, i, max_zone)
        ),
    )


def _parse_tree(lines: Iterator[str]) -> SplitNode | bool:
    """Parse a decision tree from the lines of Spark ML's ``toDebugString`` output."""
    line = next(lines).strip()
    if not (match := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.removeprefix("Predict: ")) == 1
    left_child = _parse_tree(lines)
    next(lines)
    return SplitNode(
        FEATURES[int(match[1])], float(match[2]), left_child, _parse_tree(lines)
    )


def _evaluate_tree(tree: SplitNode | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    goes_left = block[tree.feature] <= tree.threshold
    return when(goes_left, _evaluate_tree(tree.at_most, block)).otherwise(
        _evaluate_tree(tree.above, block)
    )
