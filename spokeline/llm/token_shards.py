"""Store a corpus's token ids as Re-Pair compressed shards, with random access by document.

A token folder contains two Parquet tables. ``shards`` has one row per batch of consecutive
documents: their ``doc_ids`` and ``doc_tokens``, and the grammar as little-endian ``rules``,
``lengths`` and ``sequence``. ``index`` holds each shard's ``start`` offset in the global token
stream. Spark commits both tables, the index last, so a failed task leaves no partial output and an
incomplete folder cannot be read.

Documents are sorted by ascending id, nulls last, with ties broken by text hash. Every row is
stored, including duplicates. Null or empty text is encoded as just the end id. A document is never
split or truncated, regardless of length. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from spokeline.llm.arrays import bounded_batches, list_array, offsets
from spokeline.llm.frames import broadcast_if_small, with_prefix_sums
from spokeline.llm.grammar import Grammar, compress, symbol_type
from spokeline.llm.tokenizing import SharedTokenizer
from spokeline.session import register_module_by_value
from spokeline.sources.files import literal_path

register_module_by_value(__name__)

_SHARD_SCHEMA = (
    "doc_ids array<long>, doc_tokens array<long>, tokens long, terminals long,"
    " rules binary, lengths binary, sequence binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Rows are large, so Parquet must check its size limits after every row instead of every 100.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the shards to a new ``folder``.

    Each shard covers about ``shard_bytes`` of text. The tokenizer adds no special tokens, but
    recognises any that appear literally in the text.
    """
    if end_id < 0:
        raise ValueError("The end id cannot be negative.")
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    n_terminals = max(tokenizer.vocabulary_size, end_id + 1)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, shard_bytes):
            ids, lengths = tokenizer.encoder().encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            grammar = compress(ids, n_terminals)
            yield pa.record_batch(
                {
                    "doc_ids": list_array(batch["doc_id"], [batch.num_rows]),
                    "doc_tokens": list_array(lengths + 1, [batch.num_rows]),
                    "tokens": [len(ids)],
                    "terminals": [n_terminals],
                    "rules": [grammar.rules.tobytes()],
                    "lengths": [grammar.lengths.tobytes()],
                    "sequence": [grammar.sequence.tobytes()],
                }
            )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    shards = (
        documents.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_batches, _SHARD_SCHEMA)
        .select(
            monotonically_increasing_id().alias("shard"),
            array_min("doc_ids").alias("first_id"),
            array_max("doc_ids").alias("last_id"),
            "*",
        )
    )
    shards.write.options(**_LARGE_ROW_OPTIONS).parquet(f"{folder}/shards")
    sizes = spark.read.parquet(literal_path(f"{folder}/shards")).select(
        "shard", "tokens"
    )
    index = with_prefix_sums(sizes, ["tokens"], ["shard"])
    index.select("shard", col("tokens_before").alias("start")).write.parquet(
        f"{folder}/index"
    )


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only ``doc_ids``.

    ``start`` is the document's offset in the global token stream. ``ids`` holds little-endian
    uint32 token ids, including the end id. Requested documents are decoded without decompressing
    the rest of their shards.
    """
    shards = spark.read.parquet(literal_path(f"{folder}/shards"))
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        shards = shards.filter(
            (col("first_id") <= max(requested_ids, default=0))
            & (col("last_id") >= min(requested_ids, default=0))
            & arrays_overlap("doc_ids", lit(requested_ids).cast("array<long>"))
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield _decode_shard(shard, requested_ids)

    index = broadcast_if_small(
        spark.read.parquet(literal_path(f"{folder}/index")), "shard-index"
    )
    return shards.join(index, "shard").mapInArrow(decode_batches, _DOCUMENT_SCHEMA)


def _decode_shard(
    shard: pa.StructScalar, requested_ids: list[int] | None
) -> pa.RecordBatch:
    n_terminals = shard["terminals"].as_py()
    grammar = Grammar(
        n_terminals,
        np.frombuffer(shard["rules"].as_buffer(), symbol_type(n_terminals)).reshape(
            -1, 2
        ),
        np.frombuffer(shard["lengths"].as_buffer(), "<u4"),
        np.frombuffer(shard["sequence"].as_buffer(), symbol_type(n_terminals)),
    )
    doc_ids, lengths = shard["doc_ids"].values, shard["doc_tokens"].values.to_numpy()
    starts = offsets(lengths)[:-1]
    if requested_ids is None:
        ids = grammar.expand()
    else:
        indices = np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids)))
        doc_ids, starts, lengths = (
            doc_ids.take(indices),
            starts[indices],
            lengths[indices],
        )
        ids = np.concatenate(
            [grammar.extract(*span) for span in zip(starts, starts + lengths)]
        )
    buffers = [
        None,
        pa.py_buffer(4 * offsets(lengths)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    serialized_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": shard["start"].as_py() + starts,
            "n_tokens": lengths,
            "ids": serialized_ids.cast(pa.binary()),
        }
    )
