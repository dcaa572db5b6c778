"""Digests for validating formatted conversations against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, length, lit, size, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.llm.chat import read_turns
from spokeline.operators.frames import ascending
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long"
)
_SUM_COLUMNS = "n_turns", "loss_chars", "formatted_chars", "n_tokens"
_BATCH_ROWS = 4096


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and return size metrics and two SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text in the loss spans. Hashing is sequential, so each conversation is streamed
    through a single task in segment order.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        for digest_batch in batched(digests, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(digest_batch), schema)

    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    sort_columns = "conv_id", "chapter", "segment"
    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        *ascending(*sort_columns)
    )
    return (
        read_turns(sorted_df)
        .select(
            "conv_id",
            array_join(lines, "").alias("turns_text"),
            "loss_text",
            size("turns").alias("n_turns"),
            length("loss_text").alias("loss_chars"),
            length("text").alias("formatted_chars"),
            "n_tokens",
        )
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def _compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(_SUM_COLUMNS, 0)
    for segment in segments:
        turns_hash.update(segment["turns_text"].encode())
        loss_hash.update(segment["loss_text"].encode())
        totals = {name: total + segment[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}
