"""Format conversations of typed content parts as training text with a loss mask.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Images, audio and documents become
placeholders such as ``<|image|>``, and text is escaped so it cannot inject a turn delimiter or
placeholder. Roles are percent-encoded. A typical conversation produces one segment. Very long ones
are split at turn boundaries, so that no row or task holds the entire conversation.

Rows are ordered by turn, nulls last, with ties broken by role and content. Every row is a turn;
duplicates are preserved. Null content and null roles are treated as empty, and rows with a null id
form one conversation. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    floor,
    left,
    length,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.llm.arrays import offsets
from spokeline.llm.chat_parts import TURN_END, TURN_START, PartVisitor, escape, unescape
from spokeline.llm.text import null_to_empty
from spokeline.llm.tokenizing import SharedTokenizer
from spokeline.operators.frames import ascending
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

_SEGMENT_SCHEMA = (
    "conv_id long, chapter long, segment int, text string,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<start: long, kind: string, uri: string, tokens: long>>,"
    " n_tokens long"
)
_BATCH_ROWS = 64


def format_conversations(
    messages: DataFrame,
    tokenizer_file: str,
    visitor: PartVisitor = PartVisitor(),
    chapter_turns: int = 4096,
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into segments.

    To reassemble a conversation, concatenate ``text`` ordered by ``chapter`` (nulls last) and
    ``segment``. A chapter spans ``chapter_turns`` turn numbers, and a segment ends with the turn
    that takes it past ``segment_chars``. ``loss_spans`` cover only assistant text, as code point
    offsets into the segment. ``attachments`` are in placeholder order. ``n_tokens`` is the sum of
    the text tokens, one token per turn delimiter, and each attachment's expanded token count.
    """
    tokenizer = SharedTokenizer(messages.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        for segments in batched(_build_segments(turns, segment_chars), _BATCH_ROWS):
            texts = pa.array(
                [text for segment in segments for text in segment.texts], pa.string()
            )
            _, lengths = tokenizer.encoder().encode(texts)
            token_counts = np.diff(
                offsets(lengths)[offsets([len(segment.texts) for segment in segments])]
            )
            rows = [
                segment.as_row(count) for segment, count in zip(segments, token_counts)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        messages.select(
            col("conv_id").cast("long"),
            floor(col("turn") / chapter_turns).alias("chapter"),
            "turn",
            url_encode(null_to_empty("role")).alias("role"),
            visitor.flatten(col("parts")).alias("pieces"),
        )
        .repartition("conv_id", "chapter")
        .sortWithinPartitions(
            *ascending("conv_id", "chapter", "turn", "role", "pieces")
        )
        .mapInArrow(format_partition, _SEGMENT_SCHEMA)
    )


def read_turns(segments: DataFrame) -> DataFrame:
    """Parse segments, adding ``turns`` (structs of ``role`` and ``text``) and ``loss_text``."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        content = substring(turn, length(role) + 2, length(turn))
        content = left(content, length(content) - len(TURN_END))
        return struct(url_decode(role).alias("role"), unescape(content).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(substring("text", span.start + 1, span.end - span.start))

    turns = array_remove(split("text", rf"\Q{TURN_START}\E"), "")
    return segments.withColumns(
        {
            "turns": transform(turns, parse_turn),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


class _Segment:
    """Accumulates formatted turns and tracks the offsets of loss spans and attachments."""

    def __init__(
        self, conv_id: int | None, chapter: int | None, segment_index: int
    ) -> None:
        self._place = {"conv_id": conv_id, "chapter": chapter, "segment": segment_index}
        self._written: list[str] = []
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []
        self._fixed_tokens = 0
        self.texts: list[str] = []
        self.chars = 0

    def add_turn(self, role: str, pieces: list[dict]) -> None:
        self._write_mark(TURN_START, tokens=1)
        self._write_text(f"{role}\n")
        for is_text, group in groupby(pieces, lambda piece: piece["kind"] == "text"):
            if is_text:
                # Join adjacent text before escaping, since a special token could span two pieces.
                start = self.chars
                self._write_text(escape("".join(piece["text"] for piece in group)))
                if role == "assistant" and self.chars > start:
                    self._loss_spans.append({"start": start, "end": self.chars})
            else:
                for piece in group:
                    self._attachments.append(piece | {"start": self.chars})
                    self._write_mark(piece["text"], piece["tokens"])
        self._write_mark(TURN_END, tokens=1)

    def as_row(self, text_tokens: int) -> dict:
        return self._place | {
            "text": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_tokens": self._fixed_tokens + text_tokens,
        }

    def _write_text(self, text: str) -> None:
        self.texts.append(text)
        self._write_mark(text, tokens=0)

    def _write_mark(self, text: str, tokens: int) -> None:
        self._written.append(text)
        self._fixed_tokens += tokens
        self.chars += len(text)


def _build_segments(turns: Iterable[dict], segment_chars: int) -> Iterator[_Segment]:
    for key, group in groupby(turns, lambda turn: (turn["conv_id"], turn["chapter"])):
        segment_index, segment = 0, _Segment(*key, 0)
        for turn in group:
            if segment.chars > segment_chars:
                yield segment
                segment_index += 1
                segment = _Segment(*key, segment_index)
            segment.add_turn(turn["role"], turn["pieces"] or [])
        yield segment
