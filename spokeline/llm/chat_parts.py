"""The chat template, and the visitor that flattens typed content parts into it."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    greatest,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from spokeline.llm.text import null_to_empty
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# Message content schema. ``type`` is text, image, audio or document; unused fields are null.
PARTS = (
    "array<struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: str) -> str:
    """Insert a backslash between ``<`` and ``|`` to prevent special token injection.

    Already escaped sequences get an additional backslash, so the escaping is reversible.
    """
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` on a string column."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column | str) -> Column:
    """Wrap a text column in a parts array with a single text part."""
    null_fields = (lit(None) for _ in range(5))
    return array(struct(lit("text"), text, *null_fields)).cast(PARTS)


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to a piece: its text, or a placeholder with a token count.

    An attachment of unknown size counts as one tile, second or page, and a part of unknown type as
    a document. Override a ``visit_`` method to match another model's token counts.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def flatten(self, parts: Column) -> Column:
        """Map non-null parts, in order, to structs of ``kind``, ``text``, ``uri`` and ``tokens``."""
        return transform(array_compact(parts), lambda part: self.visit(part))

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating a null type as text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Pass the text through; the tokenizer counts its tokens later."""
        return _piece("text", null_to_empty(part["text"]), lit(None), lit(None))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder, counting tokens per tile needed to cover the image."""
        tiles_x, tiles_y = (
            _ceil_to_positive(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return _placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder, counting tokens per second with the duration rounded up."""
        return _placeholder(
            "audio", part, _ceil_to_positive(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder, counting tokens per page."""
        return _placeholder(
            "document", part, _ceil_to_positive(part["pages"]) * self.tokens_per_page
        )


def _ceil_to_positive(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("long")


def _placeholder(kind: str, part: Column, tokens: Column) -> Column:
    return _piece(kind, lit(f"<|{kind}|>"), part["uri"], tokens)


def _piece(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        uri.cast("string").alias("uri"),
        tokens.cast("long").alias("tokens"),
    )
