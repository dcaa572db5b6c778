"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates unclosed quotes and text after a closing quote. These expressions
detect such malformed lines so that they can be quarantined instead of silently repaired.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from spokeline.functions.missing import finite_or_null

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'(?!")[^,]*+'
_NEXT_FIELD = rf"\G({_QUOTED}|{_UNQUOTED}),"
_VALID_LINE = rf"\A(?:(?:{_QUOTED}|{_UNQUOTED}),)*+\z"
_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_VALID_LINE),
        regexp_extract_all(terminated_line, lit(_NEXT_FIELD)),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_fields`."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote(text: Column) -> Column:
    """Encode a string as a CSV field, quoting only if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def as_field(text: Column) -> Column:
    """Quote an already parsed value only if :func:`unquote` would otherwise alter it."""
    return when(text.startswith('"'), quote(text)).otherwise(text)


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line with minimal quoting."""
    return concat_ws(",", transform(fields, lambda field: quote(unquote(field))))


def column_name(field: Column) -> Column:
    """Unquote and lowercase a header field. Column names are ASCII, so only A-Z is converted."""
    return translate(unquote(field), ascii_uppercase, ascii_lowercase)


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; return null for other input."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))
