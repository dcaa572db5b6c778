"""Column expressions for words and word n-grams. Null text is treated as an empty string."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# A run of characters other than ASCII whitespace.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
# A run of ASCII alphanumeric or non-ASCII characters; excludes ASCII punctuation.
PLAIN_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Return the number of :func:`matches`."""
    return size(matches(text, pattern)).cast("long")


def plain_words(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return matches(ascii_lower(text), PLAIN_WORD)


def word_hashes(words: Column | str) -> Column:
    """Return a 64-bit hash for each word."""
    return transform(words, lambda word: xxhash64(word))


def gram_hashes(hashes: Column, length: int) -> Column:
    """Return a 64-bit hash for each n-gram of ``length`` consecutive :func:`word_hashes`."""

    def hash_ngrams(bound: Column) -> Column:
        first_hashes = F.slice(bound, 1, greatest(size(bound) - (length - 1), lit(0)))
        return transform(
            first_hashes,
            lambda first, i: xxhash64(first, *(bound[i + n] for n in range(1, length))),
        )

    return hashes if length == 1 else let(hashes, hash_ngrams)


def window_starts(items: Column | str, length: Column | int) -> Column:
    """Return the zero-based start of each sliding window of ``length`` items; null if none fit."""
    return when(size(items) >= length, sequence(lit(0), size(items) - length))


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
