"""Secret detection and credential part linking, using only DataFrame functions.

A credential consists of parts: an identifier, a secret and the endpoint they give access to. Strong
patterns are distinctive enough to always be reported. Weak patterns, such as a user name, a short
password or a URL, are harmless alone. They are reported only if an interval join finds a
complementary part nearby in the same scope. Blank lines and ``[section]`` headings delimit scopes.

Offsets are zero-based code point positions with exclusive ends. Each row's full text is scanned
independently, even if its id is null or duplicated. Null or empty text has no findings. Other
columns are never read, and the secret values are neither shuffled nor returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spokeline.llm import text
from spokeline.llm.frames import keyed_texts
from spokeline.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part, matched left to right without overlaps.

    ``group`` is the capture group that holds the part. Any matched text after it must be captured
    by the group ``tail``. Parts shorter than ``min_length`` characters are dropped after matching.
    The pattern must not match the empty string.
    """

    kind: str
    role: str
    pattern: str
    is_weak: bool = False
    group: int = 0
    min_length: int = 1
    tail: int | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;]"""
# The start of a name, including inside camelCase (``dbPassword``). The rest is case-insensitive.
_NAME_BOUNDARY = r"(?:(?<![A-Za-z])|(?=[A-Z])(?<=[a-z]))(?i)"
# The user and password in ``scheme://user:password@host``.
_URL_USER = r"""[^\s"'/:@]*+"""
_URL_PASSWORD = r"""[^\s"'/@]++"""

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"{_NAME_BOUNDARY}(?:user(?:[_ ]?(?:name|id))?|login|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT}([{_VALUE}&&[^&]]+)",
        is_weak=True,
        group=1,
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"{_NAME_BOUNDARY}(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT}({_VALUE}{{4,}})",
        is_weak=True,
        group=1,
    ),
    CredentialPattern(
        "key", SECRET, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}", is_weak=True
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"{_NAME_BOUNDARY}(?:(?:https?|s?ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://"
        rf"(?!{_URL_USER}:{_URL_PASSWORD}@)"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT})[{_VALUE}&&[^?]]+",
        is_weak=True,
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        f"://({_URL_USER})(:{_URL_PASSWORD}@)",
        is_weak=True,
        group=1,
        tail=2,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        f"://{_URL_USER}:({_URL_PASSWORD})(@)",
        is_weak=True,
        group=1,
        tail=2,
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        rf"://{_URL_USER}:{_URL_PASSWORD}@([\w.:\[\]-]+)",
        is_weak=True,
        group=1,
    ),
)
PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS)

_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])"
)


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[CredentialPattern] = PATTERNS,
    max_gap: int = 200,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then by ``patterns`` order.

    A finding has ``start``, ``end``, ``kind``, ``is_weak`` and ``match_start``, the offset of the
    full match, which may include the name a secret is assigned to. A secret is linked with an
    identifier or endpoint if they are at most ``max_gap`` characters apart. A weak part that
    overlaps a strong part with the same role is redundant and is dropped.
    """
    if max_gap < 1:
        raise ValueError("The reach must be at least one character.")
    texts = keyed_texts(documents)
    parts = materialize(_locate_parts(texts, patterns), "credential-parts")
    reported_parts = parts.filter(~col("is_weak")).unionByName(
        _link_weak_parts(parts, max_gap)
    )
    ranked_finding = struct("start", "rank", "end", "kind", "is_weak", "match_start")
    sorted_findings = sort_array(collect_set(ranked_finding))
    findings = reported_parts.groupBy("key").agg(
        transform(sorted_findings, lambda finding: finding.dropFields("rank")).alias(
            "findings"
        )
    )
    return (
        texts.select("key")
        .join(findings, "key", "left")
        .select("key.doc_id", coalesce("findings", array()).alias("findings"))
    )


def _matches_with_offsets(spec: CredentialPattern, rank: int) -> Column:
    """Return one struct per match; ``step`` is its end offset relative to the previous match end."""

    def to_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, index: Column) -> Column:
            value = (
                regexp_extract(match, spec.pattern, spec.group) if spec.group else match
            )
            tail = (
                regexp_extract(match, spec.pattern, spec.tail) if spec.tail else lit("")
            )
            return struct(
                lit(rank).alias("rank"),
                index.alias("ordinal"),
                (length(gaps[index]) + length(match)).alias("step"),
                length(match).alias("match_length"),
                length(value).alias("length"),
                length(tail).alias("tail"),
                (length(value) >= spec.min_length).alias("is_valid"),
            )

        return transform(matches, to_struct)

    def to_structs_or_empty(matches: Column) -> Column:
        structs = text.let(
            split("text", spec.pattern), lambda gaps: to_structs(matches, gaps)
        )
        return when(size(matches) > 0, structs).otherwise(array())

    return text.let(text.matches("text", spec.pattern), to_structs_or_empty)


def _locate_parts(texts: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Return one row per part with its scope and offsets, based on a running sum of ``step``."""
    scope_breaks = _matches_with_offsets(_SCOPE_BREAK, len(patterns))
    matches = text.let(
        concat(
            *(_matches_with_offsets(spec, rank) for rank, spec in enumerate(patterns))
        ),
        lambda parts: when(size(parts) > 0, concat(parts, scope_breaks)),
    )
    pattern_window = Window.partitionBy("key", "rank").orderBy("ordinal")
    document_window = Window.partitionBy("key").orderBy("start")
    is_break = col("rank") == len(patterns)
    metadata_cols = [
        lit([getattr(spec, name) for spec in patterns])[col("rank")].alias(name)
        for name in ("kind", "role", "is_weak")
    ]
    return (
        texts.select("key", inline(array(struct(matches.alias("found")))))
        .select("key", inline("found"))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("step").over(pattern_window) - col("tail"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") + col("tail") - col("match_length"))
        .withColumn("scope", count_if(is_break).over(document_window))
        .filter(col("is_valid") & ~is_break)
        .select("key", "scope", "start", "end", "match_start", "rank", *metadata_cols)
    )


def _link_weak_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the non-redundant weak parts that have a complementary part nearby.

    The interval join uses bins of ``max_gap`` characters, so each join key has few rows.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        lower_bound = col("start") - margin
        upper_bound = col("end") + margin
        bins = sequence(floor(lower_bound / max_gap), floor(upper_bound / max_gap))
        return df.withColumn("cell", explode(bins))

    other = struct("start", "end", "role", "is_weak").alias("other")
    candidates = explode_bins(parts, max_gap).select("key", "scope", "cell", other)
    gap = greatest("start", "other.start") - least("end", "other.end")
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    is_redundant = (
        (gap < 0) & ~col("other.is_weak") & (col("role") == col("other.role"))
    )
    is_linked = bool_or(is_complementary & gap.between(0, max_gap)) & ~bool_or(
        is_redundant
    )
    return (
        explode_bins(parts.filter("is_weak"), 0)
        .join(candidates, ["key", "scope", "cell"])
        .groupBy(*parts.columns)
        .agg(is_linked.alias("linked"))
        .filter("linked")
        .drop("linked")
    )
