"""Detection and normalization of missing values in source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

# Strings that represent missing values in exports. Matching is exact and case-sensitive.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
NA_TOKEN_LIST = ", ".join(f"'{token}'" for token in NA_TOKENS)


def is_na_token(col_name: str) -> Column:
    """Return whether the string column is an NA token, or null for null input."""
    return expr(f"`{col_name}` IN ({NA_TOKEN_LIST})")


def is_missing(col_name: str) -> Column:
    """Return whether the string column is null or an NA token. The result is never null."""
    return isnull(col_name) | is_na_token(col_name)


def na_to_null(col_name: str) -> Column:
    """Replace NA tokens in the string column with null."""
    return when(~is_na_token(col_name), col(col_name))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN (which Spark sorts above infinity)."""
    return when(F.abs(value) < float("inf"), value)


def any_null(*col_names: str) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"`{col_name}` IS NULL" for col_name in col_names))
