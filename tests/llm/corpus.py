"""Small test corpus builders and reference tokenizers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID, _TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": pa.schema({"doc_id": _ID, "text": _TEXT, "source": _TEXT}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
}
# Intermediate column names used by the operators, added to every table to expose collisions.
CONFLICTING_COLUMNS = (
    "key words start size count node row hash score copies weight group _place".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, blank and non-ASCII texts, very long texts and words, and duplicate rows/IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ÉCOLE école İstanbul ΟΔΟΣ K 😀 a b c\x1cd e\x00f",
        generate_text(1, 30_000),
        "x" * 50_000,
        "again " * 5000,
    ]
    duplicate_row = (first_id - 1, generate_text(2, 40), "a")
    return [
        *((first_id + i, text, "a") for i, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(3, 40), None),
        (None, generate_text(4, 40), None),
        (None, generate_text(5, 40), "b"),
        (None, None, None),
    ]


def with_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with CONFLICTING_COLUMNS appended. Omitted trailing values are null."""
    schema = TABLES[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.array(["extra"] * len(table), _TEXT))
    return table


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to the folder as Parquet. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=TABLES[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
