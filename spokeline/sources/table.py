"""The common interface for file-based tables and SQL database tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Table(Protocol):
    """A single-writer table with a fixed schema."""

    def open(self) -> Table:
        """Prepare the table for writing, creating it if it does not exist."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def generates(self, column: str) -> bool:
        """Return whether the column auto-increments when it is omitted from a write."""

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has already been applied."""

    def append(self, rows: DataFrame, change_id: str | None = None) -> int:
        """Append ``rows`` atomically and return the number of rows written.

        Repeating a call with the same ``change_id`` is a no-op.
        """


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    input_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name.lower() in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )
