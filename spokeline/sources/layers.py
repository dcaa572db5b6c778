"""Versioned tables that streams can update in every micro-batch while retaining limited history."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline.operators.frames import WriteMetrics, create_empty_df
from spokeline.sources.files import FileSystem, TempFolder, literal_path
from spokeline.sources.table import conform_to_schema

_MANIFEST_FILE = "_layers.json"
# Table versions retained by a run, so that an in-flight read survives two more commits.
_RETAINED_VERSIONS = 3


class _Layer(NamedTuple):
    name: str
    rows: int


class LayeredTable:
    """A single-writer table stored as a directory of numbered Parquet layers.

    Each commit writes one layer and then, inside it, a manifest of the table's current layers.
    Commits are therefore atomic and rename no data files. A run deletes its own layers once no
    retained version references them; it never deletes layers written by previous runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark)
        self._own: dict[str, TempFolder] = {}
        self._editions: deque[list[_Layer]] = deque(maxlen=_RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        """Read all rows. The table is empty until the first commit."""
        return self._rows_of(self._manifest()[1])

    def has_applied(self, change_id: str) -> bool:
        """Return whether the latest commit has this ID. Streams only replay their last batch."""
        return self._manifest()[0] == change_id

    def replace(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, [], change_id)

    def _manifest(self) -> tuple[str | None, list[_Layer]]:
        for entry in reversed(self._files.list(self.path)):
            if self._files.exists(path := f"{self.path}/{entry.name}/{_MANIFEST_FILE}"):
                manifest = json.loads(self._files.read_text(path))
                return manifest["id"], [_Layer(*layer) for layer in manifest["layers"]]
        return None, []

    def _rows_of(self, layers: Sequence[_Layer]) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, self.schema)
        paths = (literal_path(f"{self.path}/{layer.name}") for layer in layers)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self, df: DataFrame, base_layers: Sequence[_Layer], change_id: str | None
    ) -> None:
        layer_ids = [
            int(entry.name.partition("-")[0]) for entry in self._files.list(self.path)
        ]
        layer_dir = TempFolder(
            self._files, self.path, f"{max(layer_ids, default=0) + 1:012d}-"
        )
        self._own[layer_dir.name], metrics = layer_dir, WriteMetrics()
        metrics.watch(conform_to_schema(df, self.schema)).write.mode("append").parquet(
            layer_dir.path
        )
        layers = [*base_layers, _Layer(layer_dir.name, metrics.rows)]
        manifest = json.dumps({"id": change_id, "layers": layers})
        self._files.write_text(f"{layer_dir.path}/{_MANIFEST_FILE}", manifest)

        self._editions.append(layers)
        referenced_layers = {
            layer.name for version in self._editions for layer in version
        }
        for name in self._own.keys() - referenced_layers:
            self._own.pop(name).remove()


class AggregateTable(LayeredTable):
    """Running totals per key, where an update costs about as much as writing its deltas.

    Layers are summed on read. The newest layers are compacted once they grow large relative to the
    preceding one, so both the layer count and the write amplification are logarithmic.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def read(self) -> DataFrame:
        """Return one row per key, with every non-key column summed."""
        return self._summed(super().read())

    def add(self, deltas_df: DataFrame, change_id: str) -> None:
        """Increment the totals of existing keys and insert new keys, once per ``change_id``."""
        last_change_id, layers = self._manifest()
        if last_change_id == change_id:
            return
        to_compact = layers[-1:]
        while len(to_compact) < len(layers) and layers[
            -len(to_compact) - 1
        ].rows <= 2 * _total_rows(to_compact):
            to_compact = layers[-len(to_compact) - 1 :]
        if len(to_compact) < 2:
            self._commit(deltas_df, layers, change_id)
        else:
            compacted_df = self._summed(
                self._rows_of(to_compact).unionByName(deltas_df)
            )
            self._commit(compacted_df, layers[: -len(to_compact)], change_id)

    def _summed(self, df: DataFrame) -> DataFrame:
        measures = (name for name in self.schema.names if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )


def _total_rows(layers: Sequence[_Layer]) -> int:
    return sum(layer.rows for layer in layers)
