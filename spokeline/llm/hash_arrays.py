"""Counts keyed by 64-bit hash, aggregated in a Spark shuffle and stored as sorted mmap arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokeline.llm.arrays import GOLDEN_GAMMA, mix, offsets, ranges, run_starts
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# Each packed row holds one batch's records for one shard, as compressed byte planes. Records are
# sorted by their first field, which is delta-encoded.
PACKED_BATCH_SCHEMA = "shard int, records int, planes array<array<binary>>"
_PACKED_BATCH_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "records": pa.int32(),
        "planes": pa.list_(pa.list_(pa.binary())),
    }
)

_KEYS_PER_SLOT = 4
_RARE = 255
# Well below the Linux per-process limit on memory mappings.
_MAX_MAPPED = 8192


def extend_keys(prefix_hashes: np.ndarray | int, items: np.ndarray) -> np.ndarray:
    """Extend each prefix hash with one more item. The empty sequence has hash 0."""
    return mix(prefix_hashes + (items + 1) * GOLDEN_GAMMA)


def hash_fields(fields: np.ndarray) -> np.ndarray:
    """Hash each column of a matrix."""
    keys = 0
    for items in fields:
        keys = extend_keys(keys, items)
    return keys


class Counts(NamedTuple):
    """Distinct records sorted by ``keys``, one per column of ``fields`` and ``values``."""

    keys: np.ndarray
    fields: np.ndarray
    values: np.ndarray


def aggregate_counts(fields: np.ndarray, values: np.ndarray) -> Counts:
    """Group records by their fields and sum their values."""
    keys = hash_fields(fields)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    bounds = np.append(group_starts, len(keys))
    sums = np.array([np.diff(offsets(row[order])[bounds]) for row in values]).view(
        np.uint64
    )
    return Counts(
        keys[order[group_starts]], fields.take(order[group_starts], axis=1), sums
    )


class Shard(NamedTuple):
    """The arrays that store one key range.

    A key's upper 32 bits select a slot, whose entries start at ``slots[slot]``, so ``tails`` stores
    only the lower 32 bits. The false positive rate for missing keys is about one in a billion.
    Values have low cardinality and are dictionary-encoded: ``codes`` index the columns of
    ``values``. Codes too large for a byte go in ``rare_codes``, keyed by sorted ``rare_entries``.
    """

    slots: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    rare_entries: np.ndarray
    rare_codes: np.ndarray
    values: np.ndarray

    def values_of(self, entries: np.ndarray) -> np.ndarray:
        """Return the decoded values, one column per entry."""
        codes = self.codes[entries].astype(np.int64)
        rare_idx = np.flatnonzero(codes == _RARE)
        codes[rare_idx] = self.rare_codes[
            np.searchsorted(self.rare_entries, entries[rare_idx])
        ]
        return self.values.take(codes, axis=1)


@dataclass(frozen=True)
class ShardedHashTable:
    """A table mapping each hash to ``width`` integers, stored as one Arrow file per shard."""

    folder: str
    shards: int
    width: int
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False, compare=False)

    def parcels(self, counts: Counts) -> pa.RecordBatch:
        """Pack counts for the shuffle, with one compressed row per target shard."""
        shard_slices = self._parts(counts.keys)
        order = np.arange(len(counts.keys))
        for _, shard_slice in shard_slices:
            order[shard_slice] = shard_slice.start + np.argsort(
                counts.fields[0, shard_slice]
            )
        deltas = counts.fields[0][order]
        for _, shard_slice in shard_slices:
            deltas[shard_slice][1:] = np.diff(deltas[shard_slice])
        compress = zstandard.ZstdCompressor(level=1).compress
        planes = [
            [(row >> shift).astype(np.uint8) for shift in range(0, _bit_length(row), 8)]
            for row in chain(
                [deltas], (row[order] for row in (*counts.fields[1:], *counts.values))
            )
        ]
        packed_rows = [
            {
                "shard": shard_id,
                "records": shard_slice.stop - shard_slice.start,
                "planes": [
                    [compress(plane[shard_slice]) for plane in row] for row in planes
                ],
            }
            for shard_id, shard_slice in shard_slices
        ]
        return pa.RecordBatch.from_pylist(packed_rows, _PACKED_BATCH_ARROW_SCHEMA)

    def gather(
        self,
        packed_df: DataFrame,
        n_fields: int,
        finalize: Callable[[int, Counts], pa.RecordBatch | None],
    ) -> DataFrame:
        """Aggregate packed counts by shard and return the packed rows that ``finalize`` emits.

        ``finalize`` runs for every shard, including empty ones. A hot key is shuffled once per
        batch, regardless of how often it occurs.
        """

        def aggregate_shard(key: tuple, table: pa.Table) -> pa.Table:
            bounds = offsets(table["records"].to_numpy())
            buffer = np.zeros((n_fields + self.width, bounds[-1], 8), np.uint8)
            records = buffer.view("<u8")[:, :, 0]
            decompress = zstandard.ZstdDecompressor().decompress
            for (start, end), payload in zip(
                pairwise(bounds), table["planes"].to_pylist()
            ):
                for row, planes in enumerate(payload):
                    for byte_idx, plane in enumerate(planes):
                        buffer[row, start:end, byte_idx] = np.frombuffer(
                            decompress(plane), np.uint8
                        )
                records[0, start:end] = np.cumsum(records[0, start:end])
            batch = finalize(
                key[0].as_py(), aggregate_counts(records[:n_fields], records[n_fields:])
            )
            return pa.Table.from_batches(
                [] if batch is None else [batch], _PACKED_BATCH_ARROW_SCHEMA
            )

        placeholders = packed_df.sparkSession.range(
            self.shards, numPartitions=1
        ).select(col("id").cast("int"), lit(0), F.array())
        partitioned = packed_df.union(placeholders).repartitionById(
            self.shards, "shard"
        )
        return partitioned.groupBy("shard").applyInArrow(
            aggregate_shard, PACKED_BATCH_SCHEMA
        )

    def write(self, shard_id: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's sorted keys and their values atomically. Task retries are idempotent."""
        slot_count = len(keys) // _KEYS_PER_SLOT + 1
        _, first_idx, codes = np.unique(
            hash_fields(values), return_index=True, return_inverse=True
        )
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        codes = np.argsort(frequency_order)[codes]
        arrays = Shard(
            slots=offsets(
                np.bincount(self._slots(keys, slot_count), minlength=slot_count)
            ),
            tails=keys.astype(np.uint32),
            codes=np.minimum(codes, _RARE),
            rare_entries=np.flatnonzero(codes >= _RARE),
            rare_codes=codes[codes >= _RARE],
            values=values[:, first_idx[frequency_order]].ravel(),
        )
        table = pa.table(
            {
                name: _to_single_list_array(array)
                for name, array in arrays._asdict().items()
            }
        )
        if self._is_mounted():
            fs = LocalFileSystem()
            folder = self._mappable_folder()
        else:
            fs, folder = FileSystem.from_uri(self.folder.replace("s3a://", "s3://"))
        fs.create_dir(folder)
        path = f"{folder}/{shard_id:06}.arrow"
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as out:
            out.write(table)
        fs.move(temp_path, path)

    def share(self, spark: SparkSession) -> None:
        """Distribute the completed table to the executors, unless its folder is mounted."""
        if not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def read(self, shard_id: int) -> Shard:
        """Return a shard's arrays as zero-copy, memory-mapped views."""
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED:
                self._mapped.popitem()
            with pa.memory_map(
                f"{self._mappable_folder()}/{shard_id:06}.arrow"
            ) as source:
                table = pa.ipc.open_file(source).read_all()
            *arrays, values = (
                table[name].chunk(0).values.to_numpy() for name in Shard._fields
            )
            self._mapped[shard_id] = Shard(*arrays, values.reshape(self.width, -1))
        return self._mapped[shard_id]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        values = np.zeros((self.width, len(unique_keys)), np.int64)
        for shard_id, shard_slice in self._parts(unique_keys):
            shard = self.read(shard_id)
            slots = self._slots(unique_keys[shard_slice], len(shard.slots) - 1)
            starts = shard.slots[slots].astype(np.int64)
            sizes = shard.slots[slots + 1] - starts
            entries = ranges(starts, sizes)
            key_idx = np.repeat(np.arange(shard_slice.start, shard_slice.stop), sizes)
            hits = np.flatnonzero(
                shard.tails[entries] == unique_keys[key_idx].astype(np.uint32)
            )
            values[:, key_idx[hits]] = shard.values_of(entries[hits])
        return values.take(inverse, axis=1)

    def _parts(self, sorted_keys: np.ndarray) -> list[tuple[int, slice]]:
        shard_ids = (sorted_keys >> 32) * self.shards >> 32
        bounds = [*run_starts(shard_ids).tolist(), len(shard_ids)]
        return [
            (int(shard_ids[start]), slice(start, end))
            for start, end in pairwise(bounds)
        ]

    def _slots(self, keys: np.ndarray, slot_count: int) -> np.ndarray:
        shard_offsets = (keys >> 32) * self.shards & 0xFFFFFFFF
        return (shard_offsets * slot_count >> 32).view(np.int64)

    def _is_mounted(self) -> bool:
        return urlsplit(self.folder).scheme in ("", "file")

    def _mappable_folder(self) -> str:
        if self._is_mounted():
            return self.folder.removeprefix("file://").removeprefix("file:")
        return SparkFiles.get(self.folder.rpartition("/")[2])


def _bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _to_single_list_array(values: np.ndarray) -> pa.LargeListArray:
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return pa.LargeListArray.from_arrays([0, len(downcast)], downcast)
