"""Vectorised steps on Arrow batches of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this many bytes are hashed all at once, and longer ones one by one.
_SHORT_WORD_BYTES = 48


def bounded_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even pieces of at most ``text_bytes`` of ``text``, plus one whole row."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + 1
            )
            pieces = -(-sizes.sum() // text_bytes)
            cuts = run_starts(offsets(sizes)[:-1] * pieces // sizes.sum())
            for first, end in pairwise([*cuts, batch.num_rows]):
                yield batch.slice(first, end - first)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space in a row, and how many of them each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the :func:`offsets` of the texts. Null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), offsets([])
    _, bounds, content = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of all the bytes of each word."""
    content, bounds = utf8_bytes(words)
    starts, lengths = bounds[:-1], np.diff(bounds)
    padded = np.append(content, np.zeros(8, np.uint8))
    eight_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    hashes = mix(lengths.astype(np.uint64) * GOLDEN_GAMMA)
    unfinished = np.arange(len(words))
    for done in range(0, _SHORT_WORD_BYTES, 8):
        left = lengths[unfinished] - done
        chunk = eight_bytes[starts[unfinished] + done] & masks[np.minimum(left, 8)]
        hashes[unfinished] = mix(hashes[unfinished] ^ chunk)
        unfinished = unfinished[left > 8]
    for index in unfinished:
        hashes[index] = xxhash.xxh3_64_intdigest(words[index].as_py())
    return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given ranges in a row."""
    bounds = offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow column that deals the values out to lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
