"""Batch text tokenization using a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokeline.llm.arrays import list_array, utf8_bytes
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# Size limit of the per-worker token cache, and the number of words encoded per batch.
_MEMORY_BYTES = 64 << 20
_WORDS_AT_ONCE = 512
# Rare separator inserted between words to mark where each word's token IDs end.
_MARK = "^"
_PROBE = " ".join(
    [" It's\ta  PROBE,\n\n(x=42) 's \u00c9\u0301 \u0301b\r\nEnd...\x0b?\x0c! "]
    + [f"Word{char}word{char}" for char in string.punctuation]
)


class Encoder:
    """Batch encoder that matches the tokenizer's full-text output, without adding special tokens.

    Many tokenizers are case-insensitive and split on whitespace and on punctuation after a letter.
    If a probe string confirms this, texts are split the same way and token IDs are cached per word.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids = self._call([_MARK])[0].as_py()
        self._forget()

        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        delimiters = [
            ord(char) for char in string.punctuation if char not in added_tokens
        ]
        self._cuts = np.isin(np.arange(256), delimiters)
        probe = pa.array([f"{_PROBE} {added_tokens} {added_tokens.title()}"])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's token count (zero for null texts)."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._call(texts.fill_null("").to_pylist())
        return encoded.flatten().to_numpy(), np.diff(encoded.offsets).astype(np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._cut(texts)
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        encoded = self._ids.take(cache_indices).take(words.indices)
        lengths = np.diff(encoded.offsets.to_numpy()[text_offsets]).astype(np.int64)
        return encoded.values.to_numpy(), lengths

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words (leading space kept, initial lowercased) and each text's word offset."""
        data, byte_offsets = utf8_bytes(texts)
        data = np.append(data, np.full(2, ord(" "), np.uint8))
        is_letter = (data | 0x20) - ord("a") < 26
        non_letter_idx = np.flatnonzero(~is_letter[:-2] & (data[:-2] < 0x80))
        chars = data[non_letter_idx]
        is_space = (chars == ord(" ")) | (chars - ord("\t") < 5)
        space_idx = non_letter_idx[is_space]
        data[space_idx] = ord(" ")
        # An uppercase letter may compose with a following accent differently once lowercased.
        upper_idx = space_idx[data[space_idx + 1] - ord("A") < 26] + 1
        data[upper_idx[data[upper_idx + 1] < 0x80]] |= 0x20

        is_start = np.zeros(len(data), bool)
        is_start[
            non_letter_idx[is_space | self._cuts[chars] & is_letter[non_letter_idx - 1]]
        ] = True
        is_start[byte_offsets] = True
        word_starts = np.flatnonzero(is_start)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_starts) - 1, *buffers)
        return words, np.searchsorted(word_starts, byte_offsets)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached = words.take(misses)
        batches = (
            uncached.slice(i, _WORDS_AT_ONCE)
            for i in range(0, len(uncached), _WORDS_AT_ONCE)
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._call_joined(b.to_pylist()) for b in batches)]
        )
        self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        # Arrow's memory pool would retain the old buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), self._call([])

    def _call_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string to halve the cost, unless the separator is ambiguous."""
        ids = self._call([f" {_MARK} ".join([*words, ""])]).values.to_numpy()
        is_separator = np.isin(ids, self._mark_ids)
        if is_separator.sum() != len(words):
            return self._call(words)
        return list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _call(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


class SharedTokenizer:
    """A tokenizer loaded from a file on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast to reuse its cache across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
