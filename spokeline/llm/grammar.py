"""Re-Pair compression of a shard's token ids (Larsson and Moffat, 2000), in vectorised passes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spokeline.llm.arrays import GOLDEN_GAMMA, offsets, ranges, run_starts
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# Storing a rule and its length costs up to four symbols, so rarer pairs would not save space.
_MIN_PAIR_COUNT = 5
# Symbols use two bytes if the vocabulary leaves room for _MIN_RULES rules, otherwise four.
_MIN_RULES, _MAX_RULES = 1 << 12, 1 << 16
# Compression stops after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02
_SLOT_BITS = 18


def symbol_type(vocab_size: int) -> np.dtype:
    """Return the dtype of grammar symbols for the given vocabulary size."""
    return np.dtype("<u2" if vocab_size + _MIN_RULES <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed ``sequence`` of symbols. Symbols below ``terminals`` are token ids.

    Symbol ``terminals + n`` represents the pair ``rules[n]`` and expands to ``lengths[n]`` tokens.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress all token ids, expanding each symbol once and copying it to every use."""
        bounds = offsets(self._sizes)
        alphabet = np.arange(len(self._sizes)).astype(self.sequence.dtype)
        expansions = self._descend(alphabet, 0, bounds[-1])
        return expansions[ranges(bounds[self.sequence], self._sizes[self.sequence])]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        first = np.searchsorted(self._starts, start, side="right") - 1
        symbols = self.sequence[first : np.searchsorted(self._starts, stop)]
        return self._descend(
            symbols, start - self._starts[first], stop - self._starts[first]
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return offsets(self._sizes[self.sequence])

    def _descend(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        while True:
            bounds = offsets(self._sizes[symbols])
            first = np.searchsorted(bounds, start, side="right") - 1
            symbols = symbols[first : np.searchsorted(bounds, stop)]
            start = start - bounds[first]
            stop = stop - bounds[first]
            is_rule = symbols >= self.terminals
            if not is_rule.any():
                return symbols
            pairs = self.rules[symbols[is_rule] - self.terminals]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[symbols >= self.terminals] = pairs.ravel()


def compress(token_ids: np.ndarray, vocab_size: int) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent symbol pairs with new symbols.

    Each pass uses at most a third of the free symbols, so later passes can still pair the new ones.
    """
    sequence = token_ids.astype(symbol_type(vocab_size))
    capacity = min(_MAX_RULES, np.iinfo(sequence.dtype).max + 1 - vocab_size)
    rules = np.zeros((0, 2), sequence.dtype)
    sizes = np.ones(vocab_size, "<u4")
    while len(rules) < capacity and len(sequence) > _MIN_PAIR_COUNT:
        prev_length = len(sequence)
        pairs, sequence = _replace_pairs(
            sequence, len(sizes), (capacity - len(rules) + 2) // 3
        )
        rules = np.concatenate([rules, pairs])
        sizes = np.concatenate([sizes, sizes[pairs[:, 0]] + sizes[pairs[:, 1]]])
        if prev_length - len(sequence) < _MIN_GAIN * prev_length:
            break
    return Grammar(vocab_size, rules, sizes[vocab_size:], sequence)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning up to ``limit`` new rules and the rewritten sequence.

    When two pairs overlap, the more frequent takes priority. In a run of identical symbols, every
    other pair is selected.
    """
    ranks = _frequency_ranks(sequence, limit)
    priorities = np.full(len(ranks) + 2, 2 * limit, ranks.dtype)
    priorities[1:-1] = 2 * ranks
    priorities[::2] += 1
    is_local_min = (priorities[1:-1] < priorities[:-2]) & (
        priorities[1:-1] < priorities[2:]
    )
    positions = np.flatnonzero(is_local_min & (ranks < limit))
    ranks = ranks[positions]

    is_frequent = np.bincount(ranks, minlength=limit) >= _MIN_PAIR_COUNT
    is_replaced = is_frequent[ranks]
    positions = positions[is_replaced]
    rule_ids = (np.cumsum(is_frequent) - 1)[ranks[is_replaced]]
    rule_positions = np.zeros(is_frequent.sum(), np.int64)
    rule_positions[rule_ids] = positions
    pairs = np.stack([sequence[rule_positions], sequence[rule_positions + 1]], axis=1)

    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    sequence[positions] = next_symbol + rule_ids
    return pairs, sequence.compress(keep_mask)


def _frequency_ranks(sequence: np.ndarray, limit: int) -> np.ndarray:
    """Return each adjacent pair's rank among the most frequent pairs, or ``limit`` if unranked."""
    bits = 8 * sequence.itemsize
    keys = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[_MIN_PAIR_COUNT - 1 :]
    frequent_keys = shifted_keys.compress(
        shifted_keys == sorted_keys[: len(shifted_keys)]
    )
    group_starts = run_starts(frequent_keys)
    counts = np.diff(group_starts, append=len(frequent_keys))
    top_keys = frequent_keys[group_starts[np.argsort(-counts, kind="stable")[:limit]]]

    def hash_to_slots(pairs: np.ndarray) -> np.ndarray:
        return (
            pairs * (int(GOLDEN_GAMMA) >> 64 - 2 * bits) >> 2 * bits - _SLOT_BITS
        ).astype(np.intp)

    # On a hash collision, the less frequent pair is deferred to the next pass.
    used_slots, ranks = np.unique(hash_to_slots(top_keys), return_index=True)
    slot_keys = np.zeros(1 << _SLOT_BITS, keys.dtype)
    slot_scores = np.zeros(1 << _SLOT_BITS, np.int32)
    slot_keys[used_slots], slot_scores[used_slots] = top_keys[ranks], limit - ranks
    probe_slots = hash_to_slots(keys)
    return limit - slot_scores[probe_slots] * (slot_keys[probe_slots] == keys)
