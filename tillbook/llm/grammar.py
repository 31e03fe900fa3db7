"""Re-Pair compression of a sequence of ids, with random access (Larsson and Moffat, 1999).

The most frequent adjacent pairs are repeatedly replaced with new symbols. Each pass replaces many
pairs at once: an occurrence is replaced if its pair is more frequent than the pairs overlapping it,
since the sequential algorithm would replace it first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_starts,
    drop_overlapping_pairs,
)

# Storing a rule costs up to four symbols, so it must be used more than four times to save space.
MIN_PAIR_COUNT = 5
# Stop after the first pass that shrinks the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand it.

    The lowest symbols are terminals, which index the ids in ``alphabet``. The rest are nonterminals.
    Each has a row of two earlier symbols in ``rules`` and its expanded length in ``lengths``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress a sequence of non-negative ids into a grammar."""
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[ids]
        rules = [np.zeros((0, 2), np.uint32)]
        lengths = np.ones(len(alphabet), np.int64)
        while len(sequence) >= 2 * MIN_PAIR_COUNT:
            pairs, positions, rule_indices = _find_replacements(sequence)
            sequence[positions] = len(lengths) + rule_indices
            sequence = np.delete(sequence, positions + 1)
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(positions) < MIN_GAIN * len(sequence):
                break
        return cls(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        total_length = int(self._starts[-1])
        stop = total_length if stop is None else min(max(stop, 0), total_length)
        start = min(max(start, 0), stop)
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last].astype(int)
        offsets = self._starts[first:last] - start
        left, right = (
            np.concatenate([self.alphabet, side]).astype(int) for side in self.rules.T
        )
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            if len(ids) < total_length:
                in_range = (offsets < len(ids)) & (offsets + self._widths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            terminal_indices = np.flatnonzero(symbols < len(self.alphabet))
            ids[offsets[terminal_indices]] = left[symbols[terminal_indices]]
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            symbols = symbols[nonterminal_indices]
            offsets = offsets[nonterminal_indices]
            left_symbols = left[symbols]
            symbols = np.concatenate([left_symbols, right[symbols]])
            offsets = np.concatenate([offsets, offsets + self._widths[left_symbols]])
        return ids

    def to_fields(self) -> dict[str, bytes]:
        """Serialize the arrays as little-endian unsigned ints, using 16-bit symbols if all fit."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.lengths))
        dtypes = {
            "alphabet": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_fields(cls, fields: dict[str, bytes]) -> Grammar:
        """Deserialize a grammar from the output of :meth:`to_fields`."""
        alphabet, lengths = (
            np.frombuffer(fields[name], "<u4") for name in ("alphabet", "lengths")
        )
        symbol_dtype = _symbol_dtype(len(alphabet) + len(lengths))
        rules, sequence = (
            np.frombuffer(fields[name], symbol_dtype) for name in ("rules", "sequence")
        )
        return cls(alphabet, rules.reshape(-1, 2), lengths, sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _find_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one pass's new rules, the positions to replace, and each position's rule index."""
    pair_keys = np.ndarray(len(sequence) - 1, np.uint64, sequence, strides=(4,)).copy()
    frequent_pairs = _find_frequent_pairs(pair_keys)
    ranks = _ranks(pair_keys, frequent_pairs)
    is_candidate = ranks < len(frequent_pairs)
    is_candidate[1:] &= ranks[1:] <= ranks[:-1]
    is_candidate[:-1] &= ranks[:-1] <= ranks[1:]
    positions = drop_overlapping_pairs(np.flatnonzero(is_candidate))
    ranks = ranks[positions]
    meets_min_count = (
        np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    is_replaced = meets_min_count[ranks]
    rule_indices = (np.cumsum(meets_min_count) - 1)[ranks[is_replaced]]
    return (
        frequent_pairs[meets_min_count].view(np.uint32).reshape(-1, 2),
        positions[is_replaced],
        rule_indices,
    )


def _find_frequent_pairs(pair_keys: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_keys = np.sort(pair_keys)
    frequent_keys = sorted_keys[: 1 - MIN_PAIR_COUNT][
        sorted_keys[: 1 - MIN_PAIR_COUNT] == sorted_keys[MIN_PAIR_COUNT - 1 :]
    ]
    starts = np.flatnonzero(run_starts(frequent_keys))
    return frequent_keys[
        starts[np.argsort(-np.diff(starts, append=len(frequent_keys)), kind="stable")]
    ]


def _ranks(pair_keys: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in ``frequent_pairs``, or ``len(frequent_pairs)`` if not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    hash_bits = (16 * len(frequent_pairs) + 1).bit_length()
    sentinel = len(frequent_pairs)
    table = np.full(1 << hash_bits, sentinel, np.int32)
    build_slots, probe_slots = (
        (pairs * GOLDEN_RATIO_64 >> (64 - hash_bits)).view(np.int64)
        for pairs in (frequent_pairs, pair_keys)
    )
    np.minimum.at(table, build_slots, np.arange(sentinel, dtype=np.int32))
    ranks = table[probe_slots]
    ranks[np.append(frequent_pairs, np.uint64(0))[ranks] != pair_keys] = sentinel
    return ranks
