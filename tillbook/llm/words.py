"""Tokenize and hash a batch of texts without creating a Python string per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    RollingHasher,
    lengths_to_offsets,
    hash_spans,
    lengths_to_row_indices,
    concat_ranges,
    run_starts,
)

WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Latin-1 symbols, general punctuation and CJK punctuation, including the spaces in each range.
_WIDE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def texts_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    _, offsets_buffer, data = (
        texts := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def bytes_to_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


@dataclass
class Words:
    """Tokenized texts. Words are spans of ``data``; ``bounds`` delimits each text's words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace without normalizing."""
        return cls._runs(texts, _NOT_SPACE)

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Split into lowercase alphanumeric tokens, so case and punctuation are ignored."""
        cleaned = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        return cls._runs(pc.utf8_lower(cleaned), _LETTER_OR_DIGIT)

    @classmethod
    def _runs(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        data, offsets = texts_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        word_mask = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[::2].copy()
        return cls(
            data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingle_sets(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``length``-word shingle hashes, and their offsets.

        A shorter text yields one shingle of all its words. A text with no words yields none.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        row_indices = lengths_to_row_indices(counts)
        shingle_lengths = np.minimum(self.counts, length)[row_indices]
        shingles = RollingHasher(self.hashes)(
            concat_ranges(self.bounds[:-1], counts), shingle_lengths
        )
        for row_shingles in np.split(shingles, np.cumsum(counts)):
            row_shingles.sort()
        distinct_mask = run_starts(row_indices, shingles)
        return (
            shingles[distinct_mask],
            lengths_to_offsets(distinct_mask)[lengths_to_offsets(counts)],
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        indices = np.flatnonzero(mask)
        needs_space = ~run_starts(self.rows[indices])
        lengths = self.lengths[indices] + needs_space
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices] - needs_space, lengths)
        ]
        offsets = lengths_to_offsets(lengths)
        data[offsets[:-1][needs_space]] = ord(" ")
        return bytes_to_texts(data, offsets[np.searchsorted(indices, self.bounds)])
