"""Cache token ids so that each distinct piece of text is tokenized once.

A byte-level BPE tokenizer never merges across word boundaries. Texts can therefore be split there
into pieces, which repeat frequently, and their token ids looked up instead of recomputed.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets, hash_spans, concat_ranges
from tillbook.llm.words import WHITE_SPACE, bytes_to_texts, texts_to_bytes

# Maps pieces to their concatenated token ids and the token count of each piece.
PieceEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_SLOT_BITS = 21
_POOL_IDS = 1 << 23
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_PROBE_TEXT = "It's  a\ttest,\n\nisn't it?! No  more...  café; x1 a_b <tag> "
_CACHES: dict[tuple[str, str], PieceCache] = {}


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


class PieceCache:
    """Encode texts piece by piece, using a hash-keyed cache of up to about 70 MB."""

    def __init__(self, tokenizer: Tokenizer, encode_pieces: PieceEncoder) -> None:
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._signs = "".join(
            char for char in string.punctuation if char not in added_chars
        ).encode()
        self._spaces = bytes(
            space for space in WHITE_SPACE if chr(space) not in added_chars
        )
        self._encode_pieces = encode_pieces
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._spans = np.zeros(1 << _SLOT_BITS, np.int64)
        self._pool, self._used = np.empty(_POOL_IDS, np.int32), 0

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        _, counts, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(counts)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        starts, counts, offsets = self._look_up(texts)
        return (
            self._pool[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[offsets],
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Find split points where whitespace starts or punctuation follows an ASCII letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            _byte_mask(data, self._spaces)[1:] & ~_byte_mask(data, WHITE_SPACE)[:-1]
        )
        maybe_multibyte_space = _byte_mask(data, _MULTIBYTE_SPACE_BYTES)[:-2] & (
            np.frombuffer(data, np.int8)[1:-1] < 0
        )
        is_boundary[2:-1] &= ~maybe_multibyte_space
        is_letter = _byte_mask(data, string.ascii_letters.encode())
        is_boundary[1:-1] |= _byte_mask(data, self._signs)[1:] & is_letter[:-1]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's start and length in the pool, and each text's piece offsets."""
        if self._used > _POOL_IDS * 7 // 8:
            self._clear()
        data, text_offsets = texts_to_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        keys = hash_spans(data, boundaries[:-1], np.diff(boundaries))
        slots = (keys >> (64 - _SLOT_BITS)).view(np.int64)
        spans = self._spans[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            new_spans = self._store(
                bytes_to_texts(data, boundaries).take(unique_misses).to_pylist()
            )
            spans[misses] = new_spans[inverse]
            target_slots, first_per_slot = np.unique(
                slots[unique_misses], return_index=True
            )
            self._keys[target_slots], self._spans[target_slots] = (
                keys[unique_misses[first_per_slot]],
                new_spans[first_per_slot],
            )
        return (
            spans >> 32,
            spans & 0xFFFFFFFF,
            np.searchsorted(boundaries, text_offsets),
        )

    def _store(self, pieces: list[str]) -> np.ndarray:
        ids, counts = self._encode_pieces(pieces)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return (start + lengths_to_offsets(counts)[:-1]) << 32 | counts


class SharedTokenizer:
    """A tokenizer definition that is read once and broadcast, with one cache per Python worker.

    Raises ``ValueError`` if splitting a sample text into pieces changes its token ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder_factory: Callable[[Tokenizer], PieceEncoder],
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.digest = hashlib.sha256(definition.encode()).hexdigest()
        self._encoder = encoder_factory
        self._definition = spark.sparkContext.broadcast(definition)
        self.cache()

    def cache(self) -> PieceCache:
        """Get or create this process's cache, evicting the cache of any other tokenizer."""
        key = (self.digest, self._encoder.__qualname__)
        if key not in _CACHES:
            _CACHES.clear()
            tokenizer = Tokenizer.from_str(self._definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache = PieceCache(tokenizer, self._encoder(tokenizer))
            expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
            if cache.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
                raise ValueError("this tokenizer doesn't encode each word by itself")
            _CACHES[key] = cache
        return _CACHES[key]
