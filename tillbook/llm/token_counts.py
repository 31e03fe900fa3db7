"""Count byte-level BPE tokens using vectorized merges over ragged arrays.

The pre-tokens of a batch are concatenated into one symbol array. Each step merges the
lowest-ranked pair of every pre-token simultaneously. Pre-tokens with no mergeable pair left are
removed from the array, and their remaining symbols are their final tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    lengths_to_row_indices,
    run_starts,
    drop_overlapping_pairs,
)
from tillbook.llm.documents import select_texts
from tillbook.llm.pieces import SharedTokenizer
from tillbook.llm.tasks import Columns, map_batches

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each text using the byte-level BPE tokenizer at ``tokenizer_path``.

    No special tokens are added, and a special token that appears in the text counts as one token.
    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including rows with null or
    duplicate ids. Null text is treated as empty, and no text is truncated. Empty input returns an
    empty DataFrame.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, RankMerger)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0),
            "n_tokens": tokenizer.cache().counts(batch["text"]),
        }

    return map_batches(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class RankMerger:
    """Encode text pieces with a tokenizer's merges, using the library only to pre-tokenize."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not (config["normalizer"] or model.get("end_of_word_suffix"))
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")
        vocabulary = model["vocab"]
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        alphabet = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._first_special = max(map(ord, alphabet)) + 1
        self._symbols = np.zeros(self._first_special + len(self._specials), np.int64)
        self._symbols[[ord(char) for char in alphabet]] = list(alphabet.values())
        self._symbols[self._first_special :] = list(self._specials.values())
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece."""
        pre_tokens = [self._pre_tokens(piece) for piece in pieces]
        words = [word for piece in pre_tokens for word in piece]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids, rows = self._merge(
            self._symbols[code_points], lengths_to_row_indices(list(map(len, words)))
        )
        return ids, np.bincount(
            lengths_to_row_indices(list(map(len, pre_tokens)))[rows],
            minlength=len(pieces),
        )

    def _pre_tokens(self, piece: str) -> list[str]:
        """Pre-tokenize into the byte alphabet, extended with one character per special token."""
        words = []
        for part in self._around_specials(piece):
            if part in self._specials:
                words.append(
                    chr(self._first_special + list(self._specials).index(part))
                )
            elif part:
                words.extend(word for word, _ in self._split(part))
        return words

    def _ranks(
        self, symbols: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair that starts at each of ``positions``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        is_mergeable = (
            (ranks >= 0)
            & (next_positions > positions)
            & (rows[next_positions] == rows[positions])
        )
        return np.where(is_mergeable, ranks, _NO_MERGE)

    def _merge(
        self, symbols: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges until none remain; ``rows`` maps each symbol to its sequence."""
        ranks = self._ranks(symbols, rows, np.arange(len(symbols)))
        finished = [(symbols[:0], rows[:0])]
        while len(symbols):
            starts = np.flatnonzero(run_starts(rows))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(rows))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], rows[~is_active]))
            positions = drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            symbols = symbols[is_active]
            rows = rows[is_active]
            ranks = ranks[is_active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, rows, changed)
        symbols, rows = map(np.concatenate, zip(*finished))
        order = np.argsort(rows, kind="stable")
        return symbols[order], rows[order]
