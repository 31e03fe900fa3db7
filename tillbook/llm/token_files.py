"""Write a corpus as grammar-compressed token ids, and read it back with random access.

A token folder contains ``shards``, a Parquet dataset with one row per shard of whole documents,
and ``manifest.json``, which is written last and acts as the commit marker. A shard stores the
fields of its :class:`~tillbook.llm.grammar.Grammar`, its documents' ids and lengths, its ``part``
(a range partition of document ids) and its ``offset`` within that partition. The manifest records
the starting token offset of each partition.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import select_texts
from tillbook.llm.grammar import Grammar
from tillbook.llm.pieces import SharedTokenizer
from tillbook.llm.tasks import (
    Columns,
    arrow_schema,
    map_batches,
    prepare_session,
    split_batch,
)
from tillbook.sources import folders

SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " alphabet binary, rules binary, lengths binary, sequence binary"
)
# A shard is one large row, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Latin, Greek and Cyrillic letters. No two of them combine under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> TokenFolder:
    """Encode every row's text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not exist. A shard is closed after the document that brings it to at least
    ``shard_tokens`` tokens, so documents are never split. Null or empty text encodes to just
    ``end_id``. Every row is written, so duplicates in a data mix are preserved: rows with the same
    id are adjacent and ordered by text hash, and rows with a null id come last. Empty input
    produces a folder with no shards.
    """
    spark = docs.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(path)
    prepare_session(spark)
    tokenizer = SharedTokenizer(spark, tokenizer_path, LibraryEncoder)
    packer = _ShardPacker(tokenizer, end_id, shard_tokens, arrow_schema(SHARD_SCHEMA))
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(packer.pack, SHARD_SCHEMA)
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    tokens_by_part = dict(
        _shards(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_sizes = (
        tokens_by_part.get(part, 0)
        for part in range(max(tokens_by_part, default=-1) + 1)
    )
    manifest = {
        "tokenizer_sha256": tokenizer.digest,
        "end_id": end_id,
        "part_bounds": list(accumulate(part_sizes, initial=0)),
    }
    folders.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenFolder(spark, path)


class TokenFolder:
    """Reader for a complete :func:`write_tokens` output. Token ids are little-endian uint32."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.manifest = json.loads(folders.read_text(spark, f"{path}/manifest.json"))
        self._bounds = np.array(self.manifest["part_bounds"])
        self._shards = _shards(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            self._shards,
            partial(_decode_documents, self._bounds),
            schema,
            batch_bytes=1,
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

        Only overlapping shards are read, and only the grammar rules in that range are expanded.
        """
        first_part, last_part = (
            int(np.searchsorted(self._bounds, pos, "right")) - 1
            for pos in (start, stop)
        )
        part = col("part")
        shard_end = col("offset") + col("n_tokens")
        overlapping_shards = self._shards.filter(
            part.between(first_part, last_part)
            & (
                (part > first_part)
                | (shard_end > start - int(self._bounds[first_part]))
            )
            & (
                (part < last_part)
                | (col("offset") < stop - int(self._bounds[last_part]))
            )
        )
        kernel = partial(_decode_token_range, self._bounds, start, stop)
        return map_batches(
            overlapping_shards, kernel, "start long, ids binary", batch_bytes=1
        )


class LibraryEncoder:
    """Encode text pieces independently with the tokenizers library.

    Normalization and pre-tokenization dominate the library's run time. Their output is therefore
    precomputed for each letter, and a piece that is a single word of those letters is translated
    and passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        letter_map = {letter: self._spelled(letter) for letter in _LETTERS}
        letter_map = {
            letter: normalized
            for letter, normalized in letter_map.items()
            if normalized
        }
        space_pre_tokens = {space: self._pre_tokens(f"{space}a") for space in " \n"}
        space_map = {
            space: words[0][:-1]
            for space, words in space_pre_tokens.items()
            if len(words) == 1
        }
        self._spelling = str.maketrans(letter_map | space_map)
        added_tokens = (
            token.content.strip()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = letter_map and not any(
            token.isalpha() or not token for token in added_tokens
        )
        word_pattern = (
            f"(?:{'|'.join(space_map)})?[{''.join(letter_map)}]+"
            if use_fast_path
            else "(?!)"
        )
        self._is_word = re.compile(word_pattern).fullmatch

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece."""
        encoded = [self._encode(piece) for piece in pieces]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.fromiter(map(len, encoded), np.int64)

    def _encode(self, piece: str) -> list[int]:
        if self._is_word(piece):
            return [token.id for token in self._merge(piece.translate(self._spelling))]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _spelled(self, letter: str) -> str | None:
        """Return the model input for a letter, or None if it varies with position in the word."""
        normalized = "".join(self._pre_tokens(letter))
        for template in ("_", "_a", "a_", "a__a"):
            if self._pre_tokens(template.replace("_", letter)) != [
                template.replace("_", normalized)
            ]:
                return None
        return normalized


@dataclass(frozen=True)
class _ShardPacker:
    """Pack a sorted partition of documents into shards, buffering about one shard at a time."""

    tokenizer: SharedTokenizer
    end_id: int
    shard_tokens: int
    schema: pa.Schema

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, offset, n_tokens = [], 0, 0
        for doc_id, ids in self._encoded(batches):
            buffer.append((doc_id, ids))
            n_tokens += len(ids)
            if n_tokens >= self.shard_tokens:
                yield self._shard(offset, *zip(*buffer))
                buffer = []
                offset = offset + n_tokens
                n_tokens = 0
        if buffer:
            yield self._shard(offset, *zip(*buffer))

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for chunk in split_batch(batch):
                ids, offsets = self.tokenizer.cache().encode(chunk["text"])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                split_points = (offsets + np.arange(len(offsets)))[1:-1]
                yield from zip(
                    chunk["doc_id"].to_pylist(), np.split(terminated_ids, split_points)
                )

    def _shard(self, offset: int, doc_ids: tuple, documents: tuple) -> pa.RecordBatch:
        ids = np.concatenate(documents)
        shard = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": doc_ids,
            "doc_tokens": [len(document) for document in documents],
        }
        return pa.RecordBatch.from_pylist(
            [shard | Grammar.compress(ids).to_fields()], self.schema
        )


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _decode_documents(part_bounds: np.ndarray, batch: pa.RecordBatch) -> Columns:
    (shard,) = batch.to_pylist()
    offsets = lengths_to_offsets(shard["doc_tokens"])
    buffers = (4 * offsets).astype(np.int32), Grammar.from_fields(shard).expand()
    ids = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return {
        "doc_id": shard["doc_ids"],
        "start": part_bounds[shard["part"]] + shard["offset"] + offsets[:-1],
        "n_tokens": shard["doc_tokens"],
        "ids": ids,
    }


def _decode_token_range(
    part_bounds: np.ndarray, start: int, stop: int, batch: pa.RecordBatch
) -> Columns:
    (shard,) = batch.to_pylist()
    shard_start = int(part_bounds[shard["part"]]) + shard["offset"]
    ids = Grammar.from_fields(shard).expand(start - shard_start, stop - shard_start)
    return {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
