"""Detect benchmark contamination in training documents using spaced-seed hashing.

A spaced seed hashes the words at a mask's ``#`` positions and skips those at ``-`` positions. The
masks are chosen so that at least one placement avoids all substituted words in a window. Training
seeds are prefiltered with a Bloom filter of the benchmark seeds and then joined to those seeds.
Each candidate match is verified against its surrounding words. The benchmark can be any size,
because only the size-capped Bloom filter is broadcast.

Items generated from the same template share seeds, creating hot keys that would fan out in the
join. Around these hot seeds, both sides use window-length masks instead, one per combination of
substituted positions. A match on a long mask proves an overlap, so one item can represent all
items with that seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    lit,
    sequence,
    size,
)

from tillbook.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from tillbook.llm.documents import join_ids, select_texts
from tillbook.llm.tasks import Columns, flat_map_batches, map_batches, working_tables
from tillbook.llm.words import Words, texts_to_bytes
from tillbook.operators.joins import skew_safe_join
from tillbook.sources.scratch import ScratchDir, materialize

# Cap the Bloom filter at this many 64-bit slots (16 MB).
_MAX_FILTER_SLOTS = 1 << 21
# A seed is a hot key if it occurs in more than this many distinct benchmark contexts.
_MOST_CONTEXTS = 128
_SEED_SCHEMA = "seed long, doc_id long, place int, context binary"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Benchmark items shorter than the window must match exactly and in full. Items shorter than
    every mask carry too little information and are skipped.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self) -> None:
        placements = [
            {offset + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} are substituted"
                )

    def long_masks(self) -> list[str]:
        """Return masks that prove an overlap: entire short items, or full windows with gaps."""
        positions = range(self.window)
        exact_masks = [
            "#" * length for length in positions[min(map(len, self.masks)) :]
        ]
        gaps = combinations(positions, self.substitutions)
        return exact_masks + [
            "".join("-" if pos in gap else "#" for pos in positions) for gap in gaps
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Find verified overlaps between ``docs`` and ``benchmark`` items (``item_id``, ``text``).

    Words are alphanumeric tokens, compared case-insensitively. Returns one row per contaminated
    document: ``doc_id``, ``item_id`` (the lowest matching ID) and ``n_overlapping`` (the number of
    document words within overlaps). Null and empty texts on either side never match. Rows with a
    null ``doc_id`` are dropped, and results for rows sharing a ``doc_id`` are aggregated. The
    result is empty if either input is empty.
    """
    rule = rule or OverlapRule()
    schema = "doc_id long, item_id long, first int, last int"
    with working_tables(docs.sparkSession) as scratch:
        candidates_df = find_seed_matches(docs, benchmark, rule, scratch)
        spans_df = map_batches(candidates_df, partial(_verify_matches, rule), schema)
        min_item_id = F.min("item_id").alias("item_id")
        deduped_df = spans_df.groupBy("doc_id", "first").agg(
            min_item_id, F.max("last").alias("last")
        )
        overlap_positions = array_distinct(
            flatten(collect_list(sequence("first", "last")))
        )
        n_overlapping = size(overlap_positions).cast("long").alias("n_overlapping")
        return materialize(deduped_df.groupBy("doc_id").agg(min_item_id, n_overlapping))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return :func:`find_overlaps` results for every ``doc_id``, with a ``contaminated`` flag."""
    doc_ids_df = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids_df.join(
        find_overlaps(docs, benchmark, rule), "doc_id", "left"
    ).select(
        "doc_id",
        isnotnull("n_overlapping").alias("contaminated"),
        coalesce("n_overlapping", lit(0)).alias("n_overlapping"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or is reported by :func:`find_overlaps`."""
    overlaps_df = find_overlaps(docs, benchmark, rule)
    return join_ids(docs.filter(isnotnull("doc_id")), overlaps_df, "left_anti")


def find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, scratch: ScratchDir
) -> DataFrame:
    """Join document seeds to benchmark seeds, returning unverified matches with both contexts."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    items_df = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    item_seeds_df = scratch.save(
        _deduplicate_by_context(
            flat_map_batches(items_df, partial(_extract_item_seeds, rule), _SEED_SCHEMA)
        )
    )
    hot_seeds_df = (
        item_seeds_df.groupBy("seed")
        .count()
        .filter(col("count") > _MOST_CONTEXTS)
        .select("seed")
    )
    hot_filter = None
    if not hot_seeds_df.isEmpty():
        hot_filter = broadcast(
            _build_bloom_filter(hot_seeds_df := scratch.save(hot_seeds_df))
        )
        long_seeds_df = flat_map_batches(
            items_df, partial(_extract_long_item_seeds, rule, hot_filter), _SEED_SCHEMA
        )
        item_seeds_df = scratch.save(
            skew_safe_join(item_seeds_df, hot_seeds_df, "seed", "left_anti").union(
                _deduplicate_by_context(long_seeds_df)
            )
        )
    extract_seeds = partial(
        _extract_document_seeds,
        rule,
        broadcast(_build_bloom_filter(item_seeds_df)),
        hot_filter,
    )
    doc_seeds_df = flat_map_batches(
        select_texts(docs).filter(isnotnull("doc_id")), extract_seeds, _SEED_SCHEMA
    )
    candidates_df = skew_safe_join(doc_seeds_df, item_seeds_df, "seed")
    return candidates_df.withColumn("context", coalesce("context", "item_context"))


def _deduplicate_by_context(item_seeds: DataFrame) -> DataFrame:
    """Deduplicate by seed and context, keeping the lowest item ID."""
    grouped = item_seeds.groupBy("seed", col("context").alias("item_context"))
    return grouped.agg(F.min("doc_id").alias("item_id"))


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter: a seed's low bits pick a slot and its top 12 pick two bits to set."""
    num_slots = min(1 << (2 * seeds.count()).bit_length(), _MAX_FILTER_SLOTS)
    bits = expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int((seed >>> 52) & 63))"
    )
    slot = col("seed").bitwiseAND(num_slots - 1)
    slot_indices, values = seeds.groupBy(slot).agg(bit_or(bits)).toArrow().columns
    slots = np.zeros(num_slots, np.int64)
    slots[slot_indices.to_numpy()] = values.to_numpy()
    return slots.view(np.uint64)


class _Seeds(NamedTuple):
    """Start word indices and hashes from applying one mask of a given ``length`` to a batch."""

    length: int
    starts: np.ndarray
    hashes: np.ndarray

    def passing(self, bloom_filter: Broadcast) -> _Seeds:
        """Keep seeds that pass a filter from :func:`_build_bloom_filter`, with false positives."""
        slots, hashes = bloom_filter.value, self.hashes
        bits = slots[hashes.view(np.int64) & (len(slots) - 1)]
        match_indices = np.flatnonzero(
            (bits >> (hashes >> 58)) & (bits >> ((hashes >> 52) & 63)) & 1
        )
        return _Seeds(self.length, self.starts[match_indices], hashes[match_indices])


class _SeedExtractor:
    """Extract spaced seeds from a batch of texts using a rule's masks.

    A seed's context holds a 32-bit hash of each word in the windows containing its start position,
    zero-padded beyond the text boundaries.
    """

    def __init__(self, rule: OverlapRule, batch: pa.RecordBatch) -> None:
        self._rule, self._doc_ids = rule, batch["doc_id"]
        self._words = words = Words.normalized(batch["text"])
        padded = np.concatenate([words.hashes, np.zeros(rule.window, np.uint64)])
        self._ahead = sliding_window_view(padded, len(words.hashes))
        self._remaining = words.counts[words.rows] - words.places
        self._shifts = np.arange(1 - rule.window, rule.window)

    @cached_property
    def seeds(self) -> list[_Seeds]:
        """Seeds for each of the rule's masks, at every position where the mask fits."""
        seeds_by_mask = []
        for salt, mask in enumerate(self._rule.masks):
            starts = np.flatnonzero(self._remaining >= len(mask))
            seeds_by_mask.append(
                _Seeds(
                    len(mask),
                    starts,
                    _hash_masked_words(mask, salt, self._ahead)[starts],
                )
            )
        return seeds_by_mask

    def long_seeds(self, hot_filter: Broadcast, of_items: bool) -> Iterator[_Seeds]:
        """Yield seeds for each long mask at the windows containing a hot seed.

        If ``of_items`` is true, masks shorter than the window must cover an entire benchmark item.
        """
        words, rule = self._words, self._rule
        hot_starts = np.concatenate(
            [seeds.passing(hot_filter).starts for seeds in self.seeds]
        )
        lookback = np.minimum(words.places[hot_starts], rule.window - 1)
        starts = np.unique(concat_ranges(hot_starts - lookback, lookback + 1))
        lookahead = self._ahead[:, starts]
        word_counts = words.counts[words.rows[starts]]
        for salt, mask in enumerate(rule.long_masks(), len(rule.masks)):
            fits = self._remaining[starts] >= len(mask)
            if of_items and len(mask) < rule.window:
                fits &= word_counts == len(mask)
            yield _Seeds(
                len(mask), starts[fits], _hash_masked_words(mask, salt, lookahead)[fits]
            )

    def contexts(self, seeds: _Seeds) -> pa.Array:
        """Return the packed hashes of the words surrounding each seed."""
        contexts = np.zeros((len(seeds.starts), len(self._shifts)), np.uint32)
        before = self._words.places[seeds.starts]
        after = self._remaining[seeds.starts]
        for column, offset in enumerate(self._shifts):
            in_bounds = (offset >= -before) & (offset < after)
            contexts[in_bounds, column] = (
                self._words.hashes[seeds.starts[in_bounds] + offset] >> 32 | 1
            )
        return _pack_contexts(contexts)

    def extents(self, seeds: _Seeds) -> pa.Array:
        """Return contexts that encode only a long seed's span, as its words need no verification."""
        in_span = (self._shifts >= 0) & (self._shifts < seeds.length)
        return _pack_contexts(
            np.tile(in_span.astype(np.uint32), (len(seeds.starts), 1))
        )

    def rows(self, seeds: _Seeds, contexts: pa.Array | None = None) -> Columns:
        """Build one row per seed, matching ``_SEED_SCHEMA``."""
        return {
            "seed": seeds.hashes.view(np.int64),
            "doc_id": self._doc_ids.take(self._words.rows[seeds.starts]),
            "place": self._words.places[seeds.starts],
            "context": (
                pa.nulls(len(seeds.starts), pa.binary())
                if contexts is None
                else contexts
            ),
        }


def _hash_masked_words(mask: str, salt: int, lookahead: np.ndarray) -> np.ndarray:
    """Hash the words selected by a mask. ``lookahead[k]`` holds the word hashes at offset ``k``."""
    hashes = np.full(lookahead.shape[1], salt, np.uint64)
    for pos in _mask_positions(mask):
        hashes *= GOLDEN_RATIO_64
        hashes += lookahead[pos]
    return mix64(hashes)


def _pack_contexts(contexts: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(4 * contexts.shape[1])
    buffers = [None, pa.py_buffer(contexts.ravel())]
    return pa.Array.from_buffers(arrow_type, len(contexts), buffers).cast(pa.binary())


def _extract_item_seeds(rule: OverlapRule, batch: pa.RecordBatch) -> Iterator[Columns]:
    extractor = _SeedExtractor(rule, batch)
    for seeds in extractor.seeds:
        yield extractor.rows(seeds, extractor.contexts(seeds))


def _extract_long_item_seeds(
    rule: OverlapRule, hot_filter: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    extractor = _SeedExtractor(rule, batch)
    for seeds in extractor.long_seeds(hot_filter, of_items=True):
        yield extractor.rows(seeds, extractor.extents(seeds))


def _extract_document_seeds(
    rule: OverlapRule,
    item_filter: Broadcast,
    hot_filter: Broadcast | None,
    batch: pa.RecordBatch,
) -> Iterator[Columns]:
    extractor = _SeedExtractor(rule, batch)
    for seeds in extractor.seeds:
        candidates = seeds.passing(item_filter)
        yield extractor.rows(candidates, extractor.contexts(candidates))
    if hot_filter is not None:
        for seeds in extractor.long_seeds(hot_filter, of_items=False):
            yield extractor.rows(seeds.passing(item_filter))


def _verify_matches(rule: OverlapRule, candidates: pa.RecordBatch) -> Columns:
    """Verify candidate matches and return each overlap's ``first`` and ``last`` word positions."""
    doc_context, item_context = (
        np.frombuffer(texts_to_bytes(candidates[name])[0], np.uint32).reshape(
            candidates.num_rows, -1
        )
        for name in ("context", "item_context")
    )
    in_item = item_context != 0
    mismatches = np.where(
        in_item & (doc_context != 0), doc_context != item_context, rule.window
    )
    prefix_sums = np.pad(mismatches.cumsum(axis=1), ((0, 0), (1, 0)))
    window_match = (
        prefix_sums[:, rule.window :] - prefix_sums[:, : -rule.window]
        <= rule.substitutions
    )
    exact_match = (in_item.sum(axis=1) < rule.window) & (
        (doc_context == item_context) | ~in_item
    ).all(axis=1)
    left = np.where(exact_match, in_item.argmax(axis=1), window_match.argmax(axis=1))
    right = np.where(
        exact_match,
        in_item[:, ::-1].argmax(axis=1),
        window_match[:, ::-1].argmax(axis=1),
    )
    is_match = exact_match | window_match.any(axis=1)
    positions = candidates["place"].to_numpy()
    return {
        "doc_id": candidates["doc_id"].filter(is_match),
        "item_id": candidates["item_id"].filter(is_match),
        "first": (positions - rule.window + 1 + left)[is_match],
        "last": (positions + rule.window - 1 - right)[is_match],
    }
