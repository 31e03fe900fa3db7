"""Deduplicate long passages across documents using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue.
Wherever a passage starts in two documents, some offset into it, smaller than the period, is a
cover position in both. Only the anchors at cover positions (a fifth of all positions) therefore
need to be hashed and shuffled, and no match is missed.

A repeated anchor is extended left and right to every full window that contains it. These windows
are grouped by 128-bit fingerprint instead of being compared pairwise, so the row count is linear
in the number of copies of a passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha2, sort_array, unhex

from tillbook.llm import repeats
from tillbook.llm.arrays import (
    RollingHasher,
    from_list_array,
    row_sums,
    run_starts,
    to_list_array,
)
from tillbook.llm.documents import join_ids, deduplicate_by_key, select_texts
from tillbook.llm.groups import assign_representatives
from tillbook.llm.tasks import Columns, map_batches, working_tables
from tillbook.llm.words import Words
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class DifferenceCover:
    """Residues modulo ``period`` such that every residue is the difference of two of them."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``positions`` that are in the cover."""
        covered = np.isin(np.arange(self.period), np.array(self.residues) % self.period)
        return covered[positions % self.period]


# A perfect difference set: each non-zero residue is a difference in exactly one way.
COVER = DifferenceCover(31, (0, 1, 3, 8, 12, 18))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = COVER
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so all occurrences of a passage in its first document are kept.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining
    words, joined by single spaces) and ``removed`` (``start`` and exclusive ``end`` of each removed
    span, in words). Null text is treated as empty, and nothing is removed from a text shorter than
    the window. Rows with a null id are dropped; for duplicate ids, the greatest text is kept.
    Empty input returns an empty DataFrame.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    kernels = _PassageKernels(window, cover)
    texts = deduplicate_by_key(select_texts(docs), "doc_id", "text")
    with working_tables(docs.sparkSession) as scratch:
        digests = scratch.save(
            texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
        )
        members = assign_representatives(digests, "doc_id", "digest")
        duplicate_ids = scratch.save(
            members.filter(col("doc_id") != col("leader")).select("doc_id")
        )
        anchors = map_batches(
            repeats.sort_within_partitions(join_ids(texts, duplicate_ids, "left_anti")),
            kernels.anchors,
            "key long, doc_id long, place int, settled boolean",
        )
        shared_anchors = scratch.save(
            _group_positions_by_document(repeats.filter_repeated_occurrences(anchors))
        )
        windows = map_batches(
            repeats.sort_within_partitions(
                join_ids(texts, shared_anchors, "left_semi").join(
                    shared_anchors, "doc_id"
                )
            ),
            kernels.extensions,
            "key long, check long, doc_id long, place int, settled boolean",
        )
        min_doc_id = F.min("doc_id").over(Window.partitionBy("key", "check"))
        flagged_windows = windows.withColumn(
            "late", col("settled") | (col("doc_id") > min_doc_id)
        )
        flagged_docs = duplicate_ids.withColumn("is_copy", lit(True))
        removals = materialize(
            _group_positions_by_document(flagged_windows.filter("late")).unionByName(
                flagged_docs, True
            )
        )
    return map_batches(
        texts.join(removals, "doc_id", "left"),
        kernels.cut,
        "doc_id long, n_words long, n_removed long, text string,"
        " removed array<struct<start: long, end: long>>",
    )


def _group_positions_by_document(df: DataFrame) -> DataFrame:
    """Collect each document's positions into a sorted array, with at most one entry per word."""
    return df.groupBy("doc_id").agg(sort_array(collect_list("place")).alias("places"))


def _range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _word_indices_at_positions(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Convert the per-document positions in the ``places`` column to batch-level word indices."""
    positions, counts = from_list_array(batch["places"])
    return np.repeat(words.bounds[:-1], counts) + positions


@dataclass(frozen=True)
class _PassageKernels:
    """Batch kernels for the three deduplication passes."""

    window: int
    cover: DifferenceCover

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Hash n-grams at cover positions, sized to fit a window at any offset below the period."""
        words = Words.between_spaces(batch["text"])
        anchor_length = self.window - self.cover.period + 1
        starts = words.window_starts(anchor_length)
        starts = starts[self.cover.holds(words.places[starts])]
        doc_ids = batch["doc_id"].to_numpy()[words.rows[starts]]
        keys = RollingHasher(words.hashes)(starts, anchor_length)
        return repeats.build_occurrence_columns(keys, doc_ids, words.places[starts])

    def extensions(self, batch: pa.RecordBatch) -> Columns:
        """Extend shared anchors to full windows, deduplicated within each document.

        A window that also occurs under a smaller id in the same batch is flagged as ``settled``
        and its key is salted.
        """
        words = Words.between_spaces(batch["text"])
        anchors = _word_indices_at_positions(batch, words)
        leftmost = anchors - np.minimum(words.places[anchors], self.cover.period - 1)
        starts = words.window_starts(self.window)
        starts = starts[_range_mask(leftmost, anchors + 1, len(words.starts))[starts]]
        keys, checksums = (
            RollingHasher(words.hashes, variant)(starts, self.window)
            for variant in (0, 1)
        )
        doc_ids = batch["doc_id"].to_numpy()[words.rows[starts]]
        order = np.lexsort((doc_ids, keys))
        order = order[run_starts(keys[order], checksums[order], doc_ids[order])]
        is_first = run_starts(keys[order], checksums[order])
        doc_ids = doc_ids[order]
        positions = words.places[starts[order]]
        return {
            "key": np.where(
                is_first, keys[order], repeats.salted_position_keys(doc_ids, positions)
            ),
            "check": checksums[order] * is_first,
            "doc_id": doc_ids,
            "place": positions,
            "settled": ~is_first,
        }

    def cut(self, batch: pa.RecordBatch) -> Columns:
        """Remove flagged windows throughout their document, and all windows of exact duplicates."""
        words = Words.between_spaces(batch["text"])
        flagged_starts = _word_indices_at_positions(batch, words)
        starts = words.window_starts(self.window)
        is_duplicate = np.asarray(batch["is_copy"].is_valid())[words.rows[starts]]
        is_candidate = np.asarray(batch["places"].is_valid())[words.rows[starts]]
        hasher = RollingHasher(words.hashes)
        candidate_keys, flagged_keys = (
            hasher(idx, self.window) + words.rows[idx]
            for idx in (starts[is_candidate], flagged_starts)
        )
        is_duplicate[is_candidate] = pc.is_in(
            pa.array(candidate_keys), pa.array(flagged_keys)
        )
        is_removed = _range_mask(
            starts[is_duplicate], starts[is_duplicate] + self.window, len(words.starts)
        )
        removed_idx = np.flatnonzero(is_removed)
        is_span_start = run_starts(
            removed_idx - np.arange(len(removed_idx)), words.rows[removed_idx]
        )
        span_starts = removed_idx[is_span_start]
        span_ends = removed_idx[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [words.places[span_starts], words.places[span_ends] + 1], ["start", "end"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": row_sums(is_removed, words.bounds),
            "text": words.joined(~is_removed),
            "removed": to_list_array(spans, np.searchsorted(span_starts, words.bounds)),
        }
