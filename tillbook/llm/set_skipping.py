"""Set similarity join of two blocks within one task, with index-level and answer-level skipping.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, run_starts


@dataclass
class EncodedSets:
    """Sets with elements encoded as zero-based ids and stored in a global order, rarest first.

    ``sizes`` holds the full set sizes. Only elements shared with other sets are stored, ``counts``
    per set, and the first ``prefixes`` of those are indexed and probed. ``owned`` marks the
    elements assigned to this task. To avoid duplicates, a pair is emitted only by the task that
    owns its first common element.
    """

    elements: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    prefixes: np.ndarray
    owned: np.ndarray

    def __post_init__(self) -> None:
        self.starts = lengths_to_offsets(self.counts)[:-1]

    def listed(self, set_id: int) -> np.ndarray:
        """Return the stored elements of one set."""
        return self.elements[self.starts[set_id] :][: self.counts[set_id]]


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach the Jaccard threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


class SkipIndex:
    """An inverted index of prefixes, with posting lists blocked by set size and sorted by position.

    Once an entry has too few remaining elements to reach the required overlap, so do all later
    entries in its block, and they are skipped without being scanned.
    """

    def __init__(self, sets: EncodedSets, set_ids: np.ndarray, percent: int) -> None:
        self._sets, self._percent = sets, percent
        entry_set_ids = np.repeat(set_ids, sets.prefixes[set_ids])
        prefix_offsets = concat_ranges(0, sets.prefixes[set_ids])
        block_keys = (
            sets.elements[sets.starts[entry_set_ids] + prefix_offsets] << 32
            | sets.sizes[entry_set_ids]
        )
        positions = (sets.sizes - sets.counts)[entry_set_ids] + prefix_offsets
        order = np.lexsort((positions, block_keys))
        is_block_start = run_starts(block_keys[order])
        self._holders = entry_set_ids[order]
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return indexed sets passing the size and position filters, for pairs this task owns."""
        sets, size = self._sets, self._sets.sizes[set_id]
        prefix = sets.listed(set_id)[: sets.prefixes[set_id]]
        min_size = -(-size * self._percent // 100)
        max_size = size * 100 // self._percent
        first_blocks = np.searchsorted(self._blocks, prefix << 32 | min_size)
        block_counts = (
            np.searchsorted(self._blocks, prefix << 32 | max_size, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)
        probe_positions = np.repeat(np.arange(len(prefix)), block_counts)
        sizes = self._blocks[blocks] & 0xFFFFFFFF
        min_overlap = min_required_overlap(size, sizes, self._percent)
        stops = np.searchsorted(
            self._entries, blocks << 32 | (sizes - min_overlap), "right"
        )
        starts = self._block_starts[blocks]
        lengths = (stops - starts) * (
            sets.counts[set_id] - probe_positions >= min_overlap
        )
        first_match = np.full(len(sets.sizes), len(prefix))
        np.minimum.at(
            first_match,
            self._holders[concat_ranges(starts, lengths)],
            np.repeat(probe_positions, lengths),
        )
        return np.flatnonzero(np.append(sets.owned[prefix], False)[first_match])


class IncrementalOverlapCounter:
    """Count set overlaps, reusing the previous probe set's counts when it is similar enough."""

    def __init__(self, sets: EncodedSets, set_ids: np.ndarray) -> None:
        entry_set_ids = np.repeat(set_ids, sets.counts[set_ids])
        elements = sets.elements[
            concat_ranges(sets.starts[set_ids], sets.counts[set_ids])
        ]
        self._holds = np.zeros((len(sets.owned), len(sets.sizes) // 8 + 1), np.uint8)
        np.add.at(
            self._holds,
            (elements, entry_set_ids >> 3),
            (1 << (entry_set_ids & 7)).astype(np.uint8),
        )
        self._base = np.zeros(len(sets.owned), bool)
        self._answers = np.full(len(sets.sizes), -1)

    def __call__(self, elements: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the size of each candidate's intersection with ``elements``."""
        probe_mask = np.zeros_like(self._base)
        probe_mask[elements] = True
        changed = np.flatnonzero(probe_mask != self._base)
        overlaps = self._answers[candidates]
        can_reuse = (overlaps >= 0) & (len(changed) < len(elements))
        if can_reuse.any():
            is_added = probe_mask[changed]
            overlaps[can_reuse] += self._count(changed[is_added], candidates[can_reuse])
            overlaps[can_reuse] -= self._count(
                changed[~is_added], candidates[can_reuse]
            )
        overlaps[~can_reuse] = self._count(elements, candidates[~can_reuse])
        self._base = probe_mask
        self._answers.fill(-1)
        self._answers[candidates] = overlaps
        return overlaps

    def _count(self, elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        bits = self._holds[elements].take(set_ids >> 3, axis=1) >> (set_ids & 7).astype(
            np.uint8
        )
        return (bits & 1).sum(axis=0, dtype=np.int64)


def find_similar_pairs(
    sets: EncodedSets, probe_ids: np.ndarray, indexed_ids: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs owned by this task whose Jaccard similarity is at least ``percent``.

    Each probe set is paired only with indexed sets that have a lower id. Similar sets should be
    adjacent in ``probe_ids`` so that their overlap counts can be reused.
    """
    index = SkipIndex(sets, indexed_ids, percent)
    count_overlaps = IncrementalOverlapCounter(sets, indexed_ids)
    matches = []
    for set_id in probe_ids:
        candidates = index.candidates(set_id)
        candidates = candidates[candidates < set_id]
        if len(candidates):
            min_overlap = min_required_overlap(
                sets.sizes[set_id], sets.sizes[candidates], percent
            )
            candidates = candidates[
                count_overlaps(sets.listed(set_id), candidates) >= min_overlap
            ]
        matches.append(candidates)
    return np.repeat(
        probe_ids, [len(match_ids) for match_ids in matches]
    ), np.concatenate(matches)
