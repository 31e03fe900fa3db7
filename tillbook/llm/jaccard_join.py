"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are collapsed into one representative.
2. An extended prefix filter (a quarter of each set, in hash order) rules out most documents.
3. The remaining documents' shingles are sorted by ascending document frequency. Shingles unique to
   one set count towards its size but aren't stored, and linked sets that differ only in those are
   again collapsed into one representative.
4. Each shingle's posting list is assigned to a bucket (``home``) keyed by its minimum document id.
   A set is replicated once to each bucket of its prefix. Large buckets are split into blocks, and
   each block pair is a bounded-size tile in which :mod:`tillbook.llm.set_skipping` finds matches.
5. If only the components are needed, the sets in a large bucket are first compared with one block
   of pivots. Sets that end up in the largest component needn't be compared with each other, so a
   huge cluster of near-duplicates has linear rather than quadratic cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.measures import total_count
from tillbook.llm import repeats
from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from tillbook.llm.documents import join_ids, deduplicate_by_key, select_texts
from tillbook.llm.groups import (
    LINK_SUMMARY_SCHEMA,
    assign_representatives,
    fingerprint,
    summarize_links,
    with_components,
)
from tillbook.llm.set_skipping import EncodedSets, find_similar_pairs
from tillbook.llm.tasks import Columns, map_batches, working_tables
from tillbook.llm.words import Words
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.linking import connected_components
from tillbook.sources.scratch import ScratchDir, materialize

# The extended prefix gains one shingle for every this many shingles in the set.
_EXTENSION_STEP = 20
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_LOAD = 256
_BLOCK_SHINGLES = 1 << 17


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = _BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hash.
    ``block_shingles`` only controls the amount of work per task.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in the
    connected component) and, with ``count_links``, ``n_links`` (number of directly linked
    documents). Null texts and texts without words have no links. Rows with a null id are dropped,
    and duplicate ids keep the maximum text. Empty input returns an empty result.
    """
    join = _JaccardJoin(shingle_words, percent, block_shingles)
    texts = deduplicate_by_key(select_texts(docs), "doc_id", "text")
    with working_tables(docs.sparkSession) as scratch:
        members, sets = join.screen(texts, scratch)
        remapped = skew_safe_join(
            members, join.variants(sets).toDF("leader", "successor"), "leader", "left"
        )
        members = scratch.save(
            remapped.select(
                "doc_id", "size", coalesce("successor", "leader").alias("leader")
            )
        )
        weights = members.groupBy(col("leader").alias("doc_id")).agg(
            count("*").alias("weight")
        )
        representatives = scratch.save(sets.join(weights, "doc_id"))
        if count_links:
            links = join.links(_explode_prefix_buckets(representatives))
        else:
            links = join.connecting_links(representatives, scratch).withColumn(
                "linked", lit(0)
            )
        components = with_components(members, links, scratch).withColumnRenamed(
            "size", "n_shingles"
        )
        count_cols = ["n_links"] if count_links else []
        return materialize(
            components.select("doc_id", "n_shingles", "component_id", *count_cols)
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each :func:`jaccard_groups` component.

    Any document connected to a smaller id is dropped, so no component needs a member list.
    """
    join = _JaccardJoin(shingle_words, percent, block_shingles)
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    with working_tables(docs.sparkSession) as scratch:
        members, sets = join.screen(select_texts(unique_docs), scratch)
        variant_ids = scratch.save(_non_representative_ids(join.variants(sets)))
        representatives = join_ids(sets, variant_ids, "left_anti").withColumn(
            "weight", lit(1)
        )
        components = connected_components(
            join.connecting_links(representatives, scratch), scratch
        )
        duplicate_ids = materialize(
            _non_representative_ids(members)
            .union(variant_ids)
            .union(components.select("high"))
        )
    return join_ids(unique_docs, duplicate_ids, "left_anti")


def _non_representative_ids(members: DataFrame) -> DataFrame:
    """Return the ids of members that are not their group's representative."""
    return members.filter("doc_id != leader").select("doc_id")


def _explode_prefix_buckets(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per distinct bucket (``home``) of its prefix."""
    return sets.withColumn("home", explode(array_distinct("homes")))


def _filter_by_prefix_overlap(signatures: DataFrame) -> DataFrame:
    """Return candidate ids: documents sharing enough extended prefix shingles with any others."""
    prefixes = repeats.sort_within_partitions(signatures.select("doc_id", "prefix"))
    postings = map_batches(
        prefixes, _build_postings, "key long, doc_id long, settled boolean"
    )
    overlap_counts = (
        repeats.filter_repeated_occurrences(postings).groupBy("doc_id").count()
    )
    thresholds = signatures.select("doc_id", "least_shared")
    return (
        overlap_counts.join(thresholds, "doc_id")
        .filter("count >= least_shared")
        .select("doc_id")
    )


def _build_postings(batch: pa.RecordBatch) -> Columns:
    shingles, counts = from_list_array(batch["prefix"])
    return repeats.build_occurrence_columns(
        shingles, np.repeat(batch["doc_id"].to_numpy(), counts), shingles
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Parameters and stages of the Jaccard similarity join."""

    shingle_words: int
    percent: int
    block_shingles: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def _shingles(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(batch["text"])
        words.data = words.data.lower()
        return words.shingle_sets(self.shingle_words)

    def screen(
        self, texts: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``size`` and ``leader``, and the candidate sets for the join."""
        schema = "doc_id long, size long, digest array<long>, prefix array<long>, least_shared long"
        digest = when(col("size") > 0, col("digest")).alias("digest")
        with ScratchDir(texts.sparkSession) as stage_scratch:
            signatures = stage_scratch.save(map_batches(texts, self._outlines, schema))
            members = assign_representatives(
                signatures.select("doc_id", "size", digest), "doc_id", "digest"
            )
            members = scratch.save(members)
            representatives = join_ids(
                signatures, _non_representative_ids(members), "left_anti"
            )
            candidates = join_ids(
                texts,
                scratch.save(_filter_by_prefix_overlap(representatives)),
                "left_semi",
            )
        with ScratchDir(texts.sparkSession) as stage_scratch:
            return members, scratch.save(self._rarest_first(candidates, stage_scratch))

    def _outlines(self, batch: pa.RecordBatch) -> Columns:
        """Compute each set's size, 128-bit digest, extended prefix and minimum prefix overlap.

        If each prefix is k longer than the number of shingles a match may lack, matching sets share
        at least k prefix elements. A pair uses the smaller set's k, so the bound is computed for
        the smallest possible match.
        """
        shingles, offsets = self._shingles(batch)
        sizes = np.diff(offsets)
        min_match_sizes = -(-sizes * self.percent // 100)
        prefix_lengths = np.minimum(
            sizes - min_match_sizes + 1 + sizes // _EXTENSION_STEP, sizes
        )
        rehashed = mix64(shingles.view(np.uint64)).view(np.int64)
        digests = np.column_stack(
            [row_sums(shingles, offsets), row_sums(rehashed, offsets)]
        )
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": to_list_array(digests.ravel(), 2 * np.arange(len(offsets))),
            "prefix": to_list_array(
                shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "least_shared": 1 + min_match_sizes // _EXTENSION_STEP,
        }

    def _whole_sets(self, batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(*self._shingles(batch)),
        }

    def _rarest_first(self, texts: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return each set's shared ``shingles``, rarest first, and its prefix buckets (``homes``).

        Sets with too few shared shingles to reach the threshold are dropped.
        """
        schema = "doc_id long, shingles array<long>"
        full_sets = scratch.save(map_batches(texts, self._whole_sets, schema))
        postings = full_sets.select("doc_id", explode("shingles").alias("shingle"))
        doc_freqs = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("doc_id").alias("home")
        )
        ranked = sort_array(collect_list(struct("holders", "home", "shingle")))
        by_doc = skew_safe_join(
            postings, scratch.save(doc_freqs.filter("holders > 1")), "shingle"
        ).groupBy("doc_id")
        sizes = full_sets.select("doc_id", size("shingles").cast("long").alias("size"))
        min_overlap = expr(f"(size * {self.percent} + 99) DIV 100")
        prefix_length = (size("ranked") - min_overlap + 1).cast("int")
        sets = (
            by_doc.agg(ranked.alias("ranked"))
            .join(sizes, "doc_id")
            .filter(prefix_length > 0)
        )
        return sets.select(
            "doc_id",
            "size",
            col("ranked.shingle").alias("shingles"),
            F.slice("ranked.home", 1, prefix_length).alias("homes"),
        )

    def variants(self, sets: DataFrame) -> DataFrame:
        """Assign one ``leader`` to linked sets that have the same overlap with every other set."""
        overlap = size("shingles").cast("long")
        meets_threshold = 100 * overlap >= self.percent * (2 * col("size") - overlap)
        key = when(meets_threshold, fingerprint("size", "shingles")).alias("key")
        return assign_representatives(sets.select("doc_id", key), "doc_id", "key")

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for a bucket's sets that satisfy ``condition``."""
        load = total_count(when(condition, greatest(size("shingles"), lit(_MIN_LOAD))))
        return least(ceil(load / self.block_shingles), count_if(condition))

    def links(
        self, bucketed_sets: DataFrame, is_passive: Column | None = None
    ) -> DataFrame:
        """Summarize the links in each bucket, skipping pairs where both sets are ``is_passive``.

        Each set is replicated to the block pairs (``low``, ``high``) that include its block.
        """
        flagged = bucketed_sets.withColumn(
            "passive", lit(False) if is_passive is None else is_passive
        )
        is_passive = col("passive")
        active_blocks = col("active_blocks")
        bucket_stats = flagged.groupBy("home").agg(
            self._blocks(~is_passive).alias("active_blocks"),
            self._blocks(is_passive).alias("passive_blocks"),
            count("*").alias("visitors"),
        )
        with_stats = skew_safe_join(
            flagged, bucket_stats.filter("visitors > 1 AND active_blocks > 0"), "home"
        )
        n_paired_blocks = active_blocks + when(is_passive, 0).otherwise(
            col("passive_blocks")
        )
        id_hash = xxhash64("doc_id")
        block = when(is_passive, active_blocks + pmod(id_hash, "passive_blocks"))
        block = block.otherwise(pmod(id_hash, active_blocks))
        tiles = with_stats.withColumn(
            "other", explode(sequence(lit(0), n_paired_blocks - 1))
        ).select(
            *bucketed_sets.columns,
            least(block, "other").alias("low"),
            greatest(block, "other").alias("high"),
            block.alias("block"),
            array_min("shingles").alias("likeness"),
        )
        by_tile = tiles.groupBy("home", "low", "high")
        return by_tile.applyInArrow(
            lambda tile: self._tile_links(tile), LINK_SUMMARY_SCHEMA
        )

    def connecting_links(self, sets: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return a reduced set of (``high``, ``low``) links with the same connected components."""
        bucketed_sets = _explode_prefix_buckets(sets)
        block_counts = bucketed_sets.groupBy("home").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        large_buckets = scratch.save(block_counts.filter("blocks > 1"))
        is_non_pivot = pmod(F.hash("doc_id"), "blocks") > 0
        pivot_links = self.links(
            skew_safe_join(bucketed_sets, large_buckets, "home"), is_non_pivot
        )
        roots = connected_components(pivot_links.select("high", "low"), scratch)
        with_roots = _explode_prefix_buckets(
            scratch.save(sets.join(roots.toDF("doc_id", "root"), "doc_id", "left"))
        )
        component_sizes = (
            with_roots.filter(isnotnull("root")).groupBy("home", "root").count()
        )
        largest_components = component_sizes.groupBy("home").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        in_largest = coalesce(col("root") == col("largest.root"), lit(False))
        with_largest = skew_safe_join(
            with_roots, scratch.save(largest_components), "home", "left"
        )
        return roots.union(self.links(with_largest, in_largest).select("high", "low"))

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        """Index a tile's low block, probe it with the high block, and summarize the links."""
        sort_cols = ("block", "likeness", "size", "doc_id")
        tile = tile.sort_by([(name, "ascending") for name in sort_cols])
        bucket, low, high = (tile[name][0].as_py() for name in ("home", "low", "high"))
        blocks = tile["block"].to_numpy()
        index_rows = np.flatnonzero(blocks == low)
        probe_rows = np.flatnonzero(blocks[1:] == high) + 1
        pairs = (probe_rows[:0], probe_rows[:0])
        if len(index_rows) and len(probe_rows):
            pairs = find_similar_pairs(
                _build_local_sets(tile, bucket), probe_rows, index_rows, self.percent
            )
        ids = tile["doc_id"].to_numpy()
        weights = tile["weight"].to_numpy()
        return pa.table(summarize_links(ids, weights, *pairs))


def _build_local_sets(tile: pa.Table, bucket: int) -> EncodedSets:
    """Dictionary-encode a tile's shingles and end each prefix at its last shingle in ``bucket``."""
    shingles, counts = from_list_array(tile["shingles"])
    vocabulary, elements = np.unique(shingles, return_inverse=True)
    buckets, lengths = from_list_array(tile["homes"])
    rows = lengths_to_row_indices(lengths)[buckets == bucket]
    positions = concat_ranges(0, lengths)[buckets == bucket]
    prefix_lengths = np.zeros_like(counts)
    in_bucket = np.zeros(len(vocabulary), bool)
    np.maximum.at(prefix_lengths, rows, positions + 1)
    in_bucket[elements[lengths_to_offsets(counts)[rows] + positions]] = True
    return EncodedSets(
        elements, counts, tile["size"].to_numpy(), prefix_lengths, in_bucket
    )
