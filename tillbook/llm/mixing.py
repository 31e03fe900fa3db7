"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is its source's cumulative word count up to and including that document, divided by the
source's target. Sorting all documents by finish time interleaves the sources so that any range of
the mix approximates the target proportions. The mix is then truncated at the word budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillbook.llm.documents import join_ids, deduplicate_by_key, valid_utf8_text
from tillbook.llm.tasks import make_text_udf, working_tables
from tillbook.llm.words import Words
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import number_rows, running_total
from tillbook.sources.scratch import ScratchDir, materialize


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.filter(isnotnull("doc_id")).select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of whole documents with a budget of ``budget_share`` times the corpus word count.

    ``weights`` maps each ``source`` to a ``weight``; null is treated as a regular source. A
    source's target is its weighted share of the budget, capped at ``max_epochs`` times its size,
    with the excess redistributed by weight. The mix never exceeds the budget, and deviates from
    each target by less than one document of that source. It is deterministic for a given ``seed``.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (whitespace-delimited words),
    ``source_size``, ``target``, ``taken`` (sampled words, including repeats) and ``offsets`` (the
    word offset of each repeat in the mix). Null or empty texts and sources without a positive
    weight are never sampled. Ties in finish time are broken by id. Rows with a null id are dropped;
    duplicate ids keep the greatest text, then the greatest source. Empty input gives empty output.
    """
    spark = docs.sparkSession
    typed_docs = docs.select(col("doc_id").cast("long"), "source", "text")
    size = make_text_udf(spark, _count_words, "long")(valid_utf8_text()).alias("size")
    with working_tables(spark) as scratch:
        deduplicated = deduplicate_by_key(typed_docs, "doc_id", "text", "source")
        sizes = scratch.save(deduplicated.select("doc_id", "source", size))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weight = F.max(col("weight").cast("double")).alias("weight")
        valid_weights = weights.filter("weight > 0").groupBy("source").agg(weight)
        sources = scratch.save(
            skew_safe_join(totals, valid_weights, "source", "left", match_nulls=True)
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = _allocate_word_budget(sources, budget, max_epochs)
        doc_targets = scratch.save(
            skew_safe_join(sizes, targets, "source", match_nulls=True)
        )
        queue = scratch.save(_compute_virtual_finish_times(doc_targets, seed, scratch))
        scheduled = running_total(
            queue, ["finish", "doc_id", "epoch"], "size", "end", scratch
        )
        offsets = sort_array(collect_list(col("end") - col("size"))).alias("offsets")
        sampled = scheduled.filter(col("end") <= budget).groupBy("doc_id").agg(offsets)
        offsets = coalesce("offsets", array())
        return materialize(
            doc_targets.join(sampled, "doc_id", "left").select(
                *doc_targets.columns,
                (col("size") * F.size(offsets)).alias("taken"),
                offsets.alias("offsets"),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document once per occurrence in a ``plan`` from :func:`mix_sources`."""
    sampled = plan.select("doc_id", posexplode("offsets").alias("repeat", "offset"))
    return join_ids(
        deduplicate_by_key(docs, "doc_id", "text", "source"), sampled, "inner", "repeat"
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    return Words.between_spaces(texts).counts


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing capped sources' excess (water-filling)."""
    cap = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            break
        level = next_level
    target = least(cap, coalesce("weight", lit(0)) * level)
    return sources.select("source", "source_size", target.alias("target"))


def _compute_virtual_finish_times(
    doc_targets: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Compute finish times per source, through the document that reaches its target (time 1).

    One global running total covers all sources, so a large source is spread across many tasks.
    """
    epochs = ceil(col("target") / col("source_size"))
    candidates = doc_targets.filter("size > 0 AND target > 0").withColumn(
        "epoch", explode(sequence(lit(1), epochs))
    )
    shuffled = candidates.withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    queued = running_total(
        shuffled, ["source", "epoch", "lot", "doc_id"], "size", "end", scratch
    )
    source_offsets = queued.groupBy("source").agg(
        F.min(col("end") - col("size")).alias("before")
    )
    cumulative_words = col("end") - col("before")
    with_offsets = skew_safe_join(queued, source_offsets, "source", match_nulls=True)
    return with_offsets.filter(cumulative_words - col("size") < col("target")).select(
        "doc_id", "epoch", "size", (cumulative_words / col("target")).alias("finish")
    )
