"""Extract terms (words and their stems) from text and select those that predict a label."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, least, lit, log

from tillbook.llm.arrays import hash_spans, run_starts
from tillbook.llm.tasks import Columns, map_batches
from tillbook.llm.words import Words

# Prefix lengths in bytes. A word produces one stem for each length it exceeds.
STEM_BYTES = (4, 5, 7)
_PREFILTER_BITS = 20


def extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's hash (even for words, odd for stems) and the row index of its text."""
    terms = [words.hashes.view(np.int64) & ~1]
    rows = [words.rows]
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths > size)
        stems = hash_spans(
            words.data, words.starts[word_idx], np.full(len(word_idx), size)
        )
        terms.append(stems.view(np.int64) | 1)
        rows.append(words.rows[word_idx])
    return np.concatenate(terms), np.concatenate(rows)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the term hashes of ``words``, excluding stems."""
    return Words.normalized(pa.array([" ".join(words)])).hashes.view(np.int64) & ~1


class Vocabulary:
    """A fixed set of term hashes to match against texts."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.unique(terms)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, term index) matches as two parallel arrays."""
        terms, rows = extract_terms(Words.normalized(texts))
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(prefilter[terms >> (64 - _PREFILTER_BITS)])
        term_idx = np.searchsorted(self.terms[:-1], terms[candidates])
        pairs = np.unique(
            (rows[candidates] << 32 | term_idx)[
                self.terms[term_idx] == terms[candidates]
            ]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def select_predictive_terms(
    sample: DataFrame, min_precision: float, min_evidence: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``limit`` terms for predicting a ``target`` of 1, with their evidence scores.

    A term's precision is the mean target of the rows whose ``text`` contains it. Its evidence is
    the log-likelihood ratio of that precision against the mean target of all rows.
    """
    base_rate = sample.agg(avg("target")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return np.zeros(0, np.int64), np.zeros(0)
    batch_totals = map_batches(
        sample.select("text", "target"),
        _term_totals,
        "term long, texts long, targets double",
    )
    totals = batch_totals.groupBy("term").agg(
        F.sum("texts").alias("texts"),
        (F.sum("targets") / F.sum("texts")).alias("precision"),
    )
    precision = least("precision", lit(1 - 1e-9))
    divergence = precision * log(precision / base_rate) + (1 - precision) * log(
        (1 - precision) / (1 - base_rate)
    )
    scored = totals.filter(
        (precision > base_rate) & (precision >= min_precision)
    ).select("term", F.round(col("texts") * divergence, 6).alias("evidence"))
    ranked = scored.filter(col("evidence") >= min_evidence).orderBy(
        desc("evidence"), "term"
    )
    terms, evidence = ranked.limit(limit).toArrow().columns
    return terms.to_numpy(), evidence.to_numpy()


def _term_totals(batch: pa.RecordBatch) -> Columns:
    terms, rows = extract_terms(Words.normalized(batch["text"]))
    unique_terms, term_idx = np.unique(terms, return_inverse=True)
    pairs = np.sort(term_idx << 32 | rows)
    pairs = pairs[run_starts(pairs)]
    targets = batch["target"].to_numpy()[pairs & 0xFFFFFFFF]
    return {
        "term": unique_terms,
        "texts": np.bincount(pairs >> 32),
        "targets": np.bincount(pairs >> 32, targets),
    }
