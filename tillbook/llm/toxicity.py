"""Score toxicity using weak supervision.

1. Lexicon and regex labeling functions vote on every document. Any known labels are used to mine
   additional lexicons.
2. A generative label model estimates the accuracies and correlations of the labeling functions
   from their votes on the whole corpus, and converts votes into a posterior probability.
3. A logistic regression on words and stems is trained on those posteriors and produces the final
   score. It learns abusive terms that no labeling function covers through co-occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from tillbook.llm.arrays import (
    from_list_array,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from tillbook.llm.documents import clean_labels, sample_texts, select_texts
from tillbook.llm.fitting import Adam, sigmoid
from tillbook.llm.groups import assign_representatives
from tillbook.llm.label_model import LabelModel
from tillbook.llm.tasks import (
    Columns,
    map_batches,
    score_texts,
    make_text_udf,
    working_tables,
)
from tillbook.llm.terms import Vocabulary, select_predictive_terms, hash_words
from tillbook.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    mine_lexicons,
)
from tillbook.llm.words import Words
from tillbook.sources.scratch import ScratchDir

_FEATURE_PRECISION, _FEATURE_EVIDENCE = 0.4, 7.0
_RIDGE, _STEPS, _LEARNING_RATE = 0.1, 400, 0.2
# Prior weight for words in the seed lexicons, retained unless the training sample contradicts it.
_LEXICON_TERM_WEIGHT = 2.5
# A sampled text is a near-duplicate if most of its smallest shingle hashes occur in earlier texts.
_SKETCH_SHINGLES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, term_idx = self.vocabulary.find(texts)
        return sigmoid(
            np.bincount(rows, self.weights[term_idx], len(texts)) + self.bias
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_rows: int = 30_000,
    max_terms: int = 2048,
    seed: int = 0,
) -> ToxicityModel:
    """Train on labeling functions and ``labels`` (``doc_id``, ``label``: 1 if toxic, else 0).

    ``lexicons`` are space-separated word lists, and ``patterns`` are RE2 expressions. The label
    model is fitted on vote counts from all rows. Lexicons are mined from a sample of at most
    ``max_rows`` labeled texts, and the classifier is fitted on at most ``max_rows`` texts with
    posterior labels; each step selects at most ``max_terms`` terms. Null, conflicting and unmatched
    labels are ignored, and ``labels`` may be empty. If ``docs`` is empty, the model scores every
    text with the label model's prior.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    seed_lexicons = {
        name: hash_words(words.split()) for name, words in lexicons.items()
    }
    seed_terms = hash_words(lexicons.values())
    with working_tables(spark) as scratch:
        known_labels = scratch.save(clean_labels(labels))
        labeled_df = _drop_near_duplicates(
            sample_texts(texts, known_labels, max_rows, seed), scratch
        )
        mined_lexicons = mine_lexicons(
            labeled_df.withColumnRenamed("label", "target"), max_terms
        )
        lfs = LabelingFunctions(seed_lexicons, mined_lexicons, patterns)
        label_model = _fit_label_model(texts, known_labels, lfs)
        doc_ids = texts.select("doc_id").dropna().distinct()
        posterior_udf = make_text_udf(
            spark,
            lambda chunk: label_model.posterior(lfs.unpack(lfs.vote(chunk))),
            "double",
        )
        sample = _drop_near_duplicates(
            sample_texts(texts, doc_ids, max_rows, seed + 1), scratch
        )
        sample = scratch.save(sample.withColumn("target", posterior_udf("text")))
        predictive_terms, _ = select_predictive_terms(
            sample, _FEATURE_PRECISION, _FEATURE_EVIDENCE, max_terms
        )
        vocabulary = Vocabulary(np.concatenate([predictive_terms, seed_terms]))
        schema = "doc_id long, terms array<int>, target double"
        examples = map_batches(
            sample, partial(_build_training_examples, vocabulary), schema
        ).toArrow()
    # Boost seed terms only in a second fit, or they would absorb the weight of co-occurring terms.
    examples = examples.sort_by("doc_id")
    is_seed_term = np.isin(vocabulary.terms, seed_terms)
    base_weights, _ = _fit_linear(
        examples, np.zeros(len(is_seed_term)), label_model.prior
    )
    prior_weights = np.where(
        is_seed_term, base_weights.clip(_LEXICON_TERM_WEIGHT), base_weights
    )
    params = _fit_linear(examples, prior_weights, label_model.prior)
    return ToxicityModel(lfs, label_model, vocabulary, *params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    The score depends only on the text, which is never truncated. Null and empty texts score the
    same as a text with no vocabulary terms. Rows are scored independently, including those with
    null or duplicate ids. Empty input returns an empty DataFrame.
    """
    return score_texts(select_texts(docs), model.score)


def _drop_near_duplicates(sample: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Drop near-duplicates from a bounded sample.

    Otherwise, every word in a repeated toxic text would appear to predict toxicity.
    """
    sample = scratch.save(sample)
    sketches = scratch.save(
        map_batches(sample, _compute_sketches, "doc_id long, shingle long")
    )
    is_duplicate = (col("doc_id") > col("leader")).cast("int")
    flagged = assign_representatives(sketches, "doc_id", "shingle").withColumn(
        "late", is_duplicate
    )
    duplicates = (
        flagged.groupBy("doc_id").agg(avg("late").alias("share")).filter("share > 0.5")
    )
    return sample.join(broadcast(scratch.save(duplicates)), "doc_id", "left_anti")


def _compute_sketches(batch: pa.RecordBatch) -> Columns:
    shingles, offsets = Words.between_spaces(batch["text"]).shingle_sets(5)
    counts = np.minimum(np.diff(offsets), _SKETCH_SHINGLES)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    return {"doc_id": doc_ids, "shingle": shingles[concat_ranges(offsets[:-1], counts)]}


def _fit_label_model(
    texts: DataFrame, known_labels: DataFrame, lfs: LabelingFunctions
) -> LabelModel:
    """Fit the label model on counts by vote pattern and label, starting each vote at even odds."""

    def vote_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "votes": lfs.vote(batch["text"])}

    votes_df = map_batches(texts, vote_batch, "doc_id long, votes long").join(
        known_labels, "doc_id", "left"
    )
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    bitmasks, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    votes = lfs.unpack(bitmasks)
    return LabelModel.fit(votes, counts, labels, 1 - 0.99 * 0.5 ** votes.sum(axis=1))


def _build_training_examples(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Columns:
    rows, term_idx = vocabulary.find(batch["text"])
    terms = to_list_array(
        term_idx.astype(np.int32), np.searchsorted(rows, np.arange(batch.num_rows + 1))
    )
    return {"doc_id": batch["doc_id"], "terms": terms, "target": batch["target"]}


def _fit_linear(
    examples: pa.Table, prior_weights: np.ndarray, class_prior: float
) -> tuple[np.ndarray, float]:
    """Minimize log loss on the soft targets, with L2 regularization towards ``prior_weights``."""
    term_idx, counts = from_list_array(examples["terms"])
    rows = lengths_to_row_indices(counts)
    targets = examples["target"].to_numpy()
    params = {
        "terms": prior_weights.copy(),
        "bias": np.log([class_prior / (1 - class_prior)]),
    }
    optimizer = Adam(params)
    for step in range(_STEPS):
        logits = (
            np.bincount(rows, params["terms"][term_idx], len(targets)) + params["bias"]
        )
        errors = sigmoid(logits) - targets
        l2_gradient = _RIDGE * (params["terms"] - prior_weights)
        gradients = {
            "terms": np.bincount(term_idx, errors[rows], len(prior_weights))
            + l2_gradient,
            "bias": errors.sum(keepdims=True),
        }
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _STEPS))
    return params["terms"], float(params["bias"][0])
