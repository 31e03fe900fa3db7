"""Model the probability that a sale is missing its quantity or price.

The model is a logistic regression on the factors in :mod:`tillbook.analysis.capture_gaps`. Sales
with the same factors and label are pre-aggregated into one weighted row, so they are scanned once
regardless of the number of training iterations. Each level seen in training has its own
coefficient, and unseen levels have no effect.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, when

from tillbook.analysis.capture_gaps import FACTORS, with_factors
from tillbook.functions.measures import share, total_count
from tillbook.operators.counting import value_counts
from tillbook.operators.frames import with_totals
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import running_total
from tillbook.session import run_concurrently
from tillbook.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

# L2 (ridge) penalty in units of sales. Shrinks stores with few sales towards the overall rate.
_PENALTY = 2.0
# Training stops when the loss converges. The iteration limit is only a safeguard against
# non-convergence, and reaching it logs a warning.
_TOLERANCE, _GIVE_UP_AFTER = 1e-6, 1000


class GapModel(NamedTuple):
    """The vectorizer that encodes factor levels, and the logistic regression fitted on them."""

    levels: CountVectorizerModel
    regression: LogisticRegressionModel


@dataclass(frozen=True)
class GapScores:
    """Scored sales, and the ROC AUC of ``model`` and ``store_baseline``."""

    sales: DataFrame
    auc: dict[str, float | None]


def score_capture_gaps(
    fact: DataFrame, split_date: dt.date, model_dir: str
) -> GapScores:
    """Fit on the sales before ``split_date``, save the model, and score sales from that date on.

    The baseline score is the store's rate of incomplete sales in the training set.
    """
    is_holdout = col("txn_date") >= split_date
    sales = with_factors(fact).withColumn("held_out", is_holdout)
    path = f"{model_dir}/capture_gap_model"
    with ScratchDir(fact.sparkSession) as scratch:
        counts = scratch.save(
            value_counts(sales, [*FACTORS, "is_incomplete", "held_out"])
        )
        training = counts.filter(~col("held_out"))
        stages = _fit(training)._asdict().items()
        save_tasks = (
            partial(_save_and_reload, stage, f"{path}/{name}") for name, stage in stages
        )
        model = GapModel(*run_concurrently(fact.sparkSession, *save_tasks))
        auc = _compute_holdout_auc(
            predict_gaps(model, counts.filter("held_out")), training, scratch
        )
    log.info("capture-gap model, held-out area under the ROC curve: %s", auc)
    predictions = predict_gaps(model, sales.filter(is_holdout))
    return GapScores(
        predictions.select(
            "transaction_id", "store_id", "is_incomplete", "gap_probability"
        ),
        auc,
    )


def predict_gaps(model: GapModel, sales: DataFrame) -> DataFrame:
    """Add ``gap_probability`` to ``sales``, which must contain the factor columns."""
    probability = vector_to_array(col("probability"))[1].alias("gap_probability")
    features = model.levels.transform(_with_factor_levels(sales))
    return model.regression.transform(features).select(*sales.columns, probability)


def _with_factor_levels(sales: DataFrame) -> DataFrame:
    # A null level is encoded as the bare factor name, to distinguish it from an empty string.
    return sales.withColumn(
        "levels", array(*(concat_ws("=", lit(name), name) for name in FACTORS))
    )


def _save_and_reload(model: Model, path: str) -> Model:
    model.write().overwrite().save(path)
    return type(model).load(path)


def _fit(counts: DataFrame) -> GapModel:
    sale_count = counts.agg(total_count("row_count")).first()[0]
    # A pseudocount of 0.5 per class keeps the fit finite when one or both classes are absent.
    pseudocounts = counts.sparkSession.range(0, 2, numPartitions=1).select(
        array().cast("array<string>").alias("levels"),
        (col("id") == 1).alias("is_incomplete"),
        lit(0.5).alias("row_count"),
    )
    training = (
        _with_factor_levels(counts)
        .select(*pseudocounts.columns)
        .unionByName(pseudocounts)
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="row_count",
        regParam=_PENALTY / (sale_count + 1),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_GIVE_UP_AFTER,
    )
    # Collect one term per coefficient. The vocabulary always includes each factor's null level.
    levels = (
        training.select(explode("levels")).distinct().toArrow().column(0).to_pylist()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted({*FACTORS, *levels}), "levels", "features"
    )
    label = col("is_incomplete").cast("double")
    lr_model = estimator.fit(vectorizer.transform(training).withColumn("label", label))
    if (iterations := lr_model.summary.totalIterations) >= _GIVE_UP_AFTER:
        log.warning(
            "the capture-gap model did not converge in %d iterations", iterations
        )
    return GapModel(vectorizer, lr_model)


def _compute_holdout_auc(
    predictions: DataFrame, training: DataFrame, scratch: ScratchDir
) -> dict[str, float | None]:
    """Compute the ROC AUC of the model and the store baseline, counting tied scores as 0.5."""
    positives = total_count(when(col("is_incomplete"), col("row_count")))
    total = total_count("row_count")
    store_rates = training.groupBy("store_id").agg(
        share(positives, total).alias("store_rate")
    )
    overall_rate = training.agg(share(positives, total).alias("chain_rate"))
    scores = with_totals(
        skew_safe_join(predictions, store_rates, "store_id", "left"), overall_rate
    ).select(
        "is_incomplete",
        "row_count",
        col("gap_probability").alias("model"),
        coalesce("store_rate", "chain_rate").alias("store_baseline"),
    )
    score_counts = (
        scores.unpivot(["is_incomplete", "row_count"], None, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            positives.cast("double").alias("gaps"),
            (total - positives).alias("complete"),
        )
    )
    cumulative = running_total(
        score_counts, ["scorer", "score"], "complete", "so_far", scratch
    )
    scorer_offset = F.min(col("so_far") - col("complete"))
    rank_sum = F.sum(col("gaps") * (col("so_far") - col("complete") / 2))
    auc = share(
        rank_sum - scorer_offset * F.sum("gaps"), F.sum("gaps") * F.sum("complete")
    )
    return dict(cumulative.groupBy("scorer").agg(auc).collect())
