"""Predict a product's category from its name to help resolve conflicting or missing categories.

The model is a naive Bayes classifier over the words in a name. It is stored as a word-category
table, trained by aggregation and applied with a join, so vocabulary size is not limited. Each word
is weighted by how far its category distribution deviates from chance (chi-square), which
suppresses uninformative words such as pack sizes and most brands.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    lit,
    log1p,
    min_by,
    struct,
    try_divide,
)

from tillbook.functions.text import distinct_words
from tillbook.operators.counting import row_count, value_counts
from tillbook.operators.frames import with_totals
from tillbook.operators.joins import skew_safe_join, flag_key_exists
from tillbook.sources.results import store_table
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudocount added to each word, distributed according to the category priors, so that a word
# seen once can't outweigh a frequent one.
_SMOOTHING = 10.0


def fit_category_model(products: DataFrame) -> DataFrame:
    """Fit a ``word, category, evidence, prior`` table on products with a name and a category.

    ``prior`` is the category's log prior and ``evidence`` is the word's contribution to the score.
    Both are fixed-point integers (scaled by 1e6), so sums and ties don't depend on row order.
    """
    labeled = products.dropna(subset=["product_name", "category"])
    priors = with_totals(
        value_counts(labeled, ["category"]), row_count(labeled, "products")
    ).select("category", (col("row_count") / col("products")).alias("share"))
    counts = skew_safe_join(
        value_counts(_explode_words(labeled), ["word", "category"]), priors, "category"
    )
    counts = with_totals(
        counts, labeled.agg(count_distinct("category").alias("categories"))
    )
    observed = col("row_count")
    share = col("share")
    # Each window partition has at most one row per category, so frequent words don't cause skew.
    by_word = Window.partitionBy("word")
    chi_square = F.sum(observed**2 / share).over(by_word) / F.sum(observed).over(
        by_word
    ) - F.sum(observed).over(by_word)
    weight = greatest(
        1 - try_divide(col("categories") - 1, F.abs(chi_square)), lit(0.0)
    )
    return counts.select(
        "word",
        "category",
        _to_fixed_point(weight * log1p(observed / (_SMOOTHING * share))).alias(
            "evidence"
        ),
        _to_fixed_point(F.log(share)).alias("prior"),
    )


def suggest_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_category`` to ``products``, which must be unique by ``product_id``.

    Candidates are the categories in which at least one word of the name occurred during training.
    Names with only out-of-vocabulary words fall back to the most frequent category.
    """
    scores = (
        skew_safe_join(_explode_words(products), model, "word")
        .groupBy("product_id", "category")
        .agg((F.sum("evidence") + F.max("prior")).alias("score"))
    )
    predictions = scores.groupBy("product_id").agg(
        _argmax_category("score").alias("best")
    )
    fallback = model.agg(_argmax_category("prior").alias("largest"))
    return with_totals(
        skew_safe_join(products, predictions, "product_id", "left"), fallback
    ).select(*products.columns, coalesce("best", "largest").alias("suggested_category"))


def suggest_product_category(
    dim_product: DataFrame, stg_product: DataFrame, model_dir: str
) -> DataFrame:
    """Fit on the dimension, save the model, and suggest a category for each named staged product.

    Logs holdout accuracy on new products with exactly one staged category, which are not part of
    the training data.
    """
    model = store_table(fit_category_model(dim_product), model_dir, "category_model")
    staged = (
        stg_product.groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            count_distinct("category").alias("staged_categories"),
            F.max("category").alias("staged_category"),
        )
        .dropna(subset=["product_id", "product_name"])
    )
    flagged = flag_key_exists(
        suggest_categories(staged, model), dim_product, "product_id", "is_known"
    )
    suggestions = materialize(flagged.withColumn("is_new", ~col("is_known")))
    holdout = suggestions.filter(col("is_new") & (col("staged_categories") == 1))
    correct, total = holdout.agg(
        count_if(col("suggested_category") == col("staged_category")), count("*")
    ).first()
    log.info(
        "suggested categories agree with staging for %d of %d new products",
        correct,
        total,
    )
    return suggestions.select(
        "product_id",
        "product_name",
        "staged_categories",
        "is_new",
        "suggested_category",
    )


def _explode_words(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "word", explode_outer(distinct_words(col("product_name")))
    )


def _argmax_category(score_col: str) -> Column:
    return min_by("category", struct(-col(score_col), "category"))


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * 1e6).cast("bigint")
