"""Classify every exported sales row by pipeline outcome to show what the revenue figures cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillbook.functions.measures import is_flagged, is_incomplete
from tillbook.functions.missing import all_null
from tillbook.operators.cleaning import (
    clean_inventory,
    clean_stores,
    count_duplicates,
    standardize_for_staging,
)
from tillbook.operators.screening import SALE_REJECT_REASONS, validate_staging
from tillbook.quality.duplicates import ledger_counts
from tillbook.schema import REASON, SALES, Layer
from tillbook.sources.scratch import ScratchDir, materialize
from tillbook.sources.sizing import bounded_tasks

_POST_CLEANING_OUTCOMES = (*SALE_REJECT_REASONS, "flagged", "incomplete", "usable")


def sales_funnel(raw: Layer) -> DataFrame:
    """Return the ``row_count`` and share of the export for each ``outcome``, in pipeline order.

    Each row is counted at the first step that excludes it: cleaning, model validation, or the
    reports' usable-sales filter. The counts therefore sum to the export's row count.
    """
    deduplicated = count_duplicates(raw.sales).withColumn(
        "is_blank", all_null(SALES.raw_columns)
    )
    exclusion_reason = when(is_flagged(), "flagged").when(is_incomplete(), "incomplete")
    outcome = when(~col("is_blank"), coalesce(REASON, exclusion_reason, lit("usable")))
    cleaning_counts = ledger_counts(col("is_blank"))
    counts = {
        "blank": cleaning_counts["blank_rows"],
        "duplicate": cleaning_counts["duplicate_rows"],
    }
    counts |= {
        name: count_if(col("outcome") == name) for name in _POST_CLEANING_OUTCOMES
    }
    steps = [
        struct(
            lit(step),
            lit(name),
            row_count,
            try_divide(row_count, cleaning_counts["raw_rows"]),
        )
        for step, (name, row_count) in enumerate(counts.items(), start=1)
    ]
    with ScratchDir(raw.sales.sparkSession) as scratch:
        with bounded_tasks(raw.sales):
            sales = scratch.save(standardize_for_staging(deduplicated))
        staging = Layer(clean_stores(raw.stores), clean_inventory(raw.products), sales)
        classified = validate_staging(staging).sales.withColumn("outcome", outcome)
        funnel = classified.agg(array(*steps).alias("steps"))
        columns = ("step", "outcome", "row_count", "share_of_export")
        return materialize(funnel.select(inline("steps").alias(*columns)))
