"""Sample sales for the client to audit against receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when, xxhash64

from tillbook.functions.measures import is_flagged, is_incomplete
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import top_n_per_group


def audit_sample(fact: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` sales per store and stratum (flagged, incomplete or other).

    Sales are ranked by a hash of the seed and transaction id, so sampling is uniform within each
    stratum and deterministic regardless of row order or retries.
    """
    stratum = (
        when(is_flagged(), "flagged")
        .when(is_incomplete(), "incomplete")
        .otherwise("other")
    )
    strata_cols = ["store_id", "stratum"]
    sales = fact.select(
        "transaction_id", "txn_date", "store_id", stratum.alias("stratum")
    )
    hash_order = [xxhash64(lit(seed), "transaction_id"), col("transaction_id")]
    sampled = top_n_per_group(sales, strata_cols, hash_order, sample_size, "draw").drop(
        "draw"
    )
    stratum_sizes = sales.groupBy(*strata_cols).agg(count("*").alias("stratum_rows"))
    return skew_safe_join(sampled, stratum_sizes, strata_cols, match_nulls=True)
