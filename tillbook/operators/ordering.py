"""Sorting, ranking and medians that never send a whole table or a skewed group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tillbook.operators.counting import value_counts
from tillbook.sources.scratch import ScratchDir, materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# A positive decimal(10,2) spans 100,000 buckets of this width, each with 100,000 possible values.
_PRICE_BUCKET_WIDTH = 1000


def order_report(
    df: DataFrame, order_by: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort a report, breaking ties deterministically so that runs can be compared."""
    return df.orderBy(order_by, *tiebreakers)


def number_rows(df: DataFrame, order_by: Sequence[Column], alias: str) -> DataFrame:
    """Number all rows from 1 in the total order ``order_by``, without a single-partition window.

    Rows are sorted into range partitions and materialized with their offset within the partition.
    Only one row count per partition is collected, to convert those offsets to global row numbers.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(alias, monotonically_increasing_id())
    )
    partition_id = shiftright(alias, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_offset = col(alias).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return indexed_df.withColumn(
        alias, get(lit(list(partition_starts)), partition_id) + row_offset
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    amount_column: str,
    alias: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute the inclusive cumulative sum of an integer column in the total order ``order_by``.

    Rows are range-partitioned, stored in ``scratch`` and summed in parallel. Only one total per
    partition is collected, to offset the sums of the partitions that follow.
    """
    partitioned_df = scratch.save(
        df.repartitionByRange(*order_by).withColumn(alias, spark_partition_id())
    )
    partition_totals = dict(
        partitioned_df.groupBy(alias).agg(F.sum(amount_column)).collect()
    )
    preceding_totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    offsets = from_json(
        lit(str(list(accumulate(preceding_totals, initial=0)))), "array<bigint>"
    )
    running_window = (
        Window.partitionBy(alias)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        alias, get(offsets, alias) + F.sum(amount_column).over(running_window)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    alias: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 as ``alias``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so a skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(alias, row_number).filter(col(alias) <= limit)


def lower_median_price(
    df: DataFrame, key: str, price_column: str, alias: str
) -> DataFrame:
    """Compute the exact lower median of each key's non-null prices: the value at rank ceil(n/2).

    Finds the price bucket that contains the median, then the price within that bucket. Both steps
    work on aggregated counts, so window size is bounded regardless of how many sales a key has.
    """
    bucketed_df = df.withColumn(
        "band", floor(col(price_column).cast("double") / _PRICE_BUCKET_WIDTH)
    )
    median_rank = shiftright(F.sum("sales").over(Window.partitionBy(key)) + 1, 1)
    with ScratchDir(df.sparkSession) as scratch:
        price_counts_df = scratch.save(
            value_counts(bucketed_df, [key, "band", price_column], "sales")
        )
        bucket_counts_df = price_counts_df.groupBy(key, "band").agg(
            F.sum("sales").alias("sales")
        )
        median_bucket_df = _find_target_bucket(
            bucket_counts_df.withColumn("target", median_rank), [key], "band"
        )
        median_df = _find_target_bucket(
            price_counts_df.join(median_bucket_df, [key, "band"]),
            [key, "band"],
            price_column,
        )
        return materialize(median_df.select(key, col(price_column).alias(alias)))


def _find_target_bucket(
    counts_df: DataFrame, keys: Sequence[str], bucket_column: str
) -> DataFrame:
    """Find the bucket containing each group's ``target``-th sale, and its rank in that bucket."""
    preceding_count = F.sum("sales").over(
        Window.partitionBy(*keys).orderBy(bucket_column)
    ) - col("sales")
    relative_ranks_df = counts_df.withColumn("target", col("target") - preceding_count)
    return relative_ranks_df.filter(col("target").between(1, col("sales"))).select(
        *keys, bucket_column, "target"
    )
