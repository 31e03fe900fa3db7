"""Single-pass row counts and basic data profiling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillbook.functions.dates import DATE_FORMATS, DateFormat, parse_dates
from tillbook.functions.measures import total_count
from tillbook.operators.frames import alias_columns, union_all, with_totals


class CountMismatch(RuntimeError):
    """Raised when rows are lost or duplicated between a source and its stored output."""


def row_count(rows: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return rows.agg(count("*").alias(alias))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``table_name, row_count`` row per table, including empty tables."""
    return union_all(
        row_count(df).select(lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    )


def count_tables(**tables: DataFrame) -> dict[str, int]:
    """Collect the row counts of several tables in one job."""
    return dict(table_row_counts(tables).collect())


def value_counts(
    rows: DataFrame, columns: Sequence[str], alias: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct combination of values in ``columns``."""
    return rows.groupBy(*columns).agg(count("*").alias(alias))


def count_outcomes(rows: DataFrame, column: str) -> Counter[str]:
    """Collect row counts by a low-cardinality status column that the pipeline assigned."""
    return Counter(dict(value_counts(rows, [column]).collect()))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``metrics`` during the returned DataFrame's next action.

    There must be no shuffle between this call and the action: Spark counts retried tasks exactly
    once only in a job's final stage.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def null_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, returning one ``column_name, missing_rows`` row per column."""
    null_counts_df = rows.agg(*(count_if(isnull(name)).alias(name) for name in columns))
    return null_counts_df.unpivot([], list(columns), "column_name", "missing_rows")


def count_unparsed_dates(
    rows: DataFrame, column: str, formats: Sequence[DateFormat] = DATE_FORMATS
) -> DataFrame:
    """Count the rows with a missing or unparseable date. Each distinct string is parsed once."""
    unparsed_count = when(parse_dates(col(column), formats).isNull(), col("row_count"))
    return value_counts(rows, [column]).agg(
        total_count(unparsed_count).alias("unparsed_dates")
    )


def date_range(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if there are no dates."""
    return rows.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"))


def reconcile_counts(checks: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return the expected and actual row counts of each named pair, and whether they match."""
    counts_df = union_all(
        with_totals(
            row_count(expected_df, "expected_rows"), row_count(actual_df, "actual_rows")
        ).select(lit(name).alias("check_name"), "*")
        for name, (expected_df, actual_df) in checks.items()
    )
    return counts_df.withColumn("balanced", col("expected_rows") == col("actual_rows"))


def require_balance(subject: str, source_rows: int, **stored_counts: int) -> None:
    """Raise :class:`CountMismatch` unless the stored counts sum to ``source_rows``."""
    if source_rows != sum(stored_counts.values()):
        raise CountMismatch(
            f"{subject}: {source_rows} source rows, but stored {stored_counts}"
        )
