"""Detect resent sales, with or without corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.measures import is_usable, line_revenue
from tillbook.operators.cleaning import standardize
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.screening import accepted
from tillbook.schema import SALES
from tillbook.sources.lines import validate_export_lines
from tillbook.sources.scratch import ScratchDir, materialize


def restated_sales(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the staged sales whose values differ from the matching row in the fact table.

    Appends skip these rows, so this check surfaces their corrections. A revenue column is null if
    that version of the sale is not usable.
    """
    revenue = when(is_usable(), line_revenue())
    stored = fact.select(
        SALES.key, struct("*").alias("stored"), revenue.alias("stored_revenue")
    )
    changed_columns = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in SALES.columns[1:]
    ]
    compared = skew_safe_join(staged, stored, SALES.key).select(
        SALES.key,
        concat_ws(",", *changed_columns).alias("changed_columns"),
        "stored_revenue",
        revenue.alias("staged_revenue"),
    )
    return compared.filter(col("changed_columns") != "")


def resent_export_files(export_lines: DataFrame) -> DataFrame:
    """Find the files that resend sales first seen in an earlier file.

    For each pair of files, ``resent_sales`` counts the shared ids and ``corrected_sales`` those
    whose values differ after standardization. Within a file, the last line for each id is used.
    """
    records = standardize(accepted(validate_export_lines(export_lines)), SALES)
    arrival_order = struct(F.max("received_at").alias("received_at"), "file_id")
    latest_sale = max_by(struct(*SALES.raw_columns[1:]), "line_no")
    latest_per_file = records.groupBy(SALES.key, "file_id").agg(
        arrival_order.alias("arrival"), latest_sale.alias("sale")
    )
    with ScratchDir(export_lines.sparkSession) as scratch:
        versions = scratch.save(latest_per_file)
        first_versions = versions.groupBy(SALES.key).agg(
            min_by(struct("file_id", "sale"), "arrival").alias("first"),
            count("*").alias("files"),
        )
        resent = (
            skew_safe_join(versions, first_versions.filter(col("files") > 1), SALES.key)
            .filter(col("file_id") != col("first.file_id"))
            .groupBy("file_id", col("first.file_id").alias("earlier_file_id"))
            .agg(
                count("*").alias("resent_sales"),
                count_if(~col("sale").eqNullSafe(col("first.sale"))).alias(
                    "corrected_sales"
                ),
            )
        )
        return materialize(resent)
