"""Load a delivery of possibly malformed sales files into staging and audit every record.

Bad input data never fails the job, but a failed reconciliation does: each file's outcome counts
must sum to its source line count, which is computed independently of the parser.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from tillbook.functions.measures import total_count
from tillbook.functions.missing import all_null
from tillbook.operators.cleaning import standardize_for_staging
from tillbook.operators.counting import CountMismatch, observe_metrics
from tillbook.operators.frames import create_single_row_df
from tillbook.operators.joins import skew_safe_join
from tillbook.plans.staging import load_clean_files
from tillbook.schema import REASON, SALES
from tillbook.session import run_concurrently
from tillbook.sources import csv_files, folders
from tillbook.sources.lines import is_record, parse_export_lines, read_lines
from tillbook.sources.records import CsvFiles
from tillbook.sources.scratch import job_scratch, materialize
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Matches .csv and .txt (case-insensitive), with an optional compression suffix.
_READABLE_FILES_GLOB = (
    f"*.{{[cC][sS][vV],[tT][xX][tT]}}{{,{','.join(csv_files.COMPRESSIONS)}}}"
)
_LINE_KEY = ("file_id", "line_no")


def stage_sales_delivery(warehouse: Warehouse, delivery_dir: str) -> DataFrame:
    """Clean the sales files in ``delivery_dir`` and overwrite staged sales with the valid rows.

    File ids follow path order unless a ``file_id=`` directory sets them. Returns the audit table
    ``delivery_records``, with each record's ``outcome`` (``bad_header``, ``malformed``, ``blank``,
    ``duplicate`` of an earlier record, or ``staged``), a ``padded`` flag for short records, and
    its staged values. ``delivery_ledger`` holds the counts per file. Also writes the quarantine
    tables ``rejected_delivery_lines`` and ``unread_delivery_files``.

    Raises :class:`CountMismatch` and leaves staging unchanged if the counts don't reconcile.
    """
    spark = warehouse.spark
    with job_scratch(spark):
        source_files, lines = run_concurrently(
            spark,
            lambda: CsvFiles(
                spark, delivery_dir, SALES, name_filter=_READABLE_FILES_GLOB
            ).files,
            lambda: materialize(_read_parsed_lines(spark, delivery_dir)),
        )
        rejected_lines = lines.filter(isnotnull(REASON)).select(
            "file_path", *_LINE_KEY, REASON, "line_text"
        )
        records, *_ = run_concurrently(
            spark,
            lambda: warehouse.audit(
                "delivery_records", _classify_records(lines.filter("is_record"))
            ),
            lambda: warehouse.quarantine("rejected_delivery_lines", rejected_lines),
            lambda: _quarantine_unread_files(warehouse, delivery_dir),
        )
    staged = records.filter(col("outcome") == "staged")
    expected_count, _ = run_concurrently(
        spark,
        lambda: _write_ledger(warehouse, source_files, records),
        lambda: csv_files.write_clean_csv(staged, warehouse.clean_dir, SALES),
    )
    load_clean_files(
        warehouse,
        csv_files.clean_path(warehouse.clean_dir, SALES),
        SALES,
        expected_count,
    )
    return records.drop("file_path")


def _read_parsed_lines(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Parse all lines into raw columns, keeping ``line_text`` only for rejected lines."""
    path_file_id = regexp_extract("file_path", r"/file_id=(-?\d+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    lines = read_lines(spark, delivery_dir, _READABLE_FILES_GLOB).withColumns(
        {
            "file_id": coalesce(path_file_id, "file_id"),
            "line_no": col("line_no").cast("int"),
        }
    )
    parsed = parse_export_lines(lines, pad_short=True).withColumn(
        "is_record", is_record()
    )
    rejected_text = when(isnotnull(REASON), col("line_text"))
    return parsed.withColumn("line_text", rejected_text).replace(
        "invalid_header", "bad_header", REASON
    )


def _classify_records(records: DataFrame) -> DataFrame:
    """Assign each record an outcome. Duplicates are detected with an aggregate, not a window."""
    position = struct(*_LINE_KEY)
    is_blank = all_null(SALES.raw_columns)
    grouped = records.filter(~is_blank).groupBy(*SALES.raw_columns)
    occurrences = grouped.agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicates = occurrences.filter("copies > 1")
    joined = skew_safe_join(
        records, duplicates, SALES.raw_columns, "left", match_nulls=True
    )
    parsed_outcome = (
        when(is_blank, "blank")
        .when(position > col("first"), "duplicate")
        .otherwise("staged")
    )
    classified = standardize_for_staging(
        joined.withColumn("outcome", coalesce(REASON, parsed_outcome))
    )
    is_staged = col("outcome") == "staged"
    staged_columns = (when(is_staged, col(name)).alias(name) for name in SALES.columns)
    return classified.select(
        "file_path", *_LINE_KEY, "outcome", "padded", *staged_columns
    )


def _write_ledger(
    warehouse: Warehouse, source_files: DataFrame, records: DataFrame
) -> int:
    """Write and reconcile the per-file counts, and return the number of rows to stage."""
    outcome = col("outcome")
    count_conditions = {
        "quarantined_rows": outcome.isin("bad_header", "malformed"),
        **{
            f"{name}_rows": outcome == name for name in ("blank", "duplicate", "staged")
        },
    }
    combined = source_files.unionByName(records, allowMissingColumns=True)
    ledger, metrics = observe_metrics(
        combined.groupBy("file_path").agg(
            total_count("source_lines").alias("source_rows"),
            count_if("padded").alias("padded_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        ),
        staged=total_count("staged_rows"),
        unbalanced=count_if(col("source_rows") != sum(map(col, count_conditions))),
    )
    warehouse.audit("delivery_ledger", ledger)
    if unbalanced_count := metrics.get["unbalanced"]:
        raise CountMismatch(
            f"{unbalanced_count} files of the delivery_ledger don't add up to their lines"
        )
    return metrics.get["staged"]


def _quarantine_unread_files(warehouse: Warehouse, delivery_dir: str) -> None:
    spark = warehouse.spark
    visible_files, readable_files = (
        folders.list_files(spark, [delivery_dir], glob)
        for glob in ("*", _READABLE_FILES_GLOB)
    )
    hidden_paths = explode(
        lit(csv_files.list_hidden_files(spark, delivery_dir)).cast("array<string>")
    )
    unread_files = (
        visible_files.join(readable_files, "path", "left_anti")
        .select("path")
        .union(create_single_row_df(spark, path=hidden_paths))
    )
    if count := warehouse.quarantine("unread_delivery_files", unread_files).count():
        log.warning(
            "%d delivered files were not read; see unread_delivery_files", count
        )
