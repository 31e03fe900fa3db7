"""Read CSV files as numbered lines, so that each rejected line can be traced to its source file.

Line 1 of a file is its header. Every other non-empty line is a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split_part,
    when,
)

from tillbook.functions.csv_fields import header_positions
from tillbook.operators.cleaning import nullify_missing
from tillbook.operators.frames import evaluate_once, union_all
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.loading import parse_raw_records, parse_typed_records
from tillbook.operators.ordering import number_rows
from tillbook.operators.screening import accepted, rejected
from tillbook.schema import ENTITIES, REASON, SALES, Entity
from tillbook.sources.csv_files import clean_path
from tillbook.sources.scratch import ScratchDir, materialize


def read_lines(
    spark: SparkSession, path: str | list[str], name_filter: str = "*"
) -> DataFrame:
    """Read text files as ``file_id, file_path, line_no, received_at, line_text``.

    File IDs are assigned in path order, and ``received_at`` is the file's modification time. Large
    files are still read in parallel blocks: a line's number is its position within its block plus
    the line count of the preceding blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(
            path, recursiveFileLookup=True, pathGlobFilter=name_filter
        ).select(
            *(f"_metadata.{name}" for name in block_keys),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("received_at"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.min("place").alias("start")
    )
    files = number_rows(
        blocks.select("file_path").distinct(), [col("file_path")], "file_id"
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = blocks.join(files, "file_path").select(
        *block_keys,
        "file_id",
        (running_total - col("lines") - col("start") + 1).alias("offset"),
    )
    line_no = (col("place") + col("offset")).alias("line_no")
    return skew_safe_join(lines, offsets, block_keys).select(
        "file_id", "file_path", line_no, "received_at", "line_text"
    )


def read_load_lines(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Read the lines of all clean files, deriving ``target_table`` from the parent directory."""
    paths = {entity.staging_table: clean_path(clean_dir, entity) for entity in ENTITIES}
    parent_dir = split_part("file_path", lit("/"), lit(-2))
    targets = (
        when(parent_dir == path.rpartition("/")[2], name)
        for name, path in paths.items()
    )
    return read_lines(spark, list(paths.values())).withColumn(
        "target_table", coalesce(*targets)
    )


def is_record() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (col("line_no") != 1) & (col("line_text") != "")


def parse_export_lines(
    lines: DataFrame,
    entity: Entity = SALES,
    scratch: ScratchDir | None = None,
    pad_short: bool = False,
) -> DataFrame:
    """Parse raw export lines into string columns, mapped by each file's own header.

    Keeps every line and adds the entity's raw columns, with missing values as null, plus:

    ``header_status``  ``standard`` or ``reordered`` if line 1 lists exactly the entity's
                       columns, otherwise ``invalid``
    ``malformed``      the line has invalid quoting or the wrong number of fields
    ``padded``         the line has too few fields, and ``pad_short`` padded it with nulls
    ``reason``         ``invalid_header`` or ``malformed``; such lines have no field values

    The headers are materialized first, in ``scratch`` if given, so they can be broadcast. This
    avoids shuffling the lines unless there are very many files.
    """
    headers = (scratch.save if scratch else materialize)(_valid_headers(lines, entity))
    joined_df = skew_safe_join(lines, headers, "file_id", "left").fillna(
        {"header_status": "invalid"}
    )
    parsed_df = parse_raw_records(joined_df, entity, pad_short)
    return nullify_missing(parsed_df, columns=entity.raw_columns)


def validate_export_lines(lines: DataFrame, entity: Entity = SALES) -> DataFrame:
    """Return the parsed records, plus all remaining lines of files with an invalid header."""
    has_invalid_header = col(REASON) == "invalid_header"
    return parse_export_lines(lines, entity).filter(is_record() | has_invalid_header)


def parse_load_records(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse the records targeting the entity's staging table into typed columns, by position."""
    records = lines.filter(is_record() & (col("target_table") == entity.staging_table))
    return parse_typed_records(records, entity)


def loadable_rows(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's valid staging rows from clean file lines, including duplicates."""
    return accepted(parse_load_records(lines, entity)).select(*entity.columns)


def unloadable_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's rejected records, with ``reason`` and ``column_name``."""
    return _to_quarantine_rows(rejected(parse_load_records(lines, entity)), lines)


def rejected_load_lines(lines: DataFrame) -> DataFrame:
    """Return all rejected records, with the reason and, for a bad value, its column.

    The reason is the first that applies of ``unknown_target``, ``malformed`` and ``bad_value``.
    """
    rejected_dfs = [unloadable_lines(lines, entity) for entity in ENTITIES]
    return union_all([unknown_target_lines(lines), *rejected_dfs])


def unknown_target_lines(lines: DataFrame) -> DataFrame:
    """Return records with an unknown target table, in the :func:`rejected_load_lines` schema."""
    is_known_target = col("target_table").isin(
        *(entity.staging_table for entity in ENTITIES)
    )
    unmatched_df = lines.filter(is_record() & ~is_known_target).withColumns(
        {REASON: lit("unknown_target"), "column_name": lit(None).cast("string")}
    )
    return _to_quarantine_rows(unmatched_df, lines)


def _to_quarantine_rows(rejected_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Select the quarantine columns: source metadata, reason, failing column and line text."""
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    return rejected_df.select(*metadata_columns, REASON, "column_name", "line_text")


def write_files(lines: DataFrame, output_dir: str) -> None:
    """Write numbered lines unchanged to a new directory, one file per ``file_id=`` partition.

    Gaps in the numbering are filled with empty lines to preserve the original line numbers.
    """
    prev_line_no = lag("line_no", 1, 0).over(
        Window.partitionBy("file_id").orderBy("line_no")
    )
    filled_df = lines.withColumn("previous", prev_line_no).withColumn(
        "place", explode(sequence(col("previous") + 1, "line_no"))
    )
    text = when(col("place") == col("line_no"), col("line_text")).otherwise("")
    sorted_df = filled_df.sortWithinPartitions("file_id", "place").select(
        "file_id", text.alias("text")
    )
    sorted_df.write.partitionBy("file_id").option("maxRecordsPerFile", 0).text(
        output_dir
    )


def _valid_headers(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the header status and column positions for each file with a valid header."""
    expected = [field.header for field in entity.raw_fields]
    positions = header_positions(col("line_text"), expected)
    headers = evaluate_once(lines.filter(col("line_no") == 1), positions=positions)
    in_order = col("positions") == sort_array("positions")
    status = when(in_order, "standard").otherwise("reordered").alias("header_status")
    return headers.filter(isnotnull("positions")).select("file_id", status, "positions")
