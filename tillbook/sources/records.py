"""Split CSV files into records, so that a malformed line cannot corrupt other lines.

A first pass only counts each file's lines and captures its header. The count is independent of
field parsing, so a load can be reconciled against it. Like Spark's own file index, the result has
one row per file and is kept on the driver.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_set,
    count_if,
    explode,
    input_file_block_start,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    when,
)

from tillbook.functions.csv_fields import ends_inside_quotes, split_records
from tillbook.operators.joins import skew_safe_join
from tillbook.schema import Entity


class CsvFiles:
    """A set of CSV files for one entity. Line 1 is the header; other non-empty lines are records.

    If ``multiline_field_count`` is set, a quoted field may contain line breaks, provided its record
    is correctly quoted and has that many fields. Any other unclosed quote invalidates only its own
    line. In this mode, a file with an unclosed quote on any line is read whole by a single task.
    All other files are read in blocks.

    ``files`` contains each file's ``file_path``, ``header`` and ``source_lines``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        entity: Entity,
        multiline_field_count: int | None = None,
        name_filter: str = "*",
    ) -> None:
        self._path = path
        self._spark = spark
        self._spanning_fields = multiline_field_count
        self._options = {"recursiveFileLookup": True, "pathGlobFilter": name_filter}
        self._lines = self._texts(wholetext=False)
        self._census = _census(
            self._lines, entity, bool(multiline_field_count)
        ).toArrow()
        self._files = spark.createDataFrame(self._census)
        self.files = self._files.select("file_path", "header", "source_lines")

    @property
    def source_lines(self) -> int:
        """The number of non-empty lines across all files, excluding headers."""
        return pc.sum(self._census["source_lines"], min_count=0).as_py()

    def records(self, **file_columns: Column) -> DataFrame:
        """Return each record's ``file_path`` and ``line_text``, plus any ``file_columns``.

        ``file_columns`` are per-file expressions over ``header``.
        """
        columns = ("file_path", "line_text", *file_columns)
        text = col("line_text")
        files = self._files.withColumns(file_columns)
        lines = skew_safe_join(
            self._lines.filter(text != ""), files.filter("NOT read_whole"), "file_path"
        )
        records = lines.filter(text != col("header")).select(*columns)
        if paths := self._paths("header_may_repeat"):
            # Lines are unnumbered, so every line equal to the header was dropped. Restore all but one.
            header_matches = lines.filter(
                col("file_path").isin(paths) & (text == col("header"))
            )
            copies = explode(array_repeat(text, col("count").cast("int") - 1))
            duplicate_headers = (
                header_matches.groupBy(*columns).count().withColumn("line_text", copies)
            )
            records = records.union(duplicate_headers.select(*columns))
        if paths := self._paths("read_whole"):
            whole_files = self._texts(wholetext=True).filter(
                col("file_path").isin(paths)
            )
            record_text = explode(split_records(text, self._spanning_fields))
            multiline_df = skew_safe_join(
                whole_files.withColumn("line_text", record_text), files, "file_path"
            )
            records = records.union(multiline_df.select(*columns))
        return records

    def _paths(self, flag_column: str) -> list[str]:
        return self._census.filter(self._census[flag_column])["file_path"].to_pylist()

    def _texts(self, wholetext: bool) -> DataFrame:
        text_df = self._spark.read.options(**self._options).text(
            self._path, wholetext=wholetext
        )
        return text_df.select("_metadata.file_path", col("value").alias("line_text"))


def count_record_lines() -> Column:
    """Count the non-empty lines of the record in ``line_text``."""
    text = col("line_text")
    is_multiline = text.contains("\n") | text.contains("\r")
    return when(is_multiline, regexp_count(text, lit(r"[^\r\n]+"))).otherwise(1)


def _census(lines: DataFrame, entity: Entity, multiline: bool) -> DataFrame:
    """Return one row per file with its header, line count and read flags.

    A header can't have duplicates if it is the only line that contains the key column's name.
    """
    text = col("line_text")
    is_first_block = input_file_block_start() == 0
    indexed_df = lines.withColumn(
        "place", when(is_first_block, monotonically_increasing_id())
    )
    header = min_by(text, "place")
    is_header_unique = header.contains(entity.key) & (
        count_if(text.contains(entity.key)) == 1
    )
    # collect_set makes Spark use object hash aggregation for the header instead of sorting lines.
    quote_states = collect_set(lit(multiline) & ends_inside_quotes(text))
    return indexed_df.groupBy("file_path").agg(
        header.alias("header"),
        (count_if(text != "") - (header != "").cast("int")).alias("source_lines"),
        (~is_header_unique).alias("header_may_repeat"),
        array_contains(quote_states, True).alias("read_whole"),
    )
