"""Create, reload, append to and patch catalog tables. Types are enforced; keys are not."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when
from pyspark.sql.types import StructField

from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import skew_safe_join
from tillbook.schema import REASON, Entity, Field
from tillbook.sources import folders
from tillbook.sources.scratch import ScratchDir, materialize


def create_tables(
    spark: SparkSession, database: str, location: str, tables: Mapping[str, Entity]
) -> None:
    """Create the database and one typed Parquet table per entry, if they don't exist.

    The tables are external, so a session without a metastore can re-register the existing data
    by repeating this call.
    """
    # Unlike the readers, the catalog resolves relative paths against its own directory.
    location = folders.qualify_path(spark, location)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": database, "path": location},
    )
    for name, entity in tables.items():
        columns = ", ".join(_column_definition(field) for field in entity.fields)
        _finish_reload(spark, f"{location}/{name}")
        folders.make_folder(spark, f"{location}/{name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) "
            "USING parquet LOCATION :path",
            args={"name": f"{database}.{name}", "path": f"{location}/{name}"},
        )


class PendingReload(NamedTuple):
    """Written but unpublished rows for a table, with a callback to publish the accepted ones."""

    accepted: DataFrame
    rejected: DataFrame
    publish: Callable[[], None]


@contextmanager
def drafted_reload(rows: DataFrame, table: str) -> Iterator[PendingReload]:
    """Write rows to a scratch directory next to the table, for validation before publishing.

    A single pass separates accepted rows from rejected ones, which have a ``reason``. Columns are
    matched by name, and missing ones use their default. Rejected rows also retain columns not in
    the table schema. Publishing moves the previous data to a sibling directory.
    """
    spark = rows.sparkSession
    location = _get_table_location(spark, table)
    schema = spark.table(table).schema
    is_rejected = isnotnull(REASON) if REASON in rows.columns else lit(False)
    extra_cols = {
        name: when(is_rejected, col(name)) for name in rows.drop(*schema.names).columns
    }
    output_df = rows.select(
        *(_cast_or_default(rows, field) for field in schema), *alias_columns(extra_cols)
    )
    with ScratchDir(spark, beside=location) as scratch:
        output_df.withColumn("failed", is_rejected).write.parquet(
            scratch.folder, partitionBy="failed"
        )
        partition_dirs = [
            f"{scratch.folder}/failed={value}" for value in ("false", "true")
        ]
        for partition_dir in partition_dirs:
            folders.make_folder(spark, partition_dir)
        accepted_df, rejected_df = map(
            spark.read.schema(output_df.schema).parquet, partition_dirs
        )

        def publish() -> None:
            folders.move(spark, partition_dirs[0], f"{location}.ready")
            _finish_reload(spark, location)
            spark.catalog.refreshTable(table)

        yield PendingReload(
            accepted_df.select(*schema.names), rejected_df.select(*extra_cols), publish
        )


def reload_table(rows: DataFrame, table: str) -> None:
    """Overwrite a table once the new data is fully written. A failure preserves the old data."""
    with drafted_reload(rows, table) as reload:
        reload.publish()


def append_to_table(rows: DataFrame, table: str) -> None:
    """Append rows as new files. Columns are matched by name; missing ones use their default."""
    statement = "INSERT INTO TABLE IDENTIFIER(:table) BY NAME SELECT * FROM {rows}"
    rows.sparkSession.sql(statement, args={"table": table}, rows=rows)


def insert_missing_rows(
    table: str, patch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert and return the rows of ``patch_df`` whose key is not already in the table.

    Rows with a null key are skipped, since they can't be matched against existing rows. This
    makes the call idempotent: reapplying the same patch inserts nothing.
    """
    existing_keys_df = patch_df.sparkSession.table(table).select(*keys).distinct()
    missing_df = materialize(
        skew_safe_join(
            patch_df.dropna(subset=list(keys)), existing_keys_df, keys, "left_anti"
        )
    )
    if not missing_df.isEmpty():
        append_to_table(missing_df, table)
    return missing_df


def _column_definition(field: Field) -> str:
    default = f" DEFAULT {field.default}" if field.default else ""
    return f"{field.name} {field.dtype}{default}"


def _cast_or_default(rows: DataFrame, field: StructField) -> Column:
    default = expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
    value = col(field.name) if field.name in rows.columns else default
    return value.cast(field.dataType).alias(field.name)


def _get_table_location(spark: SparkSession, table: str) -> str:
    metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table)", args={"table": table}
    ).collect()
    return next(value for name, value, _ in reversed(metadata) if name == "Location")


def _finish_reload(spark: SparkSession, location: str) -> None:
    """Swap in fully written data. Also recovers a reload interrupted between the two renames."""
    if folders.exists(spark, ready_path := f"{location}.ready"):
        if folders.exists(spark, location):
            folders.move(spark, location, f"{location}.former-{uuid.uuid4().hex}")
        folders.move(spark, ready_path, location)
