"""Read query inputs from a directory of Parquet tables or CSV exports, or from a warehouse."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schema import (
    MODEL_TABLES,
    RAW_TABLES,
    RULING_SCHEMA,
    SALES,
    STAGING_TABLES,
    Entity,
    Layer,
    SchemaMismatch,
)
from tillbook.session import run_concurrently
from tillbook.sources import folders
from tillbook.sources.csv_files import raw_paths, read_raw_csv, list_unmatched_files
from tillbook.sources.lines import read_lines, read_load_lines
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    **{name: entity.raw_schema for name, entity in RAW_TABLES.items()},
    **{name: entity.schema for name, entity in (STAGING_TABLES | MODEL_TABLES).items()},
    "export_lines": "file_id bigint, line_no int, received_at timestamp_ntz, line_text string",
    "load_lines": "file_id bigint, line_no int, target_table string, line_text string",
    "product_rulings": RULING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's declared columns; raise :class:`SchemaMismatch` if any is missing.

    If there is no Parquet table of that name, raw tables and ``export_lines`` are read from the CSV
    exports in ``data_dir``, and other tables from the warehouse at that path.
    """
    path = table_path(data_dir, name)
    if folders.exists(spark, path):
        return _select_declared_columns(
            spark.read.parquet(path), TABLE_SCHEMAS[name], path
        )
    if entity := RAW_TABLES.get(name):
        return read_raw_csv(spark, _list_csv_paths(spark, data_dir, entity), entity)
    if name == "export_lines":
        return read_lines(spark, _list_csv_paths(spark, data_dir, SALES))
    warehouse = Warehouse(spark, data_dir)
    if name == "load_lines":
        return read_load_lines(spark, warehouse.clean_dir)
    if (df := warehouse.find_table(name)) is None:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` concurrently and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> Layer:
    """Read the three raw tables from ``data_dir``."""
    return Layer(*read_tables(spark, data_dir, *RAW_TABLES))


def read_staging(spark: SparkSession, data_dir: str) -> Layer:
    """Read the three staging tables from ``data_dir``."""
    return Layer(*read_tables(spark, data_dir, *STAGING_TABLES))


def read_model(spark: SparkSession, data_dir: str) -> Layer:
    """Read both dimension tables and the fact table from ``data_dir``."""
    return Layer(*read_tables(spark, data_dir, *MODEL_TABLES))


def _select_declared_columns(df: DataFrame, schema: str, path: str) -> DataFrame:
    expected = StructType.fromDDL(schema)
    actual = {field.simpleString() for field in df.schema}
    if missing := [
        field.simpleString() for field in expected if field.simpleString() not in actual
    ]:
        raise SchemaMismatch(
            f"{path} lacks {', '.join(missing)}; it has {', '.join(sorted(actual))}"
        )
    return df if df.columns == expected.names else df.select(*expected.names)


def _list_csv_paths(spark: SparkSession, raw_dir: str, entity: Entity) -> list[str]:
    paths = raw_paths(spark, raw_dir, entity)
    for unmatched_file in list_unmatched_files(spark, raw_dir):
        log.warning("no export claims %s", unmatched_file)
    return paths
