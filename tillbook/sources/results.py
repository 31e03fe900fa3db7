"""Plain Parquet tables for results that a job can always recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
