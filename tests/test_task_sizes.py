"""Test that jobs grouping entire rows scale task count, not task size, with their input."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.readwriter import DataFrameWriter

from tests.support import make_session
from tillbook.quality.funnel import sales_funnel
from tillbook.schema import SALES
from tillbook.session import SHUFFLE_PARTITIONS
from tillbook.sources import sizing

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def raw(spark, tmp_path, monkeypatch) -> DataFrame:
    """Return 20,000 synthetic sales plus 100 duplicates, from one file sized for ten tasks."""
    key_col = F.hex(xxhash64(col("id") % 20_000)).alias(SALES.key)
    constant_cols = (lit("1").alias(name) for name in SALES.raw_columns[1:])
    df = spark.range(20_100, numPartitions=1).select(key_col, *constant_cols)
    df.write.option("parquet.block.size", 8192).parquet(str(tmp_path / "raw sales"))
    (parquet_file,) = tmp_path.glob("raw sales/*.parquet")
    monkeypatch.setattr(sizing, "TASK_BYTES", parquet_file.stat().st_size // 10 + 1)
    return make_session(spark, {SHUFFLE_PARTITIONS: "2"}).read.parquet(
        str(parquet_file)
    )


@pytest.fixture
def tasks(raw, monkeypatch) -> list[tuple[int, int]]:
    """Record the raw sales input partition count and the shuffle partition count at each write."""
    partition_counts = []

    def spy_on(write):
        def record_and_write(*args, **kwargs):
            input_partitions = raw.select("*").rdd.getNumPartitions()
            partition_counts.append(
                (input_partitions, int(raw.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
            )
            write(*args, **kwargs)

        return record_and_write

    for name in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return partition_counts


def test_bounded_tasks_preserves_session_config_for_smaller_tasks(raw):
    overrides = {MAX_PARTITION_BYTES_KEY: "2KB", SHUFFLE_PARTITIONS: "50"}
    conf = raw.sparkSession.conf
    for key, value in overrides.items():
        conf.set(key, value)
    with sizing.bounded_tasks(raw):
        assert [conf.get(key) for key in overrides] == ["2048", "50"]
