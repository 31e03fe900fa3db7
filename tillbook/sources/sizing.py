"""Task sizing for jobs that group by entire rows.

Nearly every row is its own group, so a task holds its whole input in memory, at roughly twenty
times its Parquet size. With Spark's default split size that is gigabytes. These settings give a
larger input more tasks rather than larger ones, on both sides of the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from tillbook.session import SHUFFLE_PARTITIONS, temporary_settings
from tillbook.sources import folders

# Parquet input per task: about a million sales rows.
TASK_BYTES = 16 << 20
# Approximate ratio of plain text size to Parquet size for the same rows.
_TEXT_SIZE_RATIO = 6
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily set the split size and shuffle partition count to bound task size for ``rows``.

    The action must run inside the block. A session that already has smaller splits or more
    partitions keeps them. Spark can't split a Parquet row group or a gzipped file.
    """
    spark = rows.sparkSession
    text_bytes, compressed_bytes = _get_input_bytes(rows)
    num_tasks = math.ceil(
        (text_bytes / _TEXT_SIZE_RATIO + compressed_bytes) / TASK_BYTES
    )
    settings = get_split_size_conf(spark, text=not compressed_bytes)
    partitions_key = (
        _INITIAL_PARTITION_NUM_KEY
        if spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        else SHUFFLE_PARTITIONS
    )
    if num_tasks > int(spark.conf.get(partitions_key)):
        settings[partitions_key] = str(num_tasks)
    with temporary_settings(spark, settings):
        yield


def get_split_size_conf(spark: SparkSession, text: bool = False) -> dict[str, str]:
    """Return the config that caps the input split size for Parquet or plain ``text`` files."""
    split_bytes = TASK_BYTES * _TEXT_SIZE_RATIO if text else TASK_BYTES
    return {
        _MAX_PARTITION_BYTES_KEY: str(min(split_bytes, _get_max_partition_bytes(spark)))
    }


def _get_input_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the total bytes of a DataFrame's plain CSV input files and of its other files."""
    if not (
        paths := [folders.escape_glob(unquote(path)) for path in rows.inputFiles()]
    ):
        return 0, 0
    is_text = lower("path").endswith(".csv")
    sizes = (F.sum(when(condition, col("length"))) for condition in (is_text, ~is_text))
    text_bytes, compressed_bytes = (
        folders.list_files(rows.sparkSession, paths).agg(*sizes).first()
    )
    return text_bytes or 0, compressed_bytes or 0


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Parse the session's split size, such as ``5000``, ``16m`` or ``128MB``, into bytes."""
    size = spark.conf.get(_MAX_PARTITION_BYTES_KEY).strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
