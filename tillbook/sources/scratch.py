"""Intermediate tables in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import UNSORTED_WRITES, temporary_settings
from tillbook.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_JOB_SCRATCH: ContextVar[ScratchDir | None] = ContextVar("job_scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table, deleted only by an enclosing :func:`job_scratch`.

    Use this for a result that is read later, or for a join side that derives from a large table
    but is usually small. Spark then knows its size at planning time and can broadcast it if it
    fits; adaptive query execution would find out only after shuffling the other side.
    """
    return (_JOB_SCRATCH.get() or ScratchDir(rows.sparkSession)).save(rows)


def materialize_partitioned(rows: DataFrame, flag_column: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``flag_column`` to allow partition pruning."""
    scratch = _JOB_SCRATCH.get() or ScratchDir(rows.sparkSession)
    with temporary_settings(rows.sparkSession, UNSORTED_WRITES):
        return scratch.save(rows, partition_by=flag_column)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block.

    The block must not return a DataFrame that depends on that data.
    """
    with ScratchDir(spark) as scratch:
        token = _JOB_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _JOB_SCRATCH.reset(token)


class ScratchDir:
    """A unique directory for intermediate data that a job reads more than once.

    It is located in the checkpoint directory, or next to ``beside`` when its files will be moved to
    that path. As a context manager, it deletes its own directory, and nothing else, on exit.
    """

    def __init__(self, spark: SparkSession, beside: str | None = None) -> None:
        self._spark = spark
        self.folder = (
            f"{beside or get_checkpoint_dir(spark) + '/scratch'}-{uuid.uuid4().hex}"
        )

    def save(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating their lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = folders.get_fs_and_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)
