"""Run numpy code inside Spark tasks, on batches of a bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import tillbook
from tillbook.llm.arrays import lengths_to_offsets, run_starts
from tillbook.session import temporary_settings
from tillbook.sources import folders
from tillbook.sources.scratch import ScratchDir, new_scratch_path

Columns = Mapping[str, object]

# Intermediate arrays use roughly 20 times as much memory as the batch itself.
BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(2 * BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so executors can import it without installing it."""
    if spark.sparkContext in _SHIPPED:
        return
    package = Path(tillbook.__file__).parent
    zip_buffer = io.BytesIO()
    if package.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in package.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package.parent).as_posix(), file.read_bytes()
                )
        path = folders.qualify_path(
            spark, f"{new_scratch_path(spark, package.name)}.zip"
        )
        folders.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _SHIPPED.add(spark.sparkContext)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield scratch space for intermediate tables, deleting shuffle files after each step."""
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), ScratchDir(
        spark
    ) as scratch:
        yield scratch


def split_batch(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``batch_bytes`` bytes."""
    row_bytes = np.full(batch.num_rows, 64, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += np.asarray(pc.binary_length(column).fill_null(0))
        elif pa.types.is_list(column.type):
            row_bytes += 8 * np.asarray(
                pc.list_value_length(column).fill_null(0), np.int64
            )
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(row_bytes)[:-1] // batch_bytes)
    )
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel``, which returns the output columns, to each size-limited batch of ``df``."""
    return flat_map_batches(df, lambda batch: [kernel(batch)], schema, batch_bytes)


def flat_map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but ``kernel`` can yield several output batches per input batch."""
    prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, batch_bytes):
                yield from (
                    pa.RecordBatch.from_pydict(cols, output_schema)
                    for cols in kernel(chunk)
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], np.ndarray], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a ``kernel`` that returns one number per text in a small batch."""
    prepare_session(spark)

    def run(texts: pa.Array) -> pa.Array:
        chunks = split_batch(pa.record_batch([texts], ["text"]))
        return pa.array(np.concatenate([kernel(chunk["text"]) for chunk in chunks]))

    return arrow_udf(run, result_type)


def score_texts(
    texts: DataFrame, kernel: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Score each row's ``text`` with ``kernel`` and return ``doc_id`` and ``score``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": kernel(batch["text"])}

    return map_batches(texts, score_batch, "doc_id long, score double")
