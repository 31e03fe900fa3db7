"""File system utilities for any storage Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat_ws,
    count,
    lit,
    unix_micros,
    xxhash64,
)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories matching a glob, sorted by path."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths of the files and directories matching a glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` rather than overwrite the target."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_files(
    spark: SparkSession, paths: Sequence[str], name_filter: str = "*"
) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of each file visible to Spark."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=name_filter)
    return reader.format("binaryFile").load(list(paths)).drop("content")


class Fingerprint(NamedTuple):
    """A digest of a set of files, and their latest modification time in microseconds."""

    digest: str
    newest: int


def fingerprint(
    spark: SparkSession, paths: Sequence[str], until: int | None = None
) -> Fingerprint:
    """Hash the names, sizes and modification times of files under ``paths`` without opening them.

    Files modified after ``until`` and nonexistent paths are ignored.
    """
    if not (paths := [path for path in paths if matching_names(spark, path)]):
        return Fingerprint("0", 0)
    files_df = list_files(spark, paths)
    mtime = unix_micros("modificationTime")
    if until is not None:
        files_df = files_df.filter(mtime <= until)
    digest = concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*files_df.columns))))
    return Fingerprint(*files_df.agg(digest, coalesce(F.max(mtime), lit(0))).first())
