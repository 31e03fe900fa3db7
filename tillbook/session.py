"""Create the pipeline's Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Lets a task write accepted and rejected rows to two partitions without sorting them first.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
SETTINGS = {
    # Adaptive execution picks broadcast joins from runtime sizes and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark otherwise records only average block sizes, which hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    **UNSORTED_WRITES,
    # A run spans dozens of Spark jobs, which reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
_SETTINGS_LOCKS: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()
_INNER_LOCKS: ContextVar[Mapping[SparkSession, threading.RLock]] = ContextVar(
    "inner_locks"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session; master, memory and partition counts are left to ``spark-submit``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillbook").config(map=config).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit.

    Blocks on the same session are serialized by a lock. Nested blocks started through
    :func:`run_concurrently` share a separate lock, since the outer block holds its own while
    waiting for them.
    """
    locks = _INNER_LOCKS.get({})
    with locks.get(spark) or _SETTINGS_LOCKS.setdefault(spark, threading.RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        token = _INNER_LOCKS.set({**locks, spark: threading.RLock()})
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            _INNER_LOCKS.reset(token)
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Results are returned in the order of ``actions``. A failure is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
