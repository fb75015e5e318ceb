"""Manage the memory that Python workers retain between tasks.

Spark reuses workers, and their memory counts against the executor even while they are idle. Without
cleanup, workers in a multi-stage job would retain every stage's tables and largest working arrays.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, reflect

_caches = []


def kept_while_used(build: Callable) -> Callable:
    """Cache the latest result of ``build``, evicting it when a task finishes without using it."""
    cached_fn = lru_cache(maxsize=1)(build)
    _caches.append(cached_fn)
    return cached_fn


@contextmanager
def task_memory() -> Iterator[None]:
    """Wrap a task, clearing the caches it did not use and releasing free memory on exit."""
    # Share one allocator so NumPy and Arrow can reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    initial_stats = {cached_fn: cached_fn.cache_info() for cached_fn in _caches}
    try:
        yield
    finally:
        for cached_fn, stats in initial_stats.items():
            if stats.currsize and cached_fn.cache_info() == stats:
                cached_fn.cache_clear()
                gc.collect()
        _release_free_memory()


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on idle executors to return unused JVM heap to the OS.

    Otherwise the JVM stays at its peak heap size, leaving less memory for Python workers.
    """
    num_slots = spark.sparkContext.defaultParallelism
    gc_call = reflect(lit("java.lang.System"), lit("gc"))
    spark.range(num_slots, numPartitions=num_slots).select(gc_call).collect()


def _release_free_memory() -> None:
    """Return freed memory to the OS with ``malloc_trim``, since glibc otherwise retains it."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
