"""Repartitioning and concurrency helpers that improve core utilisation."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from askalike.runtime.files import Location

Result = TypeVar("Result")

# Target on-disk size, in bytes, of the text that one task tokenises.
TASK_TEXT_SETTING = "spark.askalike.taskTextBytes"
DEFAULT_TASK_TEXT_BYTES = 8 * 1024 * 1024


def spread(df: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores before expensive work, unless ``scan`` already has enough partitions.

    Spark sizes partitions by bytes, which leaves cores idle on small but CPU-intensive inputs.
    ``scan`` defaults to ``df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_partitions < num_cores else df


def partition_texts(texts: DataFrame, key: str, rows_per_word: int = 1) -> DataFrame:
    """Repartition materialised texts by ``key``, with enough partitions to bound the input size per task.

    Spark sizes partitions by shuffle bytes, but text grows about fiftyfold once it is tokenised and grouped.
    """
    spark = texts.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_task = int(
        spark.conf.get(TASK_TEXT_SETTING, str(DEFAULT_TASK_TEXT_BYTES))
    )
    input_bytes = sum(
        Location(spark, unquote(file)).size() for file in texts.inputFiles()
    )
    num_waves = math.ceil(rows_per_word * input_bytes / (bytes_per_task * num_cores))
    return (
        texts.repartition(num_waves * num_cores, key)
        if num_waves > 1
        else texts.repartition(key)
    )


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``step`` on the first call and caches its result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> Result:
        with lock:
            return cached_step()

    return wrapper
