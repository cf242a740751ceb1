"""Independent Spark jobs started side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def at_once(spark: SparkSession, jobs: dict[str, Callable[[], Any]]) -> dict[str, Future]:
    """Run named jobs at the same time and return when all have ended, well or not.

    Each job has a scheduler pool of its own name, so that under fair scheduling a long one holds up no other.
    """

    def pooled(name: str) -> Any:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return jobs[name]()

    with ThreadPoolExecutor(max(1, len(jobs))) as threads:
        return {name: threads.submit(inheritable_thread_target(spark)(pooled), name) for name in jobs}
