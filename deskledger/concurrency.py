"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_WORKERS = 8


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Run `jobs` in a thread pool so that small tables are not blocked behind large ones.

    Results are returned in input order. After a failure, pending jobs are skipped and the error is raised once
    the running jobs have finished.
    """
    failed = threading.Event()

    def run_job(job: Callable[[], Result]) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
    return [future.result() for future in futures]
