"""Run a job's independent branches concurrently so small stages do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run the branches in a thread pool and return their results in order.

    If a branch fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
    return [future.result() for future in futures]
