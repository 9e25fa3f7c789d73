"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
CANCEL_INTERVAL_SECONDS = 0.5


@contextmanager
def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Submit actions to a thread pool and yield their futures. Cancel unfinished ones on exit."""
    sc = spark.sparkContext
    job_tag = f"starmart-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_tag),
                action,
            )
            for action in actions
        ]
        try:
            yield futures
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            # Cancel repeatedly: an action that is between two Spark jobs misses the cancellation.
            while running := [future for future in futures if not future.done()]:
                sc.cancelJobsWithTag(job_tag)
                wait(running, CANCEL_INTERVAL_SECONDS)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Return the actions' results in submission order, or raise the first error in that order."""
    with side_by_side(spark, actions) as futures:
        return [future.result() for future in futures]
