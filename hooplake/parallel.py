"""Concurrent submission of independent Spark jobs, so that one job's last tasks don't leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[Item](
    spark: SparkSession,
    items: Iterable[Item],
    job: Callable[[Item], object],
    at_once: int = 3,
) -> None:
    """Call `job` for every item, running up to `at_once` calls concurrently.

    After a failure, pending jobs are skipped and the error is raised once the running jobs finish.
    """
    failed = threading.Event()

    def run_job(item: Item) -> None:
        try:
            if not failed.is_set():
                job(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
    for future in futures:
        future.result()
