"""Fault injection helpers that simulate executor loss by dropping the shuffle output of running jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, collect_rows

POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output in a local session once per Spark job. Yield the affected job IDs."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(POLL_SECONDS):
            active_job_ids = set(tracker.getActiveJobsIds())
            # Spark aborts a stage after repeated failures, so inject at most one failure per job.
            if active_job_ids and not active_job_ids & affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def assert_recovers_from_stage_failure(
    spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str], DataFrame]
) -> None:
    """Assert that the job returns the same rows when its stages are retried."""
    expected = collect_rows(job(spark, data_dir))
    with losing_shuffle_output(spark) as affected_job_ids:
        assert_same_rows(job(spark, data_dir), expected)
    assert expected and affected_job_ids
