"""Utilities for reliable checkpoints, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barriolens.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
NUM_MERGE_GROUPS = 256

T = TypeVar("T")

# Thread-local Spark property holding the folder of the enclosing ``scratch_scope``.
_SCRATCH_FOLDER_PROPERTY = "barriolens.scratchFolder"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in the session's warehouse folder, unless a cluster has that on a local file system.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir or _is_under_folder(current_dir, configured_dir)
        ):
            return current_dir
        folder = configured_dir or _warehouse_path(spark, "scratch")
        if (
            not configured_dir
            and urlparse(folder).scheme == "file"
            and not sc.master.startswith("local")
        ):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def _warehouse_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/barriolens/{name}"


def _is_under_folder(path: str, folder: str) -> bool:
    return urlparse(folder).path.rstrip("/") + "/" in path


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def new_results_folder(spark: SparkSession) -> str:
    """Return a unique results path, separate from scratch storage, for a job that has no output folder."""
    return _warehouse_path(spark, f"results/run-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this block to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"scope-{uuid.uuid4().hex}"
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER_PROPERTY)
    sc.setLocalProperty(_SCRATCH_FOLDER_PROPERTY, shared_folder.claim(name))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_FOLDER_PROPERTY, previous_folder)
        shared_folder.remove_if_own(name)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table. Use this instead of ``checkpoint`` in loops.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so in a loop the estimate
    soon has millions of digits and query planning stalls. A Parquet table's estimate is just its file size.
    """
    return _materialize_parquet(
        frame, f"{_get_scratch_folder(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(
        _SCRATCH_FOLDER_PROPERTY
    ) or get_shared_folder(spark)


def _materialize_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class ScratchTables:
    """Scratch tables that can be dropped individually to limit disk usage in long-running jobs."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, _get_scratch_folder(spark))
        self._names = {}

    def save(self, frame: DataFrame) -> DataFrame:
        name = f"table-{uuid.uuid4().hex}"
        table = _materialize_parquet(frame, self._folder.claim(name))
        self._names[table] = name
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``. Derived DataFrames that are still needed must be materialized first."""
        for table in tables:
            self._folder.remove_if_own(self._names.pop(table))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_and_measure(
    frame: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized = save(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def rebalance_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by ``keys`` into similarly sized partitions. Adaptive query execution picks the partition count."""
    return frame.hint("rebalance", *keys)


def merge_group_key() -> Column:
    """Return a key that maps partitions to a fixed number of groups for two-level aggregation of partial results."""
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("_merging_group")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions to finish, even if one fails.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
