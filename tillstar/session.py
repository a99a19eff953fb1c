"""Spark session configuration, shared scratch space and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstar.folders import Folder, OwnedFolder

_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Performance settings applied by :func:`build_session`. None of them affects results.
TUNING = {
    # Text compresses well and is expensive to parse. With Spark's default 4 MB open cost, daily
    # files would be assigned by count rather than size, putting all the large ones in one task.
    _OPEN_COST: "32k",
    # A load runs dozens of short jobs, which are repeated for each date or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming state has one row per invoice, so keep it on disk and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 1_000_000

_MAX_CONCURRENT_JOBS = 32

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``TUNING``, overridden by ``settings``. Sizing is left to the cluster."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**TUNING, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new scratch path that every executor can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise with the session.
    """
    scope = _scope.get()
    folder = OwnedFolder(
        scope or Folder(spark, _checkpoint_root(spark)), f"tillstar-{label}"
    )
    if scope is None:
        folder.remove_on_exit()
    return folder.child("data").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so long-running jobs do not accumulate it."""
    folder = OwnedFolder(Folder(spark, _checkpoint_root(spark)), "tillstar")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove_all()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics: Spark broadcasts the data only if it is small, and can otherwise apply
    skew join optimization, which is not possible directly after an aggregation.
    """
    location = scratch_location(rows.sparkSession, label)
    with balanced_scans(rows.sparkSession):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs in parallel, wait for all, and return results or raise the first error."""
    thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session has its own. Safe for concurrent use."""
    with _settings_lock:
        is_managed = (
            _setting_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            if is_managed:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def balanced_scans(spark: SparkSession) -> AbstractContextManager:
    """Temporarily balance scan partitions by file size, even in an externally created session."""
    return default_setting(spark, _OPEN_COST, TUNING[_OPEN_COST])


def small_scans(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small scan partitions, for tasks that sort or group their entire input.

    A line is about 30 times larger in memory than in Parquet. Row groups are never split.
    """
    return default_setting(spark, _SCAN_BYTES, "8m")


def divided_scans(rows: DataFrame, split_factor: int) -> AbstractContextManager:
    """Temporarily scan ``rows`` with ``split_factor`` times the partitions of :func:`small_scans`."""
    spark = rows.sparkSession
    with small_scans(spark), balanced_scans(spark):
        num_partitions = rows.rdd.getNumPartitions()
    return default_setting(
        spark, _SCAN_TASKS, str(max(num_partitions * split_factor, 1))
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed for a row count, assuming each holds its input in memory."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows / ROWS_PER_TASK)
    )


@contextmanager
def small_shuffle_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily scale shuffle partitions to the row count and coalesce only small ones."""
    with (
        default_setting(spark, _SHUFFLE_TASKS, str(estimate_task_count(spark, rows))),
        default_setting(spark, _SHUFFLE_BYTES, "16m"),
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily use small scan and shuffle partitions for a high-cardinality aggregation."""
    with small_scans(spark), small_shuffle_tasks(spark, rows):
        yield


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core; one per path is several times slower."""
    return default_setting(spark, _LISTING_TASKS, str(cluster_size(spark)))


def cluster_size(spark: SparkSession) -> int:
    """Return the session's target parallelism. The core count may be low during executor startup."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()
