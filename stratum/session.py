"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC wall clock, adaptive execution
# with skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Join, window and deduplication state can outgrow executor memory: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's state changes instead of uploading state snapshots every batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Rule counts of a refresh are read from its queries' progress; keep every batch of a long refresh.
    "spark.sql.streaming.numRecentProgressUpdates": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stratum",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # One machine: list landing folders on the driver instead of launching a
        # listing job with one task per batch folder.
        conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1000000"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Inside, a setting of the session has another value; streams that start inside keep it."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def few_listing_tasks(spark: SparkSession):
    """Inside, Spark lists many folders or files in one task per core.

    Otherwise it starts a task for each of them, so a landing folder with a thousand small folders takes seconds to
    list, and a stream lists it several times.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


def side_by_side(spark: SparkSession, *jobs: Callable) -> list:
    """Run jobs that don't need each other at the same time, so that one uses the cores that another leaves idle.

    All of them run to their end; after that, the first one's failure is raised, if any failed.  The settings of the
    session are the same for all of them.
    """
    with ThreadPool(max(1, len(jobs))) as pool:
        running = [pool.apply_async(inheritable_thread_target(spark)(job)) for job in jobs]
        for job in running:
            job.wait()
        return [job.get() for job in running]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, landed files and stored tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which then becomes the
    session's checkpoint folder as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="stratum-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root that no other run of a job uses."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
