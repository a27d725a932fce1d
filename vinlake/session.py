"""Session settings and the shared working folder.

Jobs that write tables or streaming checkpoints put them under a folder the whole
cluster can reach.  That folder is read from ``spark.checkpoint.dir``; a deployment
sets it once (for example to an object-store prefix) and every job run takes a fresh
sub-folder of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans joins and
# partition counts from measured stage output and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per task: big enough to amortise task overhead, small enough that a
# partition's sort and aggregation buffers fit an executor core's share of memory.
PARTITION_BYTES = 128 * 1024 * 1024


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session time, dynamic partition overwrite).

    With ``input_bytes`` (the size of the tables a run reads), scan splits and shuffle
    partitions are sized for it: about one 128 MB partition per task, as many shuffle
    partitions as input splits (at least 200); adaptive execution then coalesces
    small ones and splits skewed ones at run time.
    """
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    if input_bytes is not None:
        partitions = max(200, min(200_000, input_bytes // PARTITION_BYTES + 1))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared working folder for one job run."""
    return f"{shared_dir(spark)}/vinlake/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``SparkContext.checkpoint`` use the shared folder (needed by ``checkpoint()``)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/vinlake/rdd-checkpoints")


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run jobs that do not need each other's results at the same time, so that short ones leave no core idle.

    All of them end before this does; then the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in running:
        job.result()
