"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate tables (a checkpointed stream, a written result
folder, a cut in a long lineage) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor.  The library
never picks a machine-local temporary folder itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC dates and adaptive execution (coalescing small
# shuffles, splitting skewed join partitions).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bulletins are a few kB each: charge less than the default 4 MB per file
    # when packing small files into scan tasks.
    "spark.sql.files.openCostInBytes": "1048576",
    # Streaming state (paths already read, recent content digests, open
    # windows) kept in RocksDB off the JVM heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def state_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside cut their state into one partition per core, or fewer if the session says so.

    Every micro-batch commits every partition of the state, even those without rows, so that many small
    partitions cost far more time than the rows.  A stream keeps the number of its first start.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors "
            "(for example on the cluster's distributed file system)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/postline/{name}-{uuid.uuid4().hex}"
