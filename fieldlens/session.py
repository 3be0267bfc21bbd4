"""Session helpers: the shared working folder and recommended settings.

Jobs that write tables, quarantines or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every
executor (HDFS, S3, a shared mount), so it is always read from the session and
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings worth having on any session that runs these jobs. They are applied by
# the caller (tests, benchmarks, deployment config); the library never depends on them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The comment ingest remembers every file name it has loaded; keep that state in
    # RocksDB (off-heap, spilled to local disk, checkpointed) rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


class MissingInputError(FileNotFoundError):
    """Raised when a job's input table does not exist."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf and spark.sparkContext.getCheckpointDir():
        # Set programmatically with SparkContext.setCheckpointDir: use its parent folder.
        conf = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can "
            "reach before running jobs that write tables or checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fieldlens/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier (for databases and tables of one run)."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has its reliable storage configured."""
    shared_dir(spark)
