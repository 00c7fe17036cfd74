"""Spark session settings and the shared work folder.

The analyses are plain DataFrame plans; these settings only decide how Spark
executes them.  Adaptive query execution is the important one: it measures
shuffle outputs at run time, turns a join into a broadcast join only when the
measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
splits skewed partitions of sort-merge joins (one seller ships a large share of
all items).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a cluster run.  Shuffle partitions is an upper bound: AQE
# coalesces small partitions, so a large value costs little on small inputs.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    # Checkpointed copies go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "marketlens") -> SparkSession:
    """A single-machine session with the cluster settings scaled down."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own,
    because there the local disk is the whole cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set(CHECKPOINT_CONF, root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before "
        "running jobs that write intermediate or output tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlens/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Use it where several branches of a plan read one expensive intermediate:
    the intermediate is computed once, its lineage is cut, and a lost executor
    does not force the upstream joins to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
