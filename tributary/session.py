"""Session helpers: recommended settings and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins at runtime (broadcasting
# small sides it measured, splitting skewed partitions), and timestamps are UTC.
# Parsing landed lines costs far more CPU than their bytes suggest, so AQE may
# coalesce shuffle partitions down to 128 KiB (instead of 1 MiB) to keep every
# core busy on small inputs; large inputs are still sized by the 64 MiB
# advisory partition size. Spark takes a union of equally partitioned inputs as
# partitioned itself and joins it without a shuffle; where AQE then broadcasts a
# join below the union, partition numbers differ ("Can't zip RDDs with unequal
# numbers of partitions"), so unions count as not partitioned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (AQE, unions, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that every executor can read them
    after a restart. In local mode, when nothing is configured, a fresh temporary
    folder is set; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's written tables."""
    return os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
