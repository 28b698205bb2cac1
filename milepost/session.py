"""Session helpers: a local session for running the jobs, and the shared work folder.

Jobs that land tables, publish snapshots or keep streaming state write under
the folder the cluster names in ``spark.checkpoint.dir``.  It is read from the
session; only a local session without one gets a fresh private folder, since
a machine-local folder is not shared storage on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Sizes that suit the tables on one machine; a cluster sets its own.
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, app: str = "milepost", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A ``local[cores]`` session with UTC dates and adaptive execution on."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="milepost-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured one.
    tail = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(checkpoint_root(spark), "milepost", job, f"{stamp}-{uuid.uuid4().hex[:8]}")
