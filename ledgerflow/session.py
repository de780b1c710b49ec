"""Session settings the jobs rely on.

Business days are UTC days, and effective-dated lookups compare wall-clock times taken
in UTC, so every job pins the session time zone to UTC. Adaptive execution is switched
on so that joins against lookups that grow with the data can be re-planned at run time
(broadcast when small, skew-split when one account carries a large share of the legs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job expects and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Stored tables of multi-run jobs and lineage cuts live below it, so that executors
    lost mid-job can re-read them. A local-mode session without the setting gets a fresh
    folder of its own; any other session without it is refused.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
        path = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's stored tables."""
    return os.path.join(shared_dir(spark), "ledgerflow", f"{name}-{uuid.uuid4().hex[:12]}")
