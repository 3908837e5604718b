"""Session settings and the shared work folder.

Jobs that persist outputs, checkpoints or cut lineage write under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when that is unset
(a laptop, a test) does ``work_root`` create a fresh local folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every wirestream session wants: UTC, adaptive execution, no UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For streams whose state is large (an all-time keyword vocabulary): keep
# state in RocksDB on local disk instead of executor memory. Must be set
# before a query first starts.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "wirestream", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession, prefix: str = "wirestream") -> str:
    """A fresh folder for one run's outputs and checkpoints, under the shared folder."""
    base = checkpoint_dir(spark)
    if not base:
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
