"""Session settings and the shared work folder.

Jobs that write state, checkpoints or intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster).  Only a session without that setting, such as a local test session,
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for day and hour boundaries, AQE for
# runtime coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def work_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session, created locally only if none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tallyline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app_name: str = "tallyline", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
