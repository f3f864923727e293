"""Session helpers: UTC time, a shared work folder and the checkpoint folder.

All times in this warehouse are UTC.  Timestamps are kept as ``timestamp_ntz`` holding UTC wall
time, and parsing of ISO-8601 text with an offset goes through the session time zone, so every
job pins the session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "repolens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; the web UI is off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Raw snapshot tables are small on disk but expand about 16x when their JSON is
        # parsed; a lower open cost lets Spark split a small table across all cores, while
        # splits of large tables stay capped by spark.sql.files.maxPartitionBytes.
        "spark.sql.files.openCostInBytes": str(1 << 20),
        # Checkpoint files go when the tables that need them are no longer used.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because tables written here are read by every
    executor.  A local session without the setting gets a fresh folder of its own.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="repolens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/repolens-work/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is sized for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
