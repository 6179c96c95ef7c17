"""Session helpers: a configured local session and the shared working folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``, which must be storage every executor can
reach. Only local runs (tests, the command line) choose a folder themselves,
and only when none is set.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, adaptive execution, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing a fresh local one only when none is set.

    On a cluster the setting is always present and is used as is.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
    chosen = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    from_context = spark.sparkContext.getCheckpointDir()
    if from_context:
        return from_context
    try:
        value = spark.conf.get(CHECKPOINT_CONF)
    except Exception:
        value = None
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ledgerlens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of ``job`` over one data root, the same on every call, so that the job can resume.

    It lies right under the configured folder. Only where none is configured
    does it last no longer than the session.
    """
    own = ensure_checkpoint_dir(spark)
    base = spark.conf.get(CHECKPOINT_CONF, None) or own
    return f"{base.rstrip('/')}/ledgerlens/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
