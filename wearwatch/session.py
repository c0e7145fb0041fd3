"""Session helpers: time zone, shared scratch space for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "wearwatch",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    The session time zone is UTC because request timestamps are zone-less text and the
    feature store partitions by UTC day. ``checkpoint_dir`` is only applied when the
    cluster has not already named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    return conf_dir or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder or fail with a clear message.

    Jobs that cut lineage or write scratch tables need a folder every executor can
    reach; a machine-local temporary folder would break on a cluster, so there the folder
    must be configured. With a local master all executors share one machine, and an unset
    folder defaults to a fresh temporary one.
    """
    found = current_checkpoint_dir(spark)
    if not found and spark.sparkContext.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="wearwatch-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
        return found
    if not found:
        raise RuntimeError(
            "no checkpoint directory is set: configure spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir(<shared folder>)")
    if found != spark.conf.get("spark.checkpoint.dir", found):
        return found
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(found)
    return found


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one job run."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/wearwatch-{purpose}-{uuid.uuid4().hex[:12]}"
