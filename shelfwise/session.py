"""Session helpers: a configured SparkSession and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SHARED: dict[int, str] = {}


def get_session(app_name: str = "shelfwise", master: str | None = None,
                shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume: UTC, AQE on, no web UI.

    On a cluster pass no master and let spark-submit decide; the shuffle partition count
    then stays whatever the cluster configures unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in spark.checkpoint.dir.

    Tables written mid-job and streaming checkpoints go here. Only when the setting is
    absent and Spark runs in local mode (a single machine, as in tests) is a fresh
    temporary folder taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    key = id(sc)
    if key not in _LOCAL_SHARED:
        _LOCAL_SHARED[key] = tempfile.mkdtemp(prefix="shelfwise-")
        sc.setCheckpointDir(_LOCAL_SHARED[key])
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, one per run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_fs_path(path)) or ".", exist_ok=True)
