"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder,
    since there the one machine is the whole cluster.
    """
    sc = _context(spark)
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            return root
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera/{job}/{uuid.uuid4().hex}"
