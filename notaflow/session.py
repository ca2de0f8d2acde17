"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming progress or publish tables write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting falls back
to a folder of its own in the machine's temporary directory (the same one for every local run
of this user, so tables built by one run are reused by the next while their inputs are
unchanged); a cluster session without it is refused, because a machine-local folder is not
visible to the other executors.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session defaults the jobs are planned for: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "notaflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above and any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        if sc.applicationId not in _LOCAL_DIRS:
            folder = os.path.join(tempfile.gettempdir(), f"notaflow-{getpass.getuser()}")
            os.makedirs(folder, exist_ok=True)
            _LOCAL_DIRS[sc.applicationId] = folder
        root = _LOCAL_DIRS[sc.applicationId]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def input_key(*paths: str) -> str:
    """A short stable name for a set of input paths, used to keep outputs of inputs apart."""
    return hashlib.sha1("\n".join(paths).encode()).hexdigest()[:12]
