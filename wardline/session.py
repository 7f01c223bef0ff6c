"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate or output tables place them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). A local session without that setting gets a fresh temporary
folder, which is only acceptable on a single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job assumes (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="wardline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/wardline/{name}-{uuid.uuid4().hex[:12]}"


# Folders this process wrote as intermediate copies (see ``staged_dir``).
_STAGED: list[str] = []


def staged_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate copy that lazy results may still read.

    Such folders cannot be removed inside the job that returns a DataFrame
    over them; they are recorded and removed by :func:`release_staged`.
    """
    path = fresh_dir(spark, name)
    _STAGED.append(path)
    return path


def release_staged(spark: SparkSession) -> int:
    """Delete the intermediate folders this process created; returns how many.

    Call it once the results that read them have been consumed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed
