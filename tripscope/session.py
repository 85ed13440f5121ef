"""Session construction and the shared work folder.

Jobs that write tables (lake preparation, report files, streaming sinks and
their checkpoints) put their output under the folder that the session names
in ``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ABFS, ...) so that a lost executor or a restarted job finds the
same files.  Only a ``local[...]`` session without such a setting gets a
private temporary folder, so the library also runs on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tripscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime statistics, and splits skewed shuffle partitions; every report
    here relies on it rather than on hand-tuned partition counts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set up for ``checkpoint()``.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set earlier on the
    context).  A local session without one gets a fresh temporary folder; a
    cluster session without one is an error, since executors cannot share a
    machine-local folder.
    """
    root = None
    try:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    except Exception:
        root = None
    sc = getattr(spark, "sparkContext", None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder; jobs write their "
                "tables and checkpoints there")
        root = tempfile.mkdtemp(prefix="tripscope-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
