"""Session settings and the shared work folder.

Outputs that must survive the loss of an executor (written tables, models,
streaming checkpoints, checkpointed plans) live under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; this module never invents a machine-local folder there. Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
# Raised when the layout of written tables changes, so that older ones are not taken for current.
FORMAT = "format-2"


def local_session(cores: int = 8, app: str = "shopcast", memory: str = "8g") -> SparkSession:
    """A local session tuned like the cluster one: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared work folder, from ``spark.checkpoint.dir``.

    The session's checkpoint directory is set from it when missing, so
    ``DataFrame.checkpoint()`` writes there too. A local-mode session with no
    setting gets one temporary folder per process; a cluster session with no
    setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application sub-folder; its parent is the configured root.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
                "so written tables and checkpoints survive executor loss"
            )
        key = sc.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shopcast-")
        root = _LOCAL_FALLBACK[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def output_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder, for the current format.

    Reruns over the same input land in the same folder, so
    writers that replace their output and streams that resume from a
    checkpoint behave as restarts rather than as new runs.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return os.path.join(shared_dir(spark), "shopcast", FORMAT, f"{name}-{tag}", job)


def new_run(spark: SparkSession, tables_dir: str, job: str, run: str | None = None) -> str:
    """The folder of one run of a job that would otherwise add to earlier ones, such as a stream.

    A named run resumes where the run of that name stopped; without a name it is a new one.
    """
    return os.path.join(output_root(spark, tables_dir, job), run or uuid.uuid4().hex)
