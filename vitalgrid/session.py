"""Spark session settings and the shared work folder.

Jobs that write tables put them below the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage visible to
every executor.  The library never picks a machine-local folder by itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "vitalgrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs on this machine alone gets a temporary folder when it
    names none.  On a cluster that is an error: tables in a machine-local
    folder are invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Meant for tests and local runs, where the caller owns ``fallback``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


NAMESPACE_CONF = "spark.vitalgrid.namespace"


# Raise this when a loading rule changes, so tables stored under the old rule are not read.
STORE_VERSION = 2


def store_root(spark: SparkSession) -> str:
    """Where the library keeps its tables: below the work root, per version of the loading rules,
    in an optional namespace.

    Setting ``spark.vitalgrid.namespace`` gives a run its own set of stored
    tables (for example to time a build from scratch).
    """
    ns = spark.conf.get(NAMESPACE_CONF, None)
    return f"{work_root(spark)}/vitalgrid/v{STORE_VERSION}" + (f"/{ns}" if ns else "")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the store root."""
    return f"{store_root(spark)}/{job}/{uuid.uuid4().hex}"
