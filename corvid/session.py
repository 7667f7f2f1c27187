"""Session helpers: building a session, the shared work folder and shipping code.

Jobs that write snapshots, side outputs or checkpoints put them under the shared
folder named by ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so
a job never overwrites a path that a plan is still reading.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "corvid") -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE, Arrow, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and side outputs.

    It is ``spark.checkpoint.dir`` when the session was started with it (that
    setting is fixed for the life of the session), registered as the RDD
    checkpoint folder so ``DataFrame.checkpoint`` writes there; otherwise the
    folder already set with ``SparkContext.setCheckpointDir``. It is never
    invented here: on a cluster it must name storage that every executor reaches.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: start the session with spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir with a shared folder"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it has none (local runs)."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corvid/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``corvid`` importable on executors that run Python (mapInPandas jobs).

    The package is zipped once per session and added with ``addPyFile``; on a
    cluster where the package is installed on every executor this is harmless.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="corvid-pkg-")
    archive = os.path.join(out_dir, "corvid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # The file server may serve the archive from this path, so it stays for the session.
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
