"""Session helpers: the shared work folder and a local session for scripts and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, so that a lost
    executor never takes the only copy with it.  On a cluster the setting must be given;
    only a local-mode session without it gets a private folder, set once for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kiln`` importable by the Python workers of this application: zip the package
    once into the shared work folder and add it with ``addPyFile`` (what ``--py-files``
    does at submit time). Jobs run NumPy and pandas code inside tasks, which needs it."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    target = new_work_dir(spark, "package")
    if "://" in target and not target.startswith("file:"):
        local = tempfile.mkdtemp(prefix="kiln-package-")
        zpath = os.path.join(local, "kiln.zip")
    else:
        local = target[len("file:"):] if target.startswith("file:") else target
        os.makedirs(local, exist_ok=True)
        zpath = os.path.join(local, "kiln.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(zpath)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kiln") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("KILN_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
