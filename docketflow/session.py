"""Spark session settings and the shared output folder of jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing small
# shuffles, splitting skewed join partitions) and UTC for timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.docketflow.outputDir"


def build_session(master: str | None = None, app: str = "docketflow", **conf: str) -> SparkSession:
    """A session with the job defaults; extra settings override them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; only a local session may do without one and gets a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="docketflow-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written output: `<outputDir>/<name>`.

    `spark.docketflow.outputDir` names the shared store; without it the output
    goes next to the checkpoint folder, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-output"
    path = f"{root.rstrip('/')}/{name}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Steps that run Python on executors (the page parse pass) need the package
    there. When it is not installed on the cluster, a zip of it is added with
    `addPyFile`, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="docketflow-pyfiles-")) / "docketflow.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(pkg.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(app)
