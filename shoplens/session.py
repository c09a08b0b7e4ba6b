"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens") -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are written for.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew-join handling splits the hot product that holds a large share
    of all purchase lines. The session time zone is UTC so that timestamps print as
    they are stored; the jobs themselves derive calendar fields independent of it.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting points to shared storage that survives the loss of an
    executor. A local session without it gets a fresh folder of its own; on a cluster, where
    machines do not see each other's folders, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ship_package(spark: SparkSession) -> None:
    """Let Spark copy this package to all executors, which need not have it installed."""
    sc = spark.sparkContext
    if any(f.endswith("/shoplens-package.zip") for f in sc.listFiles):
        return
    top = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="shoplens-")) / "shoplens-package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(top.rglob("*.py")):
            out.write(path, path.relative_to(top.parent))
    sc.addPyFile(str(archive))
