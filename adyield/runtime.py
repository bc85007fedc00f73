"""Shared storage locations for checkpoints, stream state and job outputs, and package shipping.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
reliable checkpoints, stream checkpoints and written tables go below it so a
lost executor never loses state. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up as the RDD checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job"
            )
        configured = tempfile.mkdtemp(prefix="adyield-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "adyield", purpose, uuid.uuid4().hex)


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    store, target = _store(spark, path)
    return store.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder. Only for folders that the caller itself made in this run."""
    store, target = _store(spark, path)
    store.delete(target, True)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that their
    Python workers can import it without an installed copy."""
    context, package = spark.sparkContext, Path(__file__).resolve().parent
    if getattr(context, "_adyield_shipped", False):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="adyield-package-"), "adyield_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    context._adyield_shipped = True
