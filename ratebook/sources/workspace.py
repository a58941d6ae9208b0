"""Where jobs keep their own files: landings, staged tables, stream checkpoints.

Everything goes under the session's ``spark.checkpoint.dir`` - on a cluster
that is the shared folder every executor can reach. Only a local-mode
session without the setting gets a fresh private folder, set as its
checkpoint directory so later jobs of the same session share it.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ratebook-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialised(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the checkpoint folder, which outlives a lost executor."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path no earlier run used, under the checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Needed by code that Python workers load by reference, such as a Python
    data source. Clusters that install the package on every node can skip
    it; it runs once per application.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tempfile.mkdtemp(prefix="ratebook-pkg-")
    archive = shutil.make_archive(os.path.join(out, "ratebook"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_folder`` gave this run, once nothing reads it."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)
