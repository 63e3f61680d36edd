"""Small file-system helpers over Hadoop's FileSystem API, so paths work on HDFS, object stores
and local disks alike. Only metadata operations live here; data always moves through Spark."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a directory; empty if it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    return sorted(str(path).rstrip("/").rsplit("/", 1)[-1] for path in paths)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs = _fs(spark, path)
    fs.create(_path(spark, path), True).close()


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a path that this process created itself in the same run."""
    fs = _fs(spark, path)
    fs.delete(_path(spark, path), True)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables of this session.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one (a test
    or a laptop run) gets a fresh temporary folder; on a cluster a machine-local folder would not
    survive the loss of an executor, so the setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
            current = spark.sparkContext.getCheckpointDir() or current
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS or an object store)")
        current = tempfile.mkdtemp(prefix="keyscout-")
        spark.sparkContext.setCheckpointDir(current)
    return str(current).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the session's work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so local paths can also be used by non-Hadoop tools."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "delete_own",
    "exists",
    "fresh_folder",
    "is_folder",
    "list_children",
    "local_path",
    "mkdirs",
    "touch",
    "work_root",
]
