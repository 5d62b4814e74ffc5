"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may live on any Hadoop-compatible store (HDFS, object stores, local
disk); the helpers go through the session's Hadoop configuration so they
work the same on a cluster and in local mode.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark reports the paths of files."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]



def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename that replaces an existing ``dst``.

    Readers see either the old or the new file, never a missing one.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    opts = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(s, d, opts)


def delete_own(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, recursive)
